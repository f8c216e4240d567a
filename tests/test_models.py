"""Learned models beat their mean-only or persistence baselines on held-out
days; clusters and outlier scores cover every eligible row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterline.plans import models


def test_tip_model_beats_mean(spark, sf_dir):
    r = models.tip_amount_model_job(spark, sf_dir).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.model_rmse <= 0.85 * r.baseline_rmse


def test_duration_model_beats_mean(spark, sf_dir):
    r = models.trip_duration_model_job(spark, sf_dir).first()
    assert r.model_mae <= 0.75 * r.baseline_mae


def test_no_task_holds_too_many_training_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "TRAINING_ROWS_PER_TASK", 100)
    rows = spark.range(0, 5000, 1, 2).selectExpr("id", "id % 7 as label", "'x' as unused")
    spread = models.spread_rows(rows, ["id", "label"])
    assert spread.columns == ["id", "label"]
    assert max(spread.rdd.glom().map(len).collect()) <= 110
    assert spread.exceptAll(rows.drop("unused")).isEmpty() and spread.count() == 5000


def test_few_training_rows_stay_in_place(spark):
    rows = spark.range(0, 5000, 1, 2)
    assert models.spread_rows(rows, ["id"]).rdd.glom().collect() == rows.rdd.glom().collect()


def test_clusters_cover_all_zones(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    clusters = models.zone_profile_clusters(trips, k=4)
    zones = trips.where("tpep_pickup_datetime is not null and PULocationID is not null").select("PULocationID").distinct()
    assert clusters.count() == zones.count()
    assert clusters.select("cluster").distinct().count() <= 4


def test_outlier_scores_cover_every_trip(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/trips.parquet")
    scored = models.fare_outlier_scores(trips)
    assert scored.count() == trips.count()
    assert scored.where(F.col("is_outlier")).count() < 0.2 * trips.count()


def test_demand_forecast_beats_persistence(spark, sf_dir):
    r = models.zone_demand_forecast_job(spark, sf_dir).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.model_mae < r.baseline_mae


def test_past_demand_goes_by_the_clock(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    rows = [(1, at(day, hour), day * 100 + hour) for day in (1, 2, 9, 10) for hour in range(24)]
    demand = spark.createDataFrame(rows, "PULocationID int, slot timestamp_ntz, pickups int")
    found = {row.slot: row for row in models.past_demand(demand).collect()}
    assert sorted({slot.day for slot in found}) == [2, 10]  # the 9th follows a gap
    first, last = found[at(10, 0)], found[at(2, 5)]
    assert (first.lag1, first.lag2, first.lag24, first.lag168) == (923, 922, 900, 900)
    assert (last.lag1, last.lag24, last.lag168) == (204, 105, 105)
    assert found[at(10, 3)].mean24 == sum([*range(903, 924), 1000, 1001, 1002]) / 24
