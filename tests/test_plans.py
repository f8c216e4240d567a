"""Physical plans: no Python evaluation in the hot path, scans read only the
columns a report needs, window filters reach the Parquet scan, and
aggregations are partial before their shuffle."""

from __future__ import annotations

import re

import pytest

from meterline.plans import distributions, operator_jobs, redelivery, trip_stats

TRIP_COLUMNS = 18

# Jobs that aggregate over trips and so should read only some of its columns.
PRUNED_JOBS = [
    (trip_stats, "payment_type_mix"), (trip_stats, "zone_revenue"), (trip_stats, "fare_stats_by_distance"),
    (trip_stats, "distance_stats_by_vendor"), (trip_stats, "trip_duration_histogram"),
    (trip_stats, "hourly_speed_stats"), (trip_stats, "tip_rate_by_zone"), (trip_stats, "forwarded_share_by_vendor"),
    (trip_stats, "zone_popularity_by_day"), (trip_stats, "hourly_pickup_counts"), (trip_stats, "borough_popularity"),
    (trip_stats, "service_zone_popularity"), (trip_stats, "dropoff_zone_popularity"), (trip_stats, "od_pair_counts"),
    (trip_stats, "zone_hour_counts"), (trip_stats, "daily_hourly_counts"), (trip_stats, "weekday_hour_counts"),
    (trip_stats, "top_zones_per_hour"), (trip_stats, "passenger_count_distribution"),
    (trip_stats, "vendor_daily_summary"), (redelivery, "zone_popularity_delta"),
    (distributions, "approx_distance_quantiles"), (distributions, "approx_distinct_od_pairs_per_day"),
    (distributions, "heavy_hitter_zones"), (operator_jobs, "count_by_key"), (operator_jobs, "stats_by_key"),
    (operator_jobs, "render_lines"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _trip_scan_widths(plan: str) -> list[int]:
    """Number of columns each scan of the trip table reads."""
    widths = []
    for chunk in plan.split("FileScan")[1:]:
        if "trips.parquet" in chunk.split("ReadSchema")[0]:
            schema = re.search(r"ReadSchema: struct<([^>]*)>", chunk).group(1)
            widths.append(schema.count(":"))
    return widths


@pytest.mark.parametrize("module,name", PRUNED_JOBS, ids=[n for _, n in PRUNED_JOBS])
def test_scans_are_pruned_and_stay_in_the_jvm(spark, sf_dir, module, name):
    plan = _plan(getattr(module, f"{name}_job")(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    widths = _trip_scan_widths(plan)
    assert widths and all(w < TRIP_COLUMNS for w in widths), widths


def test_redelivery_window_reaches_the_scan(spark, sf_dir):
    plan = _plan(redelivery.except_distinct_job(spark, sf_dir))
    assert re.search(r"PushedFilters: \[IsNotNull\(tpep_pickup_datetime\), GreaterThanOrEqual\(tpep_pickup_datetime", plan)


def test_aggregations_are_partial_before_the_shuffle(spark, sf_dir):
    plan = _plan(trip_stats.zone_revenue_job(spark, sf_dir))
    assert re.search(r"partial_sum", plan) and "Exchange hashpartitioning(PULocationID" in plan


def test_zone_lookup_is_broadcast_after_aggregation(spark, sf_dir):
    plan = _plan(trip_stats.dropoff_zone_popularity_job(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]  # the aggregate sits below the join
