"""Learned trip models: tips, durations, zone demand, zone profiles and fare
outliers.

Training uses Spark ML estimators, which fit on the distributed rows
(gradient-boosted trees, linear models and k-means aggregate statistics
across partitions;
nothing is collected to the driver but the fitted model).  Features are
built with built-in expressions.  Train and test rows are split by pickup
date, so a model is always judged on days it has not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import duration_micros, floor_div, hour_of_day, truncate_bucket, wall_clock
from meterline.plans.workspace import shared_root
from meterline.sources.readers import load

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
# Pickup dates of training rows [start, end) and of test rows [end, last).
TRAIN_START = dt.datetime(2026, 3, 1)
TEST_START = dt.datetime(2026, 3, 25)
TEST_END = dt.datetime(2026, 4, 1)
MICROS_PER_MINUTE = 60_000_000.0
SEED = 7
# Training passes over its rows many times; one task holds about so many at most.
TRAINING_ROWS_PER_TASK = 500_000


def _between(start: dt.datetime, end: dt.datetime):
    ts = F.col(PICKUP)
    return (ts >= wall_clock(start)) & (ts < wall_clock(end))


def split_by_date(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (pickup in [TRAIN_START, TEST_START)) and test rows
    (pickup in [TEST_START, TEST_END)); other rows are unused."""
    return rows.where(_between(TRAIN_START, TEST_START)), rows.where(_between(TEST_START, TEST_END))


def trip_features(trips: DataFrame) -> DataFrame:
    """Numeric features known when a trip is recorded: distance, fare,
    duration, pickup hour and weekday, zones, vendor and rate code."""
    return trips.select(
        "*",
        hour_of_day(PICKUP).alias("f_hour"),
        F.weekday(PICKUP).alias("f_weekday"),
        (duration_micros(PICKUP, DROPOFF) / F.lit(MICROS_PER_MINUTE)).alias("f_minutes"),
        F.coalesce(F.col("trip_distance"), F.lit(0.0)).alias("f_distance"),
        F.coalesce(F.col("fare_amount"), F.lit(0.0)).alias("f_fare"),
        F.coalesce(F.col("PULocationID"), F.lit(-1)).alias("f_pickup_zone"),
        F.coalesce(F.col("DOLocationID"), F.lit(-1)).alias("f_dropoff_zone"),
        F.coalesce(F.col("VendorID"), F.lit(-1)).alias("f_vendor"),
        F.coalesce(F.col("RatecodeID"), F.lit(-1)).alias("f_ratecode"),
        F.coalesce(F.col("passenger_count"), F.lit(-1)).alias("f_passengers"),
    )


def spread_rows(train: DataFrame, columns: list[str]) -> DataFrame:
    """The training rows on ``columns``, dealt evenly over more tasks when
    there are more than one task should hold."""
    rows = train.select(*columns)
    count = rows.count()
    if count <= TRAINING_ROWS_PER_TASK:
        return rows
    needed = -(-count // TRAINING_ROWS_PER_TASK)
    return rows.repartition(max(needed, train.sparkSession.sparkContext.defaultParallelism))


def _fit_predict(train: DataFrame, test: DataFrame, features: list[str], label: str, loss: str,
                 max_iter: int = 20, max_depth: int = 5) -> DataFrame:
    """Fits gradient-boosted trees on ``train`` and predicts ``test``."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, lossType=loss, maxIter=max_iter, maxDepth=max_depth,
                       seed=SEED, maxBins=64)
    model = Pipeline(stages=[assembler, gbt]).fit(spread_rows(train, [*features, label]))
    return model.transform(test)


def _fit_predict_linear(train: DataFrame, test: DataFrame, features: list[str], label: str) -> DataFrame:
    """Fits a linear model with Huber loss (robust to the label's long tail)
    on ``train`` and predicts ``test``; each solver step is one pass over
    the training rows."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    linear = LinearRegression(featuresCol="features", labelCol=label, loss="huber", maxIter=100)
    model = Pipeline(stages=[assembler, linear]).fit(spread_rows(train, [*features, label]))
    return model.transform(test)


def _summary(spark: SparkSession, train_rows: int, test_rows: int, names: tuple[str, str],
             scores: tuple[float, float]) -> DataFrame:
    """The one-row report: row counts and the two errors."""
    return spark.createDataFrame([(train_rows, test_rows, *scores)],
                                 f"train_rows bigint, test_rows bigint, {names[0]} double, {names[1]} double")


def _evaluate(train: DataFrame, test: DataFrame, predictions: DataFrame, label: str, metric: str,
              names: tuple[str, str]) -> DataFrame:
    train_rows, mean_label = train.agg(F.count(F.lit(1)), F.avg(label)).first()
    if metric == "rmse":
        base = F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean_label), 2)))
        model = F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2)))
    else:
        base = F.avg(F.abs(F.col(label) - F.lit(mean_label)))
        model = F.avg(F.abs(F.col(label) - F.col("prediction")))
    test_rows, base_err, model_err = predictions.agg(F.count(F.lit(1)), base, model).first()
    return _summary(train.sparkSession, train_rows, test_rows, names, (base_err, model_err))


def tip_amount_model(trips: DataFrame) -> DataFrame:
    """Predicts the tip of card trips with a positive fare; reports the test
    RMSE against always predicting the mean training tip."""
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    train, test = split_by_date(trip_features(card))
    features = ["f_fare", "f_distance", "f_minutes", "f_hour", "f_weekday", "f_pickup_zone", "f_dropoff_zone",
                "f_vendor", "f_ratecode", "f_passengers"]
    predictions = _fit_predict(train, test, features, "tip_amount", "squared")
    return _evaluate(train, test, predictions, "tip_amount", "rmse", ("baseline_rmse", "model_rmse"))


def tip_amount_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_amount_model(load(spark, data_dir, "trips"))


def trip_duration_model(trips: DataFrame) -> DataFrame:
    """Predicts trip duration in minutes for plausible trips with a Huber
    linear model; reports the test mean absolute error against always
    predicting the mean."""
    minutes = duration_micros(PICKUP, DROPOFF) / F.lit(MICROS_PER_MINUTE)
    usable = trips.withColumn("duration_minutes", minutes).where(
        (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 1000)
        & (F.col("duration_minutes") > 0) & (F.col("duration_minutes") <= 24 * 60))
    train, test = split_by_date(trip_features(usable))
    features = ["f_distance", "f_fare", "f_hour", "f_weekday", "f_pickup_zone", "f_dropoff_zone", "f_vendor",
                "f_ratecode", "f_passengers"]
    predictions = _fit_predict_linear(train, test, features, "duration_minutes")
    return _evaluate(train, test, predictions, "duration_minutes", "mae", ("baseline_mae", "model_mae"))


def trip_duration_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_model(load(spark, data_dir, "trips"))


def zone_profiles(trips: DataFrame) -> DataFrame:
    """Per pickup zone id: trips and the share of its pickups in each hour
    of day (``h0`` .. ``h23``)."""
    counts = (trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
              .withColumn("hour", hour_of_day(PICKUP))
              .groupBy("PULocationID").pivot("hour", list(range(24))).agg(F.count(F.lit(1))))
    counts = counts.fillna(0)
    hours = [str(h) for h in range(24)]
    total = sum((F.col(h) for h in hours[1:]), F.col(hours[0]))
    return counts.select("PULocationID", total.alias("trips"),
                         *[(F.col(h) / total).alias(f"h{h}") for h in hours])


def zone_profile_clusters(trips: DataFrame, k: int = 6, smoothing: float = 20.0) -> DataFrame:
    """Clusters all pickup zones by their hour-of-day pickup profile (k-means
    on standardised hourly shares, weighted by trips).

    A profile of few trips says little, so each is mixed with the profile of
    all zones as if the zone had ``smoothing`` further trips of that kind.
    Returns every zone id with its cluster, trip count and busiest hour.
    """
    shares = [f"h{h}" for h in range(24)]
    profiles = zone_profiles(trips)
    overall = profiles.agg(*[(F.sum(F.col(s) * F.col("trips")) / F.sum("trips")).alias(s) for s in shares]).first()
    profiles = profiles.withColumns({s: (F.col(s) * F.col("trips") + smoothing * (overall[s] or 0.0)) / (F.col("trips") + smoothing)
                                     for s in shares})
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=shares, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster", weightCol="trips"),
    ])
    clustered = pipeline.fit(profiles).transform(profiles)
    busiest = F.array_position(F.array(*[F.col(s) for s in shares]), F.array_max(F.array(*[F.col(s) for s in shares])))
    return (clustered.select("PULocationID", F.col("cluster").cast("int").alias("cluster"), "trips",
                             (busiest - 1).cast("int").alias("peak_hour"))
            .orderBy("cluster", "PULocationID"))


def zone_profile_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_profile_clusters(load(spark, data_dir, "trips"))


# Spread of a normal distribution per unit of interquartile range.
IQR_TO_SIGMA = 1 / 1.349
# Trips scoring above this many robust standard deviations are flagged.
OUTLIER_SCORE = 6.0
# A zone pair's own fare level counts as much as the general one at so many trips.
PAIR_PRIOR_TRIPS = 30
# Rank accuracy of the quantile sketches.
SKETCH_ACCURACY = 1_000


def fare_outlier_scores(trips: DataFrame, threshold: float = OUTLIER_SCORE, pair_prior: float = PAIR_PRIOR_TRIPS) -> DataFrame:
    """Scores each trip's fare against trips alike in distance (whole-mile
    bucket), duration (5-minute bucket) and zones.

    Per distance and duration bucket the expected fare is the median and the
    spread the interquartile range, both from one pass of mergeable quantile
    sketches.  Per pickup and dropoff zone pair, the median ratio of fare to
    its bucket's median scales both (a pair that is always dearer is not
    unusual); the fewer trips a pair has, the closer its factor is to 1.
    Spark chooses how to join the bucket and pair tables.  ``score`` is the absolute difference in robust
    standard deviations; trips above ``threshold`` are flagged.
    """
    base = trips.select(
        "*",
        truncate_bucket("trip_distance").alias("g_distance"),
        F.floor(duration_micros(PICKUP, DROPOFF) / F.lit(5 * MICROS_PER_MINUTE)).cast("bigint").alias("g_duration"))
    buckets = base.groupBy("g_distance", "g_duration").agg(
        F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias("q")
    ).select(F.col("g_distance").alias("b_distance"), F.col("g_duration").alias("b_duration"),
             F.col("q")[1].alias("bucket_median"),
             ((F.col("q")[2] - F.col("q")[0]) * F.lit(IQR_TO_SIGMA)).alias("bucket_sigma"))
    in_bucket = base.join(buckets, base["g_distance"].eqNullSafe(buckets["b_distance"])
                          & base["g_duration"].eqNullSafe(buckets["b_duration"]), "left")

    ratio = F.when(F.col("bucket_median") > 0, F.col("fare_amount") / F.col("bucket_median"))
    pairs = (in_bucket.groupBy("PULocationID", "DOLocationID")
             .agg(F.count(ratio).alias("pair_n"), F.percentile_approx(ratio, 0.5, SKETCH_ACCURACY).alias("pair_median"))
             .where(F.col("pair_median") > 0)
             .select(F.col("PULocationID").alias("p_pickup"), F.col("DOLocationID").alias("p_dropoff"),
                     ((F.col("pair_n") * F.col("pair_median") + pair_prior) / (F.col("pair_n") + pair_prior)).alias("pair_factor")))
    scored = in_bucket.join(pairs, in_bucket["PULocationID"].eqNullSafe(pairs["p_pickup"])
                            & in_bucket["DOLocationID"].eqNullSafe(pairs["p_dropoff"]), "left")

    factor = F.coalesce(F.col("pair_factor"), F.lit(1.0))
    expected = F.col("bucket_median") * factor
    spread = F.greatest(F.col("bucket_sigma") * factor, F.lit(1.0))
    score = F.abs(F.col("fare_amount") - expected) / spread
    return scored.select(*trips.columns, expected.alias("expected_fare"), score.alias("score"),
                         (score > threshold).alias("is_outlier"))


def fare_outlier_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_outlier_scores(load(spark, data_dir, "trips"))


def hourly_zone_demand(trips: DataFrame) -> DataFrame:
    """Pickups per zone and clock hour, with a row (0 pickups) for every hour
    of every date on which any zone has a pickup."""
    known = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    ts = F.col(PICKUP)
    slot = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    counts = known.groupBy("PULocationID", slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("pickups"))
    # the calendar: one short text per date
    dates = [row[0] for row in known.select(F.date_format(PICKUP, "yyyy-MM-dd")).distinct().collect()]
    days = counts.select("PULocationID").distinct().select(
        "PULocationID", F.explode(F.split(F.lit(" ".join(dates)), " ").cast("array<timestamp_ntz>")).alias("day"))
    slots = days.select("PULocationID", F.explode(F.sequence(
        F.col("day"), F.col("day") + F.expr("INTERVAL 23 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("slot"))
    return slots.join(counts, ["PULocationID", "slot"], "left").fillna({"pickups": 0})


def past_demand(demand: DataFrame) -> DataFrame:
    """Adds a zone's counts of earlier hours to each of its hours.

    Frames go by the clock, not by rows, so the hour before is never one from
    before a gap in the dates.  Hours whose day before is missing are left out.
    """
    hours = floor_div(duration_micros(wall_clock(dt.datetime(1970, 1, 1)), "slot"), 3_600_000_000)
    w = Window.partitionBy("PULocationID").orderBy("_hours")
    before = lambda n: F.max("pickups").over(w.rangeBetween(-n, -n))  # the one count n hours earlier
    return demand.withColumn("_hours", hours).select(
        *demand.columns,
        before(1).alias("lag1"),
        before(2).alias("lag2"),
        before(24).alias("lag24"),
        F.coalesce(before(168), before(24)).alias("lag168"),
        F.avg("pickups").over(w.rangeBetween(-24, -1)).alias("mean24"),
        hour_of_day("slot").alias("hour"),
        F.weekday("slot").alias("weekday"),
    ).where(F.col("lag24").isNotNull())


def zone_demand_forecast(trips: DataFrame, test_start: dt.datetime = TEST_START) -> DataFrame:
    """Forecasts next-hour pickups per zone from the zone's past hourly
    counts (last hour, same hour a day and a week before, recent mean, hour
    of day, weekday).  Hours before ``test_start`` train the model; on the
    later ones its mean absolute error is reported against repeating the last
    hour's count."""
    feats = past_demand(hourly_zone_demand(trips))
    # one row per zone and hour: materialised once in the shared checkpoint
    # folder, so the training passes do not recompute the lag windows
    shared_root(trips.sparkSession)
    feats = feats.checkpoint(eager=True)
    train = feats.where(F.col("slot") < wall_clock(test_start))
    test = feats.where(F.col("slot") >= wall_clock(test_start))
    features = ["lag1", "lag2", "lag24", "lag168", "mean24", "hour", "weekday"]
    predictions = _fit_predict(train, test, features, "pickups", "absolute")
    test_rows, base_err, model_err = predictions.agg(
        F.count(F.lit(1)), F.avg(F.abs(F.col("pickups") - F.col("lag1"))),
        F.avg(F.abs(F.col("pickups") - F.col("prediction")))).first()
    train_rows = train.count()
    return _summary(trips.sparkSession, train_rows, test_rows, ("baseline_mae", "model_mae"), (base_err, model_err))


def zone_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_demand_forecast(load(spark, data_dir, "trips"))
