"""Groups of zones that exchange many trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.workspace import fresh_path, shared_root
from meterline.sources.readers import load

FROM, TO = "PULocationID", "DOLocationID"


def _stored(df: DataFrame) -> DataFrame:
    """The rows written and read again.  A checkpoint would hand on what the
    planner knows of the columns, which grows from pass to pass."""
    path = fresh_path(df.sparkSession, "zone_communities")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _merges(links: DataFrame, ends: int) -> DataFrame:
    """The groups that are joined now (``old``), with the group they become
    part of (``new``) and its ``ends``.

    Two groups are joined if each is the other's closest.  Closeness is the
    number of trips between them over the number that chance would give them;
    only above 1 does joining them raise modularity.
    """
    times = F.col("trips").cast("double") * ends / F.col("a_ends") / F.col("b_ends")
    close = (links.where("a < b").withColumn("times", times).where("times > 1")
             .select("a", "b", F.struct("times", (-F.col("a")).alias("a"), (-F.col("b")).alias("b"),
                                        (F.col("a_ends") + F.col("b_ends")).alias("ends")).alias("rank")))
    best = close.select(F.explode(F.array("a", "b")).alias("group"), "rank").groupBy("group").agg(F.max("rank").alias("rank"))
    return (best.groupBy("rank").count().where("count = 2")
            .select(F.explode(F.array(-F.col("rank.a"), -F.col("rank.b"))).alias("old"), (-F.col("rank.a")).alias("new"), "rank.ends"))


def _joined(links: DataFrame, merges: DataFrame) -> DataFrame:
    """The links after the merges, of which there are fewer than zones."""
    for side in ("a", "b"):
        change = F.broadcast(merges.toDF("old", "new", "new_ends"))
        links = links.join(change, F.col(side) == F.col("old"), "left").withColumns({
            side: F.coalesce("new", side), f"{side}_ends": F.coalesce("new_ends", f"{side}_ends")}).drop("old", "new", "new_ends")
    return (links.select("*", F.struct(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).alias("pair"))
            .groupBy("pair").agg(F.sum("trips").alias("trips"), F.flatten(F.collect_list("members")).alias("members"),
                                 F.max(F.when(F.col("a") == F.col("pair.a"), F.col("a_ends")).otherwise(F.col("b_ends"))).alias("a_ends"),
                                 F.max(F.when(F.col("b") == F.col("pair.b"), F.col("b_ends")).otherwise(F.col("a_ends"))).alias("b_ends"))
            .select("pair.*", "trips", "members", "a_ends", "b_ends"))


def zone_communities(trips: DataFrame) -> DataFrame:
    """Puts every zone into a community: ``zone_id``, ``community`` (its
    smallest zone id) and ``share_within``, the share of the community's pickups
    and dropoffs that belong to trips within it.

    Zones start alone.  In each pass all pairs of groups that are each other's
    closest are joined, as long as that raises modularity.  Trips are read
    once, to count them per pair of zones; the passes work on those counts.
    Trips without one of the zones are left out.
    """
    shared_root(trips.sparkSession)
    pairs = (trips.where(F.col(FROM).isNotNull() & F.col(TO).isNotNull())
             .groupBy(F.least(FROM, TO).alias("a"), F.greatest(FROM, TO).alias("b")).agg(F.count(F.lit(1)).alias("trips")).checkpoint())
    # a trip has two ends, both in one zone if it stays there
    sizes = pairs.select(F.explode(F.array("a", "b")).alias("zone"), "trips").groupBy("zone").agg(F.sum("trips").alias("ends")).checkpoint()
    ends = sizes.agg(F.sum("ends")).first()[0]
    alone = sizes.select(F.col("zone").alias("a"), F.col("zone").alias("b"), F.lit(0).alias("trips"), F.array("zone").alias("members"))
    links = pairs.withColumn("members", F.lit(None).cast("array<int>")).unionByName(alone)
    for side in ("a", "b"):
        links = links.join(sizes.toDF(f"{side}_zone", f"{side}_ends"), F.col(side) == F.col(f"{side}_zone")).drop(f"{side}_zone")
    links = links.checkpoint()
    while True:
        merges = _stored(_merges(links, ends))
        if merges.isEmpty():
            break
        links = _stored(_joined(links, merges))
    return (links.where("a = b").groupBy("a", "a_ends").agg(F.sum("trips").alias("trips"), F.flatten(F.collect_list("members")).alias("members"))
            .select(F.explode("members").alias("zone_id"), F.col("a").alias("community"), (2 * F.col("trips") / F.col("a_ends")).alias("share_within")))


def zone_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_communities(load(spark, data_dir, "trips"))
