"""Importance of zones in the pickup-to-dropoff trip graph.

Each trip with both zone ids adds weight 1 to the directed edge from its
pickup to its dropoff zone.  The rank is the stationary distribution of a
random walk that follows an edge with probability proportional to its
weight (with probability 0.85) or jumps to a uniformly chosen zone; from a
zone with no outgoing trips it always jumps uniformly.

The heavy step -- turning trips into edge weights -- is one aggregation
with partial aggregation before its shuffle.  The walk then iterates on
the edge table (at most zones squared rows) and the rank vector (one row
per zone), kept together as one row per zone with its outgoing edges: each
step sends every zone's rank along its edges and sums what arrives at each
zone, and the total mass that jumps uniformly is a window sum over the
(one row per zone) result.  Every few steps the ranks are checkpointed to
the shared checkpoint folder, which cuts the lineage and lets a lost
executor's work be recomputed from the last checkpoint, and the change of
the last step bounds the remaining error, which decides when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.plans.workspace import shared_root
from meterline.sources.readers import load

DAMPING = 0.85
# Relative error allowed in every rank.
TOLERANCE = 1e-6
# Steps between convergence checks (each check checkpoints the ranks).
CHECK_EVERY = 4
# Upper limit on steps; the error bound is met long before on trip graphs.
MAX_STEPS = 1_000


def trip_graph(trips: DataFrame, src: str = "PULocationID", dst: str = "DOLocationID") -> DataFrame:
    """One row per node: ``node`` and ``out``, its outgoing edges as an array
    of (``dst``, ``p``) with ``p`` the edge's share of the node's outgoing
    weight (empty for a node without outgoing trips).  Trips are read once,
    to count their pairs of zones; nodes and edges both come from the counts."""
    shared_root(trips.sparkSession)
    pairs = trips.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("w")).checkpoint()
    edges = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    out = (edges.withColumn("out_w", F.sum("w").over(Window.partitionBy("src")))
           .groupBy(F.col("src").alias("node"))
           .agg(F.collect_list(F.struct("dst", (F.col("w") / F.col("out_w")).alias("p"))).alias("out")))
    ids = (pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
           .where(F.col("node").isNotNull()).distinct())
    return ids.join(out, "node", "left").select(
        "node", F.coalesce("out", F.array().cast("array<struct<dst:int,p:double>>")).alias("out"))


def error_bound(change: float, nodes: int, damping: float = DAMPING) -> float:
    """Largest relative error of any rank, given the L1 change of the last step.

    A step contracts L1 distances by ``damping``, so the distance to the
    solution is at most ``damping / (1 - damping)`` times the last change;
    every rank is at least ``(1 - damping) / nodes``.
    """
    return damping / (1 - damping) * change * nodes / (1 - damping)


def walk_step(state: DataFrame, n: int, damping: float) -> DataFrame:
    """One step of the walk over ``state`` (node, out, rank), reading the
    state once: every node sends ``rank * p`` along its edges plus a
    zero-weight row to itself that carries its edges and, for a node without
    edges, its rank as mass that jumps uniformly."""
    sends = F.concat(
        F.transform("out", lambda e: F.struct(e["dst"].alias("to"), (F.col("rank") * e["p"]).alias("amount"),
                                                 F.lit(False).alias("own"))),
        F.array(F.struct(F.col("node").alias("to"), F.lit(0.0).alias("amount"), F.lit(True).alias("own"))))
    moved = state.select("node", "out", "rank", F.explode(sends).alias("s")).select(
        F.col("s.to").alias("node"), F.col("s.amount").alias("amount"),
        F.when(F.col("s.own"), F.col("out")).alias("own_out"),
        F.when(F.col("s.own") & (F.size("out") == 0), F.col("rank")).alias("jump"),
        F.when(F.col("s.own"), F.col("rank")).alias("previous"))
    gathered = moved.groupBy("node").agg(
        F.sum("amount").alias("inflow"), F.max("own_out").alias("out"),
        F.coalesce(F.sum("jump"), F.lit(0.0)).alias("jump"), F.max("previous").alias("previous"))
    jumped = F.sum("jump").over(Window.partitionBy())
    rank = F.lit((1 - damping) / n) + F.lit(damping) * (F.col("inflow") + jumped / F.lit(float(n)))
    return gathered.select("node", "out", rank.alias("rank"), "previous")


def zone_rank(trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
              max_steps: int = MAX_STEPS) -> DataFrame:
    """Rank of every zone id in the trip graph (ranks add up to 1), each
    within ``tolerance`` relative error."""
    spark = trips.sparkSession
    graph = trip_graph(trips).checkpoint(eager=True)
    n = graph.count()
    if n == 0:
        return spark.createDataFrame([], "zone_id int, rank double")
    state = graph.withColumn("rank", F.lit(1.0 / n))
    for step in range(1, max_steps + 1):
        state = walk_step(state.select("node", "out", "rank"), n, damping)
        if step % CHECK_EVERY == 0 or step == max_steps:
            state = state.checkpoint(eager=True)
            change = state.agg(F.sum(F.abs(F.col("rank") - F.col("previous")))).first()[0]
            if error_bound(change, n, damping) <= tolerance:
                break
    else:
        raise RuntimeError(f"ranks are not within {tolerance} after {max_steps} steps")
    return state.select(F.col("node").cast("int").alias("zone_id"), "rank").orderBy("zone_id")


def zone_flow_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_rank(load(spark, data_dir, "trips"))
