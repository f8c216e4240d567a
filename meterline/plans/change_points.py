"""Dates on which a zone's demand shifted against the city's.

A zone's pickups are compared with what its share of the city's would give
on each date.  Its dates are split into periods in which that ratio holds,
where every further period has to pay for itself.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import pickup_date, wall_clock
from meterline.sources.readers import load

PICKUP = "tpep_pickup_datetime"
FIRST, LAST = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
PERIOD_COST = 5.0
#: Total costs this close count as equal.
TOLERANCE = 1e-9
RESULT = "PULocationID int, start_date date, end_date date, trips bigint, expected_trips double, ratio double"


def best_split(trips: list[int], expected: list[float], period_cost: float = PERIOD_COST) -> list[int]:
    """Where the periods of the cheapest split begin.

    A period with ``o`` trips where ``e`` were expected costs
    ``period_cost - o ln(o / e)``.  Of equally cheap splits the one with the
    fewest periods is taken, then the one whose periods begin earliest.
    """
    days = len(trips)

    def cost(start: int, stop: int) -> float:
        found = sum(trips[start:stop])
        return period_cost - (found * math.log(found / math.fsum(expected[start:stop])) if found else 0.0)

    costs = {(i, j): cost(i, j) for i in range(days) for j in range(i + 1, days + 1)}
    # cheapest[p][i]: the dates from i on in p periods
    cheapest = [[math.inf] * days + [0.0]]
    for _ in range(days):
        rest = cheapest[-1]
        cheapest.append([min(costs[i, j] + rest[j] for j in range(i + 1, days + 1)) for i in range(days)] + [math.inf])
    limit = min(row[0] for row in cheapest) + TOLERANCE
    periods = next(p for p, row in enumerate(cheapest) if row[0] <= limit)
    starts, spent = [0], 0.0
    for left in range(periods - 1, 0, -1):
        start = starts[-1]
        following = next(j for j in range(start + 1, days) if spent + costs[start, j] + cheapest[left][j] <= limit)
        spent += costs[start, following]
        starts.append(following)
    return starts


def demand_change_points(trips: DataFrame, first: dt.date = FIRST, last: dt.date = LAST) -> DataFrame:
    """One row per pickup zone and period with its trips, the expected number
    and their ratio.  A zone without a shift has one row.

    Trips are counted per zone and date before anything else, so that what is
    split is one short row of dates per zone.
    """
    start, end = (wall_clock(dt.datetime.combine(d, dt.time())) for d in (first, last + dt.timedelta(days=1)))
    daily = (trips.where((F.col(PICKUP) >= start) & (F.col(PICKUP) < end) & F.col("PULocationID").isNotNull())
             .groupBy("PULocationID", pickup_date(PICKUP).alias("date")).agg(F.count("*").alias("n")))
    dates = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    city = daily.groupBy("date").agg(F.sum("n").alias("city"))
    grid = (daily.select("PULocationID").distinct().select("PULocationID", dates)
            .join(daily, ["PULocationID", "date"], "left").join(city, "date", "left").na.fill(0, ["n", "city"]))

    def split(zone: pd.DataFrame) -> pd.DataFrame:
        zone = zone.sort_values("date")
        counts, whole = zone["n"].tolist(), int(zone["city"].sum())
        expected = [sum(counts) * c / whole for c in zone["city"].tolist()]
        starts = best_split(counts, expected)
        rows = []
        for a, b in zip(starts, [*starts[1:], len(counts)]):
            found, due = sum(counts[a:b]), math.fsum(expected[a:b])
            rows.append((zone["PULocationID"].iat[0], zone["date"].iat[a], zone["date"].iat[b - 1], found, due, found / due if due else None))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in RESULT.split(", ")])

    return grid.groupBy("PULocationID").applyInPandas(split, RESULT)


def demand_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_change_points(load(spark, data_dir, "trips"))
