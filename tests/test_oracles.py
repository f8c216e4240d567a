"""Every job that has a DuckDB statement of its result is compared with it,
on the sf0.01 tables and on the small tables with nulls, repeats and
repeated keys.  Sorted reports are compared in order."""

from __future__ import annotations

import pytest

from meterline.plans import distributions, feed, layout, operator_jobs, redelivery, trip_stats
from tests.helpers import assert_same_rows

ORDERED = object()
UNORDERED = object()

CASES = [
    (trip_stats, name[: -len("_SQL")].lower())
    for name in sorted(dir(trip_stats)) if name.endswith("_SQL") and not name.startswith("_")
] + [
    (redelivery, name[: -len("_SQL")].lower())
    for name in sorted(dir(redelivery)) if name.endswith("_SQL") and not name.startswith("_")
] + [
    (feed, name[: -len("_SQL")].lower())
    for name in sorted(dir(feed)) if name.endswith("_SQL") and not name.startswith("_")
] + [(layout, "repartition_by_rows")]

CASES += [(distributions, "distance_percentiles_by_zone"), (distributions, "heavy_hitter_zones")]
CASES += [(operator_jobs, name[: -len("_SQL")].lower())
          for name in sorted(dir(operator_jobs)) if name.endswith("_SQL") and not name.startswith("_")]

UNORDERED_NAMES = {"count_by_key", "project_rename", "sum_by_key", "stats_by_key", "format_statistics",
                   "lookup_left_join", "sink_parquet", "repartition_by_rows", "conform_trip_feed", "trip_feed_quarantine", "dedupe_trips", "except_distinct", "reconcile_redelivery", "symmetric_difference", "table_diff", "redelivery_diff_by_digest",
                   "upsert_trip_feed", "validate_trips", "amount_consistency_check"}


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, module, name, folder):
    import os

    from tests.conftest import duckdb_over

    if module is feed and os.environ.get("TEST_SESSION_TZ", "UTC") != "UTC":
        pytest.skip("typed TIMESTAMP columns are session-zone instants; shown in the process zone")
    data_dir = os.path.join(data_root, folder)
    con = duckdb_over(data_dir)
    got = getattr(module, f"{name}_job")(spark, data_dir).collect()
    expected = con.sql(getattr(module, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(got, expected, ordered=name not in UNORDERED_NAMES)
