"""Zone name conflicts under Unicode case folding."""

from __future__ import annotations

from meterline.plans import zone_lookup

ZONES_DDL = "LocationID string, Borough string, Zone string, service_zone string"


def test_conflicts_fold_case_and_padding(spark):
    # zone names made up for the test: folding maps 'ß' to 'ss', padding is ignored
    rows = [("10", "B", "Straße Nord", "s"), ("2", "B", "STRASSE NORD ", "s"), ("33", "B", " strasse nord", "s"),
            ("4", "B", "Quay", "s"), ("5", "B", "Quay", "s"), ("5", "B", "quay", "s"), ("6", "B", "Alone", "s")]
    got = {r.zone_key: (r.location_ids, r.id_count) for r in
           zone_lookup.zone_name_conflicts(spark.createDataFrame(rows, ZONES_DDL)).collect()}
    assert got == {"strasse nord": (["2", "10", "33"], 3), "quay": (["4", "5"], 2)}


def test_conflicts_match_python_folding(spark, sf_dir):
    zones = spark.read.parquet(f"{sf_dir}/zones.parquet")
    by_key = {}
    for r in zones.collect():
        by_key.setdefault(r.Zone.strip().casefold(), set()).add(r.LocationID)
    expected = {k: sorted(v, key=int) for k, v in by_key.items() if len(v) >= 2}
    got = {r.zone_key: r.location_ids for r in zone_lookup.zone_name_conflicts(zones).collect()}
    assert got == expected
