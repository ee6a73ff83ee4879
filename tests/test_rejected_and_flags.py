"""Rejected records complete the cleaned ones, and flags are counted against the zones."""

import os

import pytest
from pyspark.sql import functions as F
from strata.plans import trip_jobs as J


def test_cleaned_and_rejected_add_up(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "trips.parquet"))
    rejected = J.rejected_trips(spark, sf001)
    ids = [r.trip_id for r in rejected.select("trip_id").union(J.clean_trips(spark, sf001).select("trip_id")).collect()]
    assert sorted(ids) == sorted(r.trip_id for r in raw.select("trip_id").collect())
    found = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    rules = {f"rule {r.rule_no}": r.removed for r in J.rule_audit(spark, sf001).collect() if r.removed}
    assert {k: v for k, v in found.items() if k.startswith("rule")} == rules
    assert found.get("duplicate", 0) == J.duplicate_count(spark, sf001).first().duplicates
    assert rejected.where((F.col("reason") == "duplicate") != F.col("kept_trip_id").isNotNull()).isEmpty()


def test_flags_against_zones(spark, sf001):
    zone = {r.location_id: r.service_zone for r in spark.read.parquet(os.path.join(sf001, "zones.parquet")).collect()}
    ends = {r.trip_id: {zone.get(r.PULocationID), zone.get(r.DOLocationID)}
            for r in spark.read.parquet(os.path.join(sf001, "trips.parquet")).collect()}
    features = J.engineer_features(spark, sf001).collect()
    for row in J.zone_flag_check(spark, sf001).collect():
        name = {"is_congestion_zone": "Core Zone", "is_airport_trip": "Airports"}[row.flag]
        cases = [(r[row.flag] == 1, name in ends[r.trip_id]) for r in features]
        wanted = [cases.count(c) for c in ((True, True), (True, False), (False, True), (False, False))]
        assert [row.both, row.flag_only, row.zone_only, row.neither] == wanted
        assert row.agree_pct == pytest.approx(100 * (wanted[0] + wanted[3]) / len(features))
