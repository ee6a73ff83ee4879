"""Jobs follow an input that changes within one session, and resuming needs an earlier run."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from strata.operators.cleaning import dedupe
from strata.operators.profiling import describe
from strata.plans import trip_jobs as J


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_a_replaced_table_is_read_anew(spark, sf001, tmp_path, prefix):
    trips = spark.read.parquet(os.path.join(sf001, "trips.parquet"))
    for rows in (500, 900):
        new = str(tmp_path / f"new-{rows}")
        trips.orderBy("trip_id").limit(rows).coalesce(1).write.parquet(new)
        shutil.copytree(new, tmp_path / "trips.parquet", dirs_exist_ok=True)
        for old in set(os.listdir(tmp_path / "trips.parquet")) - set(os.listdir(new)):
            os.remove(tmp_path / "trips.parquet" / old)
        data = f"{prefix}{tmp_path}"
        assert J.table_shape(spark, data).first()[0] == rows
        cleaned = J.clean_trips(spark, data).count()
        assert 0.8 * rows < cleaned <= rows
        assert {r["count"] for r in J.describe_features(spark, data).collect()} == {cleaned}


def test_resume_without_an_earlier_run_writes_nothing(spark, sf001, tmp_path):
    shutil.copy(os.path.join(sf001, "trips.parquet"), tmp_path / "trips.parquet")
    with pytest.raises(FileNotFoundError):
        J.resume_segment_trips(spark, str(tmp_path))
    store = J.trip_job(spark, str(tmp_path)).store
    assert not any(store.has(n) for n in ("cleaned", "features", "scaled", "model", "labels", "segments"))


def test_dedupe_with_null_keys_and_repeated_ids(spark):
    rows = [(1, 5.0, None, "a"), (2, 5.0, None, "b"), (3, None, None, "c"), (4, None, None, "d"), (4, None, None, "d"), (5, 0.0, 1, "e"), (6, -0.0, 1, "f"), (7, 1.0, 1, "g")]
    df = spark.createDataFrame(rows, "id int, x double, y int, z string")
    assert sorted(r.z for r in dedupe(df, ["x", "y"], "id").collect()) == ["a", "c", "e", "g"]


def test_late_records_and_revenue_add_up(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "trips.parquet"))
    late = J.late_records(spark, sf001).collect()
    assert sum(r.records for r in late) == raw.count()
    before = raw.where(F.col("pickup_datetime") < F.lit("2022-01-01").cast("timestamp_ntz")).count()
    assert sum(r.late for r in late) == before
    assert J.trip_job(spark, sf001).read("late_records").count() == before
    revenue = J.segment_revenue(spark, sf001).collect()
    cleaned = J.clean_trips(spark, sf001)
    fares = raw.join(cleaned.select("trip_id"), "trip_id").agg(F.sum("base_passenger_fare")).first()[0]
    assert sum(r.trips for r in revenue) == cleaned.count()
    assert sum(r.fare_total for r in revenue) == pytest.approx(fares)
    assert sum(r.fare_share_pct for r in revenue) == pytest.approx(100)


def test_scaled_distribution_counts_every_row(spark, sf001):
    found = J.scaled_distribution(spark, sf001).collect()
    rows = J.scale_features(spark, sf001).count()
    columns = {r.column_name for r in found}
    assert len(columns) == 7
    assert all(sum(r["count"] for r in found if r.column_name == c) == rows for c in columns)


def test_describe_against_numpy(spark):
    import numpy as np

    values = np.round(np.random.default_rng(1).normal(size=101), 2)
    row = describe(spark.createDataFrame([(float(v),) for v in values], "v double"), ["v"], 3).first()
    expected = [values.mean(), values.std(ddof=1), values.min(), *np.percentile(values, [25, 50, 75]), values.max()]
    assert list(row)[2:] == pytest.approx(expected, abs=6e-4)
