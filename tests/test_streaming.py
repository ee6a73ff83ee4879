"""Streams over trip files arriving one by one give the batch answers, also across a restart."""

import os
import tempfile
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from strata.operators import cleaning as C
from strata.operators import profiling as PR
from strata.plans import trip_preset as P
from strata.plans import trips as T
from strata.streaming import trips as S
from tests.conftest import data_root


def split_files(n_files, folder):
    """Copy the small trip table into ``n_files`` files in delivery order."""
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "trips.parquet"))
    step = -(-table.num_rows // n_files)
    for i in range(n_files):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


@pytest.fixture(scope="module")
def batch(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.001", "trips.parquet"))
    expected = C.drop_incomplete(T.deduplicated(raw)).collect()
    return raw, sorted(tuple(r) for r in expected)


def test_clean_stream_matches_batch_and_resumes(spark, batch):
    _, expected = batch
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "trips.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half // 2), os.path.join(src, "part-000.parquet"))
    time.sleep(0.05)
    pq.write_table(table.slice(half // 2, half - half // 2), os.path.join(src, "part-001.parquet"))
    first = S.stream_clean(spark, S.trip_source(spark, src, 1), out).count()
    time.sleep(0.05)
    pq.write_table(table.slice(half), os.path.join(src, "part-002.parquet"))
    got = S.stream_clean(spark, S.trip_source(spark, src, 1), out)
    rows = sorted(tuple(r) for r in got.collect())
    assert 0 < first < len(rows)
    assert rows == expected


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_any_order_of_arrival_gives_the_batch_answer(spark, batch, batches):
    """Made-up copies of many trips, with other ids and sometimes a missing value, arrive in random order."""
    raw, _ = batch
    changed = {"trip_id": "trip_id + 500000 - 1000000 * CAST(trip_id % 2 AS int)", "airport_fee": "nullif(airport_fee, 0)"}
    copies = raw.where("trip_id % 5 < 2").selectExpr(*[f"{changed.get(c, c)} AS {c}" for c in raw.columns])
    trips = raw.unionByName(copies)
    expected = sorted(tuple(r) for r in C.drop_incomplete(T.deduplicated(trips)).collect())
    table = trips.toArrow()
    table = table.take(np.random.default_rng(batches).permutation(table.num_rows))
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    step = -(-table.num_rows // batches)
    for i in range(batches):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
        if i == batches // 2:
            S.stream_clean(spark, S.trip_source(spark, src, 1), out)
    found = S.stream_clean(spark, S.trip_source(spark, src, 1), out)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_rule_audit_and_hourly_streams(spark, batch):
    raw, _ = batch
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_files(4, src)
    audit = {r.rule_no: (r.removed, r.seen) for r in S.stream_rule_audit(spark, S.trip_source(spark, src, 1), out).collect()}
    want = {r.rule_no: r.removed for r in C.rule_audit(T.with_duration(raw), P.RULES).collect()}
    assert {k: v[0] for k, v in audit.items()} == want
    assert {v[1] for v in audit.values()} == {raw.count()}
    hourly = S.stream_hourly_volume(spark, S.trip_source(spark, src, 2), out)
    by_hour = {}
    for r in hourly.collect():
        by_hour[r.window_start.hour] = by_hour.get(r.window_start.hour, 0) + r.trips
    assert by_hour == {r.hour: r.trips for r in PR.volume_by_hour(raw, P.PICKUP).collect()}


def test_profile_of_deliveries_merges_without_reading_them_again(spark, batch):
    raw, _ = batch
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    split_files(3, src)
    S.stream_profile(spark, S.trip_source(spark, src, 1), out)
    # A delivery that is gone can no longer be read, only its sketches can.
    os.truncate(os.path.join(src, "part-000.parquet"), 0)
    pq.write_table(pq.read_table(os.path.join(data_root(), "sf0.001", "trips.parquet")).slice(0, 100), os.path.join(src, "part-9.parquet"))
    found = {(r.period, r.column_name): r for r in S.stream_profile(spark, S.trip_source(spark, src, 1), out).collect()}
    trips = T.with_duration(raw).unionByName(T.with_duration(spark.createDataFrame(raw.toArrow().slice(0, 100)))).toPandas()
    days = trips[P.PICKUP].dt.strftime("%Y-%m-%d")
    assert {p for p, _ in found} == {"all", *days}
    for (period, column), row in found.items():
        values = trips[column][(days == period) | (period == "all")].astype(float)
        some = np.sort(values.dropna())
        assert (row.records, row.nulls) == (len(values), len(values) - len(some))
        if len(some) == 0:
            assert (row.distinct_estimate, row.min, row["median"], row.p99, row.max) == (0, None, None, None, None)
            continue
        assert (row.min, row.max) == (some[0], some[-1])
        assert row.distinct_estimate == pytest.approx(len(np.unique(some)), rel=0.1)
        for q, value in ((0.5, row["median"]), (0.99, row.p99)):
            assert (some < value).sum() <= (q + 0.002) * len(some)
            assert (some <= value).sum() >= (q - 0.002) * len(some)


def test_a_batch_writes_the_keys_of_a_day_to_one_file(spark, tmp_path):
    source = tmp_path / "trips"
    source.mkdir()
    split_files(4, source)
    S.stream_clean(spark, S.trip_source(spark, str(source)), str(tmp_path / "out"))
    files = [len(list(day.rglob("*.parquet"))) for day in (tmp_path / "out/keys").glob("pickup_date=*")]
    assert len(files) > 1 and set(files) == {1}
