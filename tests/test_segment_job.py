"""The staged job: laws of its answer, stage order, resuming and stored models."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import trip_preset as P
from strata.plans.segment_job import SegmentJob
from strata.sources.models import load_model, load_scaler
from tests.conftest import data_root

SMALL = dict(sample_size=800, restarts=3, sweep_ks=[2, 3, 7], sweep_restarts=2, silhouette_size=300)


@pytest.fixture(scope="module")
def finished(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = SegmentJob(spark, os.path.join(data_root(), "sf0.001", "trips.parquet"), out, **SMALL)
    result = job.run([6, 2, 1, 4, 3, 5])
    return job, [r.asDict() for r in result.collect()]


def test_answer_laws(finished):
    job, rows = finished
    cleaned = job.read("cleaned").count()
    assert len(rows) == P.FINAL_K
    assert sum(r["trips"] for r in rows) == min(SMALL["sample_size"], cleaned)
    assert sum(r["share_pct"] for r in rows) == pytest.approx(100.0)
    for r in rows:
        expected = P.DEFAULT_SEGMENT
        for rule in P.SEGMENT_RULES:
            ok = all({">": r[c] > v, ">=": r[c] >= v, "<": r[c] < v, "<=": r[c] <= v}[op]
                     for c, op, v in rule.conditions)
            if ok:
                expected = rule.label
                break
        assert r["segment_label"] == expected


def test_every_stage_is_stored(finished):
    job, _ = finished
    for name in ("cleaned", "features", "scaled", "scaler", "sweep", "model", "labels", "segments"):
        assert job.store.has(name), name
    sweep = job.read_sweep().orderBy("k").collect()
    assert [r.k for r in sweep] == SMALL["sweep_ks"]
    assert all(-1 <= r.silhouette <= 1 for r in sweep)


def test_resume_last_stage_gives_same_rows(finished, spark):
    job, rows = finished
    again = job.run([6])
    assert sorted(map(str, (r.asDict() for r in again.collect()))) == sorted(map(str, rows))


def test_resume_suffix_gives_same_rows(finished):
    job, rows = finished
    again = [r.asDict() for r in job.run([5, 6]).collect()]
    key = lambda r: (r["trips"], r["trip_miles_mean"])
    for a, b in zip(sorted(again, key=key), sorted(rows, key=key)):
        assert a["trips"] == b["trips"] and a["segment_label"] == b["segment_label"]
        assert a["trip_miles_mean"] == pytest.approx(b["trip_miles_mean"], rel=1e-9)


def test_missing_stage_input_fails_before_writing(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = SegmentJob(spark, os.path.join(data_root(), "sf0.001", "trips.parquet"), out, **SMALL)
    with pytest.raises(FileNotFoundError):
        job.run([5, 6])
    assert os.listdir(out) == []


def test_missing_raw_input_fails(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = SegmentJob(spark, os.path.join(out, "absent.parquet"), out, **SMALL)
    with pytest.raises(FileNotFoundError):
        job.run([2])


def test_stored_model_and_scaler_reload(finished, spark):
    job, _ = finished
    model = load_model(spark, job.store.path("model"), expect_features=P.FEATURES)
    assert model.k == P.FINAL_K and model.features == P.FEATURES
    with pytest.raises(ValueError):
        load_model(spark, job.store.path("model"), expect_features=list(reversed(P.FEATURES)))
    params = load_scaler(spark, job.store.path("scaler"))
    assert params.order == P.FEATURES and params.passthrough == P.PASSTHROUGH
    from strata.operators.scaling import apply_scaler
    again = apply_scaler(job.read("sample"), params, keep=[P.ID]).alias("a")
    stored = job.read("scaled").alias("b")
    diff = again.join(stored, F.col(f"a.{P.ID}") == F.col(f"b.{P.ID}")).select(*[
        F.max(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}"))).alias(c) for c in P.STANDARD]).first()
    assert all(v < 1e-12 for v in diff)


def test_reloaded_model_reproduces_labels(finished, spark):
    job, _ = finished
    from strata.plans.trips import label_rows
    model = load_model(spark, job.store.path("model"), expect_features=P.FEATURES)
    relabelled = label_rows(job.read("scaled"), model).withColumnRenamed("cluster", "again")
    joined = job.read("labels").join(relabelled, P.ID)
    assert joined.filter("cluster <> again").count() == 0
    assert joined.count() == job.read("labels").count()
