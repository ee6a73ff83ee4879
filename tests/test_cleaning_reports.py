"""The reports counted while stage 2 writes equal those computed from the stored tables."""

import tempfile
from pathlib import Path

import pytest

from strata.operators import cleaning as C
from strata.plans import trip_preset as P
from strata.plans import trips as T
from strata.plans.segment_job import SegmentJob


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("variant", ["script", "inline"])
@pytest.mark.parametrize("table", ["sf001", "odd", "none"])
def test_counted_reports_equal_computed_ones(spark, request, variant, table):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{request.getfixturevalue('sf001' if table == 'none' else table)}/trips.parquet"
    if table == "none":
        spark.read.parquet(path).limit(0).write.parquet(f"{out}/trips.parquet")
        path = f"{out}/trips.parquet"
    job = SegmentJob(spark, path, f"{out}/run", variant=variant)
    job.run([2])
    done = T.finish_cleaning(job.read("deduped"), variant)
    raw = T.with_duration(job.raw())
    expected = {
        "rule_audit": C.rule_audit(raw, P.RULES),
        "cleaning_totals": C.cleaning_totals(raw, P.RULES, P.DEDUPE_KEY),
        "cap_report": C.cap_report(done.deduped, done.caps),
        "nonzero_report": C.nonzero_report(done.capped, P.NONZERO),
        "null_report": C.null_report(done.capped),
    }
    for name, report in expected.items():
        stored = spark.read.schema(report.schema).option("header", True).csv(job.report_path(name))
        assert rows(stored) == rows(report), name
    assert rows(job.read("cleaned").exceptAll(done.cleaned)) == []
    assert job.read("cleaned").count() == done.cleaned.count()


def test_counts_need_stored_trips(spark, sf001):
    with pytest.raises(ValueError, match="stored"):
        T.clean_trips(spark.read.parquet(str(Path(sf001) / "trips.parquet")), watch=T.Watch())
