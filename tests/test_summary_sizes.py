"""Column summaries send only their fitted values to all tasks, never the rows."""

import pytest
from strata.operators import profiling as PR
from strata.operators.cleaning import fit_caps

ROWS = 1_200_000


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    """Many rows in a small file, so that the table looks small enough to be sent whole."""
    path = f"{tmp_path_factory.mktemp('packed')}/rows"
    spark.range(ROWS).selectExpr("CAST(id % 5 AS double) AS x").coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "60m")
    yield spark.read.parquet(path)
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_histogram_with_median(packed):
    found = PR.histogram(packed, ["x"], bins=5, with_median=True).collect()
    assert [(r["count"], r.median) for r in found] == [(ROWS // 5, 2.0)] * 5


def test_describe(packed):
    found = PR.describe(packed, ["x"]).first()
    assert (found["count"], found.mean, found.q25, found.q50, found.q75) == (ROWS, 2.0, 1.0, 2.0, 3.0)


def test_describe_derived_columns(packed):
    found = PR.describe(packed.selectExpr("x / 8 AS y", "-x AS z"), ["y", "z"], 3).collect()
    assert [(r.q25, r.q50, r.q75) for r in found] == [(0.125, 0.25, 0.375), (-3.0, -2.0, -1.0)]


def test_trimmed_histogram(packed):
    found = PR.histogram(packed, ["x"], bins=4, trim_q=0.7).collect()
    assert [r["count"] for r in found] == [ROWS // 5] * 4


def test_outliers(packed):
    found = PR.iqr_outliers(packed, ["x"]).first()
    assert (found.q1, found.q3, found.outliers) == (1.0, 3.0, 0)


def test_numeric_summary(packed):
    found = PR.numeric_summary(packed, ["x"]).first()
    assert (found.median, found.p99, found.pct_zero) == (2.0, 4.0, 20.0)


def test_numeric_summary_of_decimals(packed):
    found = PR.numeric_summary(packed.selectExpr("CAST(x / 4 AS decimal(12, 2)) AS d"), ["d"]).first()
    assert (found.median, found.p99, found.max) == (0.5, 1.0, 1.0)


def test_box_stats(packed):
    found = PR.box_stats(packed, ["x"]).first()
    assert (found.q1, found.median, found.q3, found.whisker_low, found.whisker_high) == (1.0, 2.0, 3.0, 0.0, 4.0)


def test_quantiles_of_several_columns(packed):
    assert PR.quantiles(packed.selectExpr("x", "x + 1 AS y"), ["x", "y"], [0.5]) == {"x": [2.0], "y": [3.0]}


def test_caps(packed):
    assert fit_caps(packed, ["x"], 0.995) == {"x": 4.0}


def test_caps_with_missing_values(packed):
    assert fit_caps(packed.selectExpr("nullif(x, 4.0D) AS x"), ["x"], 0.995) == {"x": 3.0}
