"""Co-moments against numpy: missing values per pair, constants, large offsets and any partitioning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators.comoments import co_moments


@pytest.mark.parametrize("parts", [1, 7])
def test_pairs_match_numpy(spark, parts):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(2000, 4)) * [1, 50, 1e-3, 0] + [0, 1e6, 5, 0.1]
    values[:, 1] += 30 * values[:, 0]
    values[rng.random(values.shape) < 0.2] = np.nan
    df = spark.createDataFrame(pd.DataFrame(values, columns=list("abcd"))).repartition(parts)
    found = {(r.i, r.j): r for r in co_moments(df, [F.col(c) for c in "abcd"]).collect()}
    assert len(found) == 10
    for (i, j), row in found.items():
        x, y = values[~np.isnan(values[:, [i, j]]).any(axis=1)][:, [i, j]].T
        assert row.n == len(x)
        dx, dy = x - x.mean(), y - y.mean()
        for got, want in ((row.sxx, dx @ dx), (row.syy, dy @ dy), (row.sxy, dx @ dy)):
            assert got == pytest.approx(want, rel=1e-9, abs=1e-9)
        if 3 in (i, j):  # a constant has no spread, not even a rounding error
            assert (row.sxx if i == 3 else row.syy) == 0


def test_no_rows_and_no_common_rows(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0)], "a double, b double")
    pairs = co_moments(df, [F.col("a"), F.col("b")])
    assert {(r.i, r.j, r.n, r.sxx) for r in pairs.collect()} == {(0, 0, 1, 0.0), (1, 1, 1, 0.0)}
    assert co_moments(df.limit(0), [F.col("a"), F.col("b")]).isEmpty()
