"""Exact quantiles by rank, against NumPy."""

import numpy as np
import pytest
from strata.operators.profiling import box_stats, quantiles
from strata.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.99, 0.995, 1.0]


@pytest.mark.parametrize("accuracy", [50, 1000, 100_000])
def test_quantiles_of_groups_equal_numpy(spark, accuracy):
    draw = np.random.default_rng(3)
    groups = {
        "normal": draw.normal(size=4001), "mostly zero": np.where(draw.random(3000) < 0.8, 0.0, draw.exponential(9, 3000)),
        "cents": np.round(draw.exponential(20, 5000), 2), "one": np.array([7.5]), "two": np.array([1.0, 2.0]),
        None: np.repeat(-3.0, 50), "negative": -draw.pareto(1, 2500),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], PROBS, accuracy=accuracy)
    found = {r.g: (r.n, list(r.q)) for r in found.collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g][0] == len(values)
        assert found[g][1] == pytest.approx(np.quantile(values, PROBS).tolist(), rel=1e-12)


def test_columns_without_values_have_no_quantiles(spark):
    df = spark.createDataFrame([(1.0, None, 1), (float("nan"), None, 2)], "x double, y double, i int")
    assert quantiles(df, ["x", "y", "i"], [0.5]) == {"x": [1.0], "y": [None], "i": [1.5]}


def test_box_stats_of_many_groups(spark):
    df = spark.range(30_000).selectExpr("nullif(id % 6000, 7) AS g", "CAST(id DIV 6000 AS double) AS x")
    found = box_stats(df, ["x"], by="g")
    assert found.count() == found.where("q1 = 1 AND median = 2 AND q3 = 3 AND whisker_high = 4 AND fliers = 0").count() == 6000
