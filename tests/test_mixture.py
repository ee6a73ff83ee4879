"""The mixture model against a plain fit over the same rows, and its stored form."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import mixture
from strata.operators.mixture import LEAST_VARIANCE, Mixture, fit_mixture, most_probable

COLS = ["a", "b", "flag"]


@pytest.fixture(scope="module")
def points():
    """Made-up rows: two long, crossing normal groups and a round one, with flags of different rates."""
    rng = np.random.default_rng(3)
    long = [rng.multivariate_normal([0, 0], [[4, s * 3.8], [s * 3.8, 4]], 400) for s in (1, -1)]
    normal = np.vstack([*long, rng.normal([9, 0], 0.5, (200, 2))])
    return np.column_stack([normal, rng.random(1000) < np.repeat([0.9, 0.1, 0.5], [400, 400, 200])])


@pytest.fixture(scope="module")
def frame(spark, points):
    rows = [(i, *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, a double, b double, flag double").repartition(5).persist()


def densities(x, share, mean, covariance):
    """Row by row and group by group, from the textbook formula."""
    out = np.zeros((len(x), len(share)))
    for i, row in enumerate(x):
        for g in range(len(share)):
            gap = row[:2] - mean[g][:2]
            normal = np.exp(-gap @ np.linalg.solve(covariance[g], gap) / 2) / np.sqrt(np.linalg.det(2 * np.pi * covariance[g]))
            out[i, g] = share[g] * normal * (mean[g][2] if row[2] else 1 - mean[g][2])
    return out


def plain_fit(x, labels, k):
    part, last = np.eye(k)[labels], -np.inf
    while True:
        n = part.sum(0)
        mean = (part.T @ x) / n[:, None]
        cov = [np.cov(x[:, :2].T, aweights=part[:, g], ddof=0) + LEAST_VARIANCE * np.eye(2) for g in range(k)]
        found = densities(x, n / n.sum(), mean, cov)
        likelihood = np.log(found.sum(1)).mean()
        if likelihood - last < 1e-3:
            return likelihood
        part, last = found / found.sum(1, keepdims=True), likelihood


def test_as_likely_as_the_best_plain_fit(frame, points):
    model, likelihood = fit_mixture(frame, frame, COLS[:2], COLS[2:], "id", k=3, restarts=8)
    rng = np.random.default_rng(5)
    starts = [points[rng.choice(len(points), 3, replace=False), :2] for _ in range(4)]
    best = max(plain_fit(points, ((points[:, None, :2] - s) ** 2).sum(2).argmin(1), 3) for s in starts)
    assert likelihood >= best - 0.01
    found = densities(points, model.share, model.mean, model.covariance)
    assert likelihood == pytest.approx(np.log(found.sum(1)).mean())
    assert model.share.sum() == pytest.approx(1)
    labels = {r.id: r for r in most_probable(frame, model, COLS, "id").collect()}
    assert [labels[i].segment for i in range(len(points))] == found.argmax(1).tolist()
    assert labels[7].probability == pytest.approx(found[7].max() / found[7].sum())


def test_stored_model_is_the_same(spark):
    model = Mixture(np.array([0.25, 0.75]), np.array([[1.0, 2, 0.5], [3, 4, 1]]), np.array([np.eye(2), [[2, 1], [1, 2]]]))
    again = Mixture.from_frame(model.to_frame(spark, COLS), COLS)
    for name in ("share", "mean", "covariance"):
        assert (getattr(again, name) == getattr(model, name)).all()


def test_missing_values_and_too_few_rows(spark, frame):
    odd = frame.limit(3).withColumn("a", F.lit(None).cast("double"))
    model = Mixture(np.array([1.0]), np.zeros((1, 3)), np.eye(2)[None])
    assert [(r.segment, r.probability) for r in most_probable(odd, model, COLS, "id").collect()] == [(None, None)] * 3
    assert most_probable(odd.limit(0), model, COLS, "id").collect() == []
    same = frame.select("id", F.lit(1.0).alias("a"), F.lit(1.0).alias("b"), F.lit(0.0).alias("flag"))
    with pytest.raises(ValueError, match="distinct"):
        fit_mixture(same, same, COLS[:2], COLS[2:], "id", k=2, restarts=1)


def test_a_sample_in_one_file_is_shared_out(frame, monkeypatch):
    tasks, climb = [], mixture.climb

    def watched(data, *args):
        tasks.append(data.rdd.getNumPartitions())
        return climb(data, *args)

    monkeypatch.setattr(mixture, "climb", watched)
    monkeypatch.setattr(mixture, "_SAMPLE_ROWS", 300, raising=False)
    fit_mixture(frame, frame.coalesce(1), COLS[:2], COLS[2:], "id", k=2, restarts=2)
    assert tasks == [4, 5]
