"""Mixture models: overlapping, elongated groups, fitted to all rows by expectation-maximisation.

Within a group some columns are jointly normal and others are independent
flags. In every round each task weighs its rows under all models and hands on
one row of sums per model and group; the driver only sees those sums added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.shipping import ship_with_tasks
from strata.operators.clustering import kmeans_candidates, nearest

ship_with_tasks(__name__)

#: Added to each variance, so that no group shrinks to a point.
LEAST_VARIANCE = 0.001
_PORTION = 4096
#: Rows of the sample in a task. A stored sample is one file, which one task would read alone.
_SAMPLE_ROWS = 32_768


@dataclass(frozen=True)
class Clusters:
    """K-Means clusters as a start: each row belongs to its nearest centre alone."""

    centers: np.ndarray

    def weigh(self, x: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.eye(len(self.centers))[nearest(x, self.centers)[0]], np.full(len(x), -np.inf)


@dataclass(frozen=True)
class Mixture:
    """Groups with their share of the rows, means (normal columns, then flags) and covariances."""

    share: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def factors(self) -> np.ndarray:
        """What a row's ``_terms`` are multiplied with to give its log-likelihood in every group."""
        n = self.covariance.shape[1]
        normal, precise = self.mean[:, :n], np.linalg.inv(self.covariance)
        pull = (precise @ normal[:, :, None])[:, :, 0]
        rate, other = (np.log(np.clip(r, 1e-300, 1)) for r in (self.mean[:, n:], 1 - self.mean[:, n:]))
        alone = np.log(np.maximum(self.share, 1e-300)) + other.sum(1) - (
            np.linalg.slogdet(self.covariance)[1] + n * math.log(2 * math.pi) + (pull * normal).sum(1)) / 2
        return np.column_stack([alone, pull, rate - other, precise.reshape(len(alone), n * n) / -2]).T

    def weigh(self, x: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's probability of every group, and its log-likelihood."""
        part = terms @ self.factors
        top = part.max(1)
        part -= top[:, None]
        np.exp(part, out=part)
        total = part.sum(1)
        part /= total[:, None]
        return part, top + np.log(total)

    def to_frame(self, spark: SparkSession, cols: Sequence[str]) -> DataFrame:
        """One row per group: segment, share, a mean per column, and the covariance row by row."""
        rows = [(i, float(s), *map(float, m), [float(v) for v in c.ravel()])
                for i, (s, m, c) in enumerate(zip(self.share, self.mean, self.covariance, strict=True))]
        means = ", ".join(f"`{c}` double" for c in cols)
        return spark.createDataFrame(rows, f"segment int, share double, {means}, covariance array<double>")

    @staticmethod
    def from_frame(stored: DataFrame, cols: Sequence[str]) -> Mixture:
        """The model that ``to_frame`` described."""
        rows = stored.orderBy("segment").collect()
        n = math.isqrt(len(rows[0].covariance))
        return Mixture(
            np.array([r.share for r in rows]), np.array([[r[c] for c in cols] for r in rows]),
            np.array([r.covariance for r in rows]).reshape(-1, n, n),
        )


def _rows(batch: pa.RecordBatch, cols: Sequence[str]) -> Iterator[np.ndarray]:
    x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols])
    for i in range(0, len(x), _PORTION):
        yield x[i : i + _PORTION]


def _terms(x: np.ndarray, n: int) -> np.ndarray:
    """A one, the values, and the products of the first ``n`` of them, for each row."""
    return np.column_stack([np.ones(len(x)), x, (x[:, :n, None] * x[:, None, :n]).reshape(len(x), n * n)])


def _round(data: DataFrame, cols: Sequence[str], n: int, models: dict[int, Clusters | Mixture]) -> dict[int, tuple[Mixture, float]]:
    """For every model the next one, and the mean log-likelihood of the rows under the given one."""
    width = 2 + len(cols) + n * n  # rows, log-likelihood, sums, products of the normal columns
    names = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for x in _rows(batch, cols):
                terms = _terms(x, n)
                for number, model in models.items():
                    part, likelihood = model.weigh(x, terms)
                    for group, total in enumerate(part.T @ terms):
                        first = likelihood.sum() if group == 0 else 0.0
                        found = np.concatenate([[total[0], first], total[1:]])
                        sums[number, group] = sums.get((number, group), 0) + found
        if sums:
            keys = np.array(list(sums), np.int32)
            values = np.stack(list(sums.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), *map(pa.array, values.T.copy())], ["model", "segment", *names])

    schema = f"model int, segment int, {', '.join(f'{c} double' for c in names)}"
    added = data.mapInArrow(run, schema).groupBy("model", "segment").agg(*[F.sum(c).alias(c) for c in names])
    totals: dict[int, list] = {}
    for row in sorted(added.collect()):
        totals.setdefault(row.model, []).append(row[2:])
    return {number: _model(np.array(rows), len(cols), n) for number, rows in totals.items()}


def _model(sums: np.ndarray, d: int, n: int) -> tuple[Mixture, float]:
    rows = np.maximum(sums[:, 0], 1e-12)
    mean = sums[:, 2 : 2 + d] / rows[:, None]
    products = sums[:, 2 + d :].reshape(-1, n, n) / rows[:, None, None]
    covariance = products - mean[:, :n, None] * mean[:, None, :n] + LEAST_VARIANCE * np.eye(n)
    return Mixture(rows / rows.sum(), mean, covariance), float(sums[0, 1] / rows.sum())


def climb(data: DataFrame, cols: Sequence[str], n: int, starts: Sequence[Clusters | Mixture],
          least_gain: float, most_rounds: int = 1000) -> list[tuple[Mixture, float]]:
    """Improve all starts in shared passes until a round gains less than ``least_gain``.

    Gives each model with its mean log-likelihood per row. The first ``n`` of
    ``cols`` are normal, the others flags.
    """
    active: dict[int, Clusters | Mixture] = dict(enumerate(starts))
    before = dict.fromkeys(active, -math.inf)
    done: dict[int, tuple[Mixture, float]] = {}
    for _ in range(most_rounds):
        for i, (improved, likelihood) in _round(data, cols, n, active).items():
            if isinstance(active[i], Mixture) and likelihood - before[i] < least_gain:
                done[i] = (active.pop(i), likelihood)
            else:
                active[i], before[i] = improved, likelihood
        if not active:
            return [done[i] for i in sorted(done)]
    raise RuntimeError(f"the mixture still improves after {most_rounds} rounds")


def fit_mixture(df: DataFrame, sample: DataFrame, normal: Sequence[str], flags: Sequence[str], id_col: str,
                k: int = 7, restarts: int = 20, seed: int = 42) -> tuple[Mixture, float]:
    """A mixture of ``k`` groups over all rows of ``df``, and its mean log-likelihood per row.

    ``restarts`` K-Means runs compete as starts on ``sample`` (scaled rows of
    ``df``); the most likely outcome is then fitted to all rows. Rows with a
    missing value take no part. Fewer than ``k`` distinct rows in the sample
    are an error.
    """
    cols, n = [*normal, *flags], len(normal)
    starts = [Clusters(c.centers) for c in kmeans_candidates(sample, cols, id_col, {k: restarts}, seed)]

    spread = sample.repartition(max(1, math.ceil(sample.count() / _SAMPLE_ROWS)), id_col)

    def climbed(rows: DataFrame, starts: Sequence[Clusters | Mixture], least_gain: float) -> tuple[Mixture, float]:
        data = rows.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return max(climb(data, cols, n, starts, least_gain), key=lambda found: found[1])
        finally:
            data.unpersist()

    return climbed(df, [climbed(spread, starts, 1e-3)[0]], 1e-4)


def most_probable(df: DataFrame, model: Mixture, cols: Sequence[str], id_col: str) -> DataFrame:
    """Each row's most probable segment and its probability; both null where a value is missing."""
    n = model.covariance.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.concatenate([np.zeros((0, len(model.share))), *(model.weigh(x, _terms(x, n))[0] for x in _rows(batch, cols))])
            missing = np.isnan(part).any(1)
            yield pa.RecordBatch.from_arrays([
                batch.column(id_col), pa.array(part.argmax(1).astype(np.int32), mask=missing), pa.array(part.max(1), mask=missing),
            ], [id_col, "segment", "probability"])

    rows = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols])
    return rows.mapInArrow(run, f"`{id_col}` {dict(df.dtypes)[id_col]}, segment int, probability double")
