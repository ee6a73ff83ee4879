"""Co-moments of every pair of columns in one pass, each pair over the rows that have both values.

A task sums up its rows and hands on one state per pair: the number of rows,
both means, and the centred sums of squares and products. States add up, so
those of tasks, files or days give the state of all their rows together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

SUMS = ["n", "mean_x", "mean_y", "sxx", "syy", "sxy"]
SCHEMA = ", ".join(["i int", "j int", *(f"{name} double" for name in SUMS)])


def summed(values: Sequence[np.ndarray], pairs: Sequence[tuple[int, int]]) -> np.ndarray:
    """The state of each pair of ``values`` (one array per column, NaN where missing)."""
    states = np.zeros((len(pairs), len(SUMS)))
    present = [~np.isnan(v) for v in values]
    for state, (i, j) in zip(states, pairs, strict=True):
        both = present[i] & present[j]
        x, y = values[i][both], values[j][both]
        if len(x):
            # Measured from a value of its own, a constant column has no spread at all.
            mean_x, mean_y = x[0] + (x - x[0]).mean(), y[0] + (y - y[0]).mean()
            dx, dy = x - mean_x, y - mean_y
            state[:] = len(x), mean_x, mean_y, dx @ dx, dy @ dy, dx @ dy
    return states


def added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The states of the rows of ``a`` and ``b`` together."""
    n = a[:, 0] + b[:, 0]
    share = b[:, 0] / np.maximum(n, 1)
    gap = b[:, 1:3] - a[:, 1:3]
    between = np.stack([gap[:, 0] ** 2, gap[:, 1] ** 2, gap[:, 0] * gap[:, 1]], axis=1)
    spread = a[:, 3:] + b[:, 3:] + between * (a[:, 0] * share)[:, None]
    return np.column_stack([n, a[:, 1:3] + gap * share[:, None], spread])


def co_moments(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """i, j (positions in ``columns``, i <= j), n, sxx, syy, sxy; pairs without a common row are left out.

    The columns are doubles; null and NaN count as missing.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))

    def task_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(pairs), len(SUMS)))
        with np.errstate(invalid="ignore", over="ignore"):
            for batch in batches:
                values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                total = added(total, summed(values, pairs))
        found = total[:, 0] > 0
        i, j = np.array(pairs, np.int32)[found].T
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), *map(pa.array, total[found].T.copy())], ["i", "j", *SUMS])

    states = df.select(*[c.alias(f"_{i}") for i, c in enumerate(columns)]).mapInArrow(task_states, SCHEMA)
    pair = Window.partitionBy("i", "j")
    # Means are compared with the least of them, which keeps the sums small and a constant exact.
    x, y = (F.col(m) - F.min(m).over(pair) for m in ("mean_x", "mean_y"))
    n, dx, dy = F.col("n"), F.col("_dx"), F.col("_dy")
    sums = states.withColumns({"_dx": x, "_dy": y}).groupBy("i", "j").agg(
        F.sum(n).alias("n"), F.sum(n * dx).alias("_x"), F.sum(n * dy).alias("_y"),
        F.sum(F.col("sxx") + n * dx * dx).alias("_xx"), F.sum(F.col("syy") + n * dy * dy).alias("_yy"),
        F.sum(F.col("sxy") + n * dx * dy).alias("_xy"))
    return sums.select("i", "j", n.cast("bigint").alias("n"), (F.col("_xx") - F.col("_x") * F.col("_x") / n).alias("sxx"),
                       (F.col("_yy") - F.col("_y") * F.col("_y") / n).alias("syy"),
                       (F.col("_xy") - F.col("_x") * F.col("_y") / n).alias("sxy"))
