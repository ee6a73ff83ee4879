"""Seeded exact-n sampling that does not depend on partitioning or file order.

Rows are ordered by the md5 digest of '<seed>:<id>' (ties by the id) and the
first n are kept. A plain ``orderBy().limit(n)`` would merge n rows from every
partition in one task; instead the rows are first filtered on a hash
threshold that keeps slightly more than n of them in expectation (the digest
is uniform), so only about n rows are ever ranked together. The threshold is
widened in the rare case it keeps fewer than n.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import md5_order_key

_HEX_DIGITS = 15  # a 60-bit prefix of the digest, compared as a bigint


def sample_n(df: DataFrame, n: int, id_col: str, seed: int = 42, rank_col: str = "sample_rank") -> DataFrame:
    """The min(n, rows) rows with the smallest seeded digest, with their 1-based rank."""
    if n <= 0:
        raise ValueError("sample size must be positive")
    key = md5_order_key(seed, id_col)
    keyed = df.withColumn("_key", key)
    total = df.count()
    if total > n:
        space = float(16**_HEX_DIGITS)
        frac = min(1.0, (n + 8.0 * math.sqrt(n) + 64.0) / total)
        while True:
            prefix = F.conv(F.substring("_key", 1, _HEX_DIGITS), 16, 10).cast("decimal(20,0)")
            cut = F.lit(int(frac * space)).cast("decimal(20,0)")
            candidates = keyed.filter(prefix < cut) if frac < 1.0 else keyed
            if frac >= 1.0 or candidates.count() >= n:
                break
            frac = min(1.0, frac * 2.0)
        keyed = candidates
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.orderBy(F.col("_key"), F.col(id_col))).cast("bigint")
    )
    return ranked.filter(F.col(rank_col) <= n).drop("_key")
