"""Exact quantiles of any number of columns and groups, without gathering their values.

A first pass brackets every wanted rank between two approximate quantiles. A
second one counts the values inside the brackets each, and all those between
brackets together. Running sums over these counts then give the values at the
exact ranks. Only the brackets' values meet in one task per column and group:
a few hundred-thousandths of its rows, or of its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The approximate quantiles are off by at most one part in this many of the rows.
ACCURACY = 100_000


def _bounds(i: int) -> tuple[Column, Column]:
    return F.col("_between")[2 * i], F.col("_between")[2 * i + 1]


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "v",
                    accuracy: int = ACCURACY) -> DataFrame:
    """Per ``keys``: n, and ``q`` with the quantiles ``probs`` of the non-null ``value`` (double, no NaN).

    Quantiles are interpolated linearly between the two nearest ranks. Null keys
    are a group; groups without a value are left out. Every task holds about 100
    bytes per group.
    """
    v, margin = F.col(value), 3.0 / accuracy
    rows = long.select(*keys, value).where(v.isNotNull())
    near = [x for p in probs for x in (max(0.0, p - margin), min(1.0, p + margin))]
    brackets = rows.groupBy(*keys).agg(F.percentile_approx(v, F.array(*map(F.lit, near)), accuracy).alias("_between"))
    brackets = brackets.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_between")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    # Sent to all tasks by name: the rows look small where their files are, and would be sent instead.
    placed = rows.join(F.broadcast(brackets), same)
    inside, below = F.lit(False), F.lit(None).cast("double")
    for i in range(len(probs)):
        low, high = _bounds(i)
        inside = inside | v.between(low, high)
        below = F.greatest(below, F.when(high < v, high))
    # A value between brackets counts at the end of the one below it.
    cells = placed.select(*keys, F.when(inside, v).otherwise(below).alias("_at"), (~inside).alias("_gap"), v.alias("_v"))
    counts = cells.groupBy(*keys, "_at", "_gap").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    whole = Window.partitionBy(*keys)
    upto = F.sum("_c").over(whole.orderBy("_at", "_gap").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"_upto": upto, "n": F.sum("_c").over(whole)})
    first = F.col("_upto") - F.col("_c")
    picks = []
    for i, p in enumerate(probs):
        place = (F.col("n") - 1) * F.lit(float(p))
        for side, rank in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            # In few rows a rank may be the one next to its bracket, which is an end of the gap there.
            at = F.when((rank == first) | (F.col("_least") == F.col("_most")), F.col("_least")).when(
                rank == F.col("_upto") - 1, F.col("_most")).otherwise(F.raise_error(F.lit("a quantile lies outside of its bracket")))
            picks.append(F.max(F.when((first <= rank) & (rank < F.col("_upto")), at)).alias(f"_{side}{i}"))
    found = ranked.groupBy(*keys, "n").agg(*picks)
    values = []
    for i, p in enumerate(probs):
        place, lo, hi = (F.col("n") - 1) * F.lit(float(p)), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        values.append(F.when(lo == hi, lo).otherwise((F.ceil(place) - place) * lo + (place - F.floor(place)) * hi))
    return found.select(*keys, "n", F.array(*values).alias("q"))
