"""Turning cluster labels into profiled, named segments.

Profiles are grouped aggregates keyed by the cluster, so they are computed
where the rows are; what comes out is one row per cluster. Operations on
profiles (naming, normalising) work on those k rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import round_half_even
from strata.operators.profiling import box_stats


@dataclass(frozen=True)
class SegmentRule:
    """``label`` applies when every (column, op, value) condition holds."""

    label: str
    conditions: tuple[tuple[str, str, float], ...]

    def holds(self) -> Column:
        ops = {">": lambda c, v: c > v, ">=": lambda c, v: c >= v, "<": lambda c, v: c < v,
               "<=": lambda c, v: c <= v}
        cond = F.lit(True)
        for col, op, value in self.conditions:
            cond = cond & ops[op](F.col(col), F.lit(value))
        return cond


def attach_labels(features: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Put cluster labels back on rows by id (inner join)."""
    return features.join(labels, on=id_col, how="inner")


def inverse_log(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """``name`` = exp(x) - 1 of each log column, undoing ln(1 + x)."""
    out = df
    for src, name in mapping.items():
        out = out.withColumn(name, F.expm1(F.col(src)))
    return out


def cluster_sizes(labels: DataFrame, by: str = "cluster", count_name: str = "trips") -> DataFrame:
    """Rows and % share per cluster, with the number of clusters on every row."""
    w = Window.partitionBy(F.lit(1))
    sizes = labels.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    return sizes.select(
        F.col(by).cast("int").alias(by), count_name,
        (F.col(count_name) * 100.0 / F.sum(count_name).over(w)).alias("share_pct"),
        F.count(F.lit(1)).over(w).cast("int").alias("clusters"),
    ).orderBy(by)


def size_balance(sizes: DataFrame, threshold: float = 0.3, count_name: str = "trips") -> DataFrame:
    """Smallest / largest cluster size; balanced only when strictly above ``threshold``."""
    bal = F.try_divide(F.min(count_name).cast("double"), F.max(count_name).cast("double"))
    return sizes.agg(
        F.min(count_name).cast("bigint").alias("smallest"),
        F.max(count_name).cast("bigint").alias("largest"),
        bal.alias("balance"),
    ).withColumn("balanced", F.coalesce(F.col("balance") > F.lit(threshold), F.lit(False)))


def cluster_profile(df: DataFrame, cols: Sequence[str], by: str = "cluster") -> DataFrame:
    """``<col>_mean`` and interpolated ``<col>_median`` per cluster."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}_mean"), F.percentile(v, F.lit(0.5)).alias(f"{c}_median")]
    return df.groupBy(F.col(by).cast("int").alias(by)).agg(*aggs).orderBy(by)


def label_segments(profile: DataFrame, rules: Sequence[SegmentRule], default: str = "Unclassified",
                   by: str = "cluster", keep: Sequence[str] = ()) -> DataFrame:
    """The label of the first rule that holds on each cluster's (unrounded) means."""
    expr = None
    for r in rules:
        expr = F.when(r.holds(), F.lit(r.label)) if expr is None else expr.when(r.holds(), F.lit(r.label))
    label = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    return profile.select(by, *keep, label.alias("segment_label"))


def normalize_profile(profile: DataFrame, cols: Sequence[str], by: str = "cluster") -> DataFrame:
    """Min-max of each column across clusters; a column equal in all clusters is left unchanged."""
    w = Window.partitionBy(F.lit(1))
    out = []
    for c in cols:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        out.append(F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.col(c)).alias(c))
    return profile.select(by, *out).orderBy(by)


def cluster_box_stats(df: DataFrame, cols: Sequence[str], by: str = "cluster") -> DataFrame:
    """Box-plot numbers of each column within each cluster."""
    return box_stats(df, cols, by=by)


def segment_summary(profile: DataFrame, labels: DataFrame, sizes: DataFrame, mean_cols: Sequence[str],
                    decimals: int = 3, by: str = "cluster") -> DataFrame:
    """Label, share and each ``<col>_mean`` as ``<col>`` rounded half-even, one row per cluster."""
    joined = profile.join(labels.select(by, "segment_label"), by).join(sizes.select(by, "share_pct"), by)
    return joined.select(
        by, "segment_label", "share_pct",
        *[round_half_even(f"{c}_mean", decimals).alias(c) for c in mean_cols]).orderBy(by)


def with_rand_index(pairs: DataFrame, left: str, right: str, count: str) -> DataFrame:
    """Add ``ari``, the adjusted Rand index of two labellings, to their contingency table.

    Two labellings that put all rows into one cluster, or each into its own, agree: 1.
    """
    def couples(n: Column) -> Column:
        n = n.cast("double")
        return n * (n - 1) / 2

    def shared(*keys: str) -> Column:
        """Pairs of rows that a labelling keeps together, summed over its clusters; taken once per cluster."""
        size = F.sum(count).over(Window.partitionBy(*keys))
        return couples(size) * F.col(count) / size

    every = Window.partitionBy(F.lit(1))
    sums = pairs.withColumns({"_both": couples(F.col(count)), "_left": shared(left), "_right": shared(right)})
    both, lefts, rights = (F.sum(c).over(every) for c in ("_both", "_left", "_right"))
    chance = F.try_divide(lefts * rights, couples(F.sum(count).over(every)))
    ari = F.coalesce(F.try_divide(both - chance, (lefts + rights) / 2 - chance), F.lit(1.0))
    return sums.withColumn("ari", ari).drop("_both", "_left", "_right")
