"""Cleaning operators: column drops, rule filters with an audit, dedupe and caps.

Every operator is a DataFrame -> DataFrame step. Fitted values (caps) are
computed by one distributed aggregate and then applied as literals, so the
large table is never sent anywhere whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import duration_minutes
from strata.operators.common import rows_of_structs
from strata.operators.profiling import quantiles


@dataclass(frozen=True)
class Rule:
    """A row breaks the rule when ``column op value`` holds; NULL breaks nothing."""

    no: int
    column: str
    op: str
    value: float

    def breaks(self) -> Column:
        c = F.col(self.column)
        if self.op == "<":
            return c < F.lit(self.value)
        if self.op == "<=":
            return c <= F.lit(self.value)
        raise ValueError(f"unsupported rule operator {self.op!r}")

    def passes(self) -> Column:
        """The keep-condition, written so Parquet filter pushdown can use it."""
        c = F.col(self.column)
        if self.op == "<":
            return c >= F.lit(self.value)
        return c > F.lit(self.value)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop those of ``cols`` that exist."""
    return df.drop(*[c for c in cols if c in df.columns])


def add_duration(df: DataFrame, start: str, end: str, name: str = "trip_duration_min") -> DataFrame:
    """Append (end - start) in fractional minutes."""
    return df.withColumn(name, duration_minutes(start, end))


def filter_valid(df: DataFrame, rules: Sequence[Rule], keep_unknown: bool = True) -> DataFrame:
    """Remove rows that break any rule.

    ``keep_unknown=True``: a NULL (or NaN) rule value breaks nothing and the
    row stays. ``keep_unknown=False``: a row stays only when every rule column
    is known, not NaN, and passes.
    """
    cond = None
    for r in rules:
        c = F.col(r.column)
        if keep_unknown:
            keep = c.isNull() | r.passes()
        else:
            keep = c.isNotNull() & ~F.isnan(c) & r.passes()
        cond = keep if cond is None else cond & keep
    return df if cond is None else df.filter(cond)


def first_broken_rule(rules: Sequence[Rule]) -> Column:
    """Number of the first rule a row breaks, NULL when it breaks none."""
    expr = None
    for r in rules:
        expr = F.when(r.breaks(), F.lit(r.no)) if expr is None else expr.when(r.breaks(), F.lit(r.no))
    return expr


def rule_audit(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows removed per rule, in rule order; a row counts against the first rule it breaks.

    One pass: a single aggregate counts all rules at once, then the running
    remainder is computed on the seven result rows.
    """
    first = first_broken_rule(rules)
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(first == F.lit(r.no)).alias(f"_r{r.no}") for r in rules
    ]
    wide = df.agg(*aggs)
    structs, cum = [], F.lit(0).cast("bigint")
    for r in rules:
        cum = cum + F.col(f"_r{r.no}")
        remaining = F.col("_n") - cum
        structs.append(
            F.struct(
                F.lit(r.no).cast("int").alias("rule_no"),
                F.col(f"_r{r.no}").cast("bigint").alias("removed"),
                remaining.cast("bigint").alias("remaining"),
                F.try_divide(F.col(f"_r{r.no}") * 100.0, remaining).alias("pct_of_remaining"),
                F.try_divide(F.col(f"_r{r.no}") * 100.0, F.col("_n")).alias("pct_of_input"),
            )
        )
    return rows_of_structs(wide, structs)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once; NULL keys are equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1").select(*keys)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: str, repeated: DataFrame | None = None) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key; NULL keys are equal.

    Keys that occur more than once are found with a hash aggregate of the keys
    alone. Only their rows are compared; all other rows pass unsorted.
    ``repeated`` takes the stored ``repeated_keys`` of ``df``: their size is known
    then, and while they are few, Spark sends them to the rows, which stay in place.
    """
    rest = [c for c in df.columns if c not in keys and c != order_by]
    found = repeated_keys(df, keys) if repeated is None else repeated
    repeated = found.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    copies = df.join(repeated, same, "left_semi").groupBy(*keys).agg(F.min(F.struct(order_by, *rest)).alias("_first"))
    return df.join(repeated, same, "left_anti").unionByName(copies.select(*keys, "_first.*").select(*df.columns))


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows_checked, duplicates (rows beyond the first of each key) and distinct_keys."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    )


def fit_caps(df: DataFrame, cols: Sequence[str], q: float = 0.995) -> dict[str, float | None]:
    """Each column's q quantile over its non-null, non-NaN values, linearly interpolated."""
    return {c: found[0] for c, found in quantiles(df, cols, [q]).items()} if cols else {}


def apply_caps(df: DataFrame, caps: dict[str, float | None]) -> DataFrame:
    """Clip each column from above at its cap; NULL and NaN pass unchanged, rows stay."""
    out = df
    for c, cap in caps.items():
        if cap is None:
            continue
        v = F.col(c)
        out = out.withColumn(c, F.when(~F.isnan(v) & (v > F.lit(cap)), F.lit(cap)).otherwise(v))
    return out


def row_count() -> Column:
    """All rows, the denominator of the reports that follow."""
    return F.count(F.lit(1)).alias("_n")


def cap_counts(caps: dict[str, float | None]) -> list[Column]:
    """Aggregates of rows strictly above each cap."""
    def above(c: str, cap: float | None) -> Column:
        return F.count_if(~F.isnan(c) & (F.col(c) > F.lit(cap))) if cap is not None else F.count_if(F.lit(False))

    return [above(c, cap).cast("bigint").alias(f"_a{i}") for i, (c, cap) in enumerate(caps.items())]


def cap_rows(counted: DataFrame, caps: dict[str, float | None]) -> DataFrame:
    """The cap report from the one row of its counts."""
    return rows_of_structs(counted, [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(cap).cast("double").alias("cap"),
            F.col(f"_a{i}").alias("above"),
            F.try_divide(F.col(f"_a{i}") * 100.0, F.col("_n")).alias("pct_above"),
        )
        for i, (c, cap) in enumerate(caps.items())
    ])


def cap_report(df: DataFrame, caps: dict[str, float | None]) -> DataFrame:
    """Per capped column: the cap, rows strictly above it and their % of all rows."""
    return cap_rows(df.agg(row_count(), *cap_counts(caps)), caps)


def nonzero_counts(cols: Sequence[str]) -> list[Column]:
    """Aggregates of rows with a value above 0."""
    return [F.count_if(F.col(c) > 0).cast("bigint").alias(f"_z{i}") for i, c in enumerate(cols)]


def nonzero_rows(counted: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The report on values above 0 from the one row of its counts."""
    return rows_of_structs(counted, [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_z{i}").alias("nonzero"),
            F.try_divide(F.col(f"_z{i}") * 100.0, F.col("_n")).alias("pct"),
        )
        for i, c in enumerate(cols)
    ])


def nonzero_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and % of all rows with a value above 0; NULL counts in the denominator only."""
    return nonzero_rows(df.agg(row_count(), *nonzero_counts(cols)), cols)


def null_counts(df: DataFrame) -> list[Column]:
    """Aggregates of missing values (NaN included) per column."""
    def is_missing(c: str, kind: str) -> Column:
        v = F.col(c)
        return (v.isNull() | F.isnan(v)) if kind in ("double", "float") else v.isNull()

    return [F.count_if(is_missing(c, t)).cast("bigint").alias(f"_m{i}") for i, (c, t) in enumerate(df.dtypes)]


def null_rows(counted: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The report on missing values from the one row of its counts."""
    long = rows_of_structs(counted, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("nulls"), F.lit(i).alias("_pos"))
        for i, c in enumerate(cols)
    ])
    return long.filter(F.col("nulls") > 0).orderBy("_pos").drop("_pos")


def null_report(df: DataFrame) -> DataFrame:
    """Null counts (NaN included) of the columns that have any, in column order."""
    return null_rows(df.agg(*null_counts(df)), df.columns)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows holding a NULL or NaN in any column."""
    return df.na.drop(how="any")


def cleaning_totals(input_df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """Rows removed by the rules and by the dedupe, their % of the input, rows left.

    The two counts come from two aggregates whose one-row results are stacked
    and folded, so no join is needed.
    """
    null_long = F.lit(None).cast("bigint")
    by_rules = input_df.agg(
        F.count(F.lit(1)).cast("bigint").alias("input_rows"),
        F.count_if(first_broken_rule(rules).isNotNull()).cast("bigint").alias("removed_by_rules"),
        null_long.alias("duplicates"),
    )
    passed = filter_valid(input_df, rules, keep_unknown=True)
    dups = duplicate_count(passed, keys).select(
        null_long.alias("input_rows"), null_long.alias("removed_by_rules"), "duplicates"
    )
    both = by_rules.unionByName(dups).agg(
        F.max("input_rows").alias("input_rows"),
        F.max("removed_by_rules").alias("removed_by_rules"),
        F.max("duplicates").alias("duplicates"),
    )
    return _totals(both)


def totals_of_audit(audit: DataFrame, kept: int) -> DataFrame:
    """``cleaning_totals`` from the rule audit and the number of rows that the dedupe kept."""
    return _totals(audit.agg(
        F.sum(F.col("removed")).alias("removed_by_rules"), F.min("remaining").alias("_passed"),
    ).select(
        (F.col("removed_by_rules") + F.col("_passed")).alias("input_rows"), "removed_by_rules",
        (F.col("_passed") - F.lit(kept)).cast("bigint").alias("duplicates"),
    ))


def _totals(counted: DataFrame) -> DataFrame:
    removed = F.col("removed_by_rules") + F.col("duplicates")
    return counted.select(
        "input_rows",
        "removed_by_rules",
        "duplicates",
        removed.cast("bigint").alias("removed_total"),
        F.try_divide(removed * 100.0, F.col("input_rows")).alias("removed_pct"),
        (F.col("input_rows") - removed).cast("bigint").alias("remaining"),
    )
