"""Feature engineering: log transforms, 0/1 flags and time-of-day parts.

All of it is one projection of built-in expressions, fused into the scan's
whole-stage codegen; features built and then not selected are pruned by
Catalyst.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.common import rows_of_structs


def log_transform(df: DataFrame, cols: Sequence[str], prefix: str = "log_") -> DataFrame:
    """Replace each column by ``<prefix><col>`` = ln(1 + x)."""
    out = df
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.log1p(F.col(c))).drop(c)
    return out


def positive_flags(df: DataFrame, mapping: Mapping[str, str], drop_sources: bool = True) -> DataFrame:
    """``name`` = 1 where the source is above 0, else 0 (NULL and NaN give 0)."""
    out = df
    for src, name in mapping.items():
        v = F.col(src)
        out = out.withColumn(name, F.when(~F.isnan(v) & (v > 0), F.lit(1)).otherwise(F.lit(0)))
    if drop_sources:
        out = out.drop(*[s for s in mapping if s not in mapping.values()])
    return out


def equality_flags(df: DataFrame, mapping: Mapping[str, tuple[str, str]], drop_sources: bool = True) -> DataFrame:
    """``name`` = 1 where the source equals the value exactly (case and blanks matter), else 0."""
    out = df
    for src, (name, value) in mapping.items():
        out = out.withColumn(name, F.col(src).eqNullSafe(F.lit(value)).cast("int"))
    if drop_sources:
        out = out.drop(*list(mapping))
    return out


def time_parts(df: DataFrame, ts: str) -> DataFrame:
    """``hour_of_day`` 0-23 and ``day_of_week`` 0 (Monday) to 6, on the wall clock."""
    return df.withColumn("hour_of_day", F.hour(ts).cast("int")).withColumn(
        "day_of_week", F.weekday(ts).cast("int")
    )


def time_flags(df: DataFrame, morning: tuple[int, int] = (7, 9), evening: tuple[int, int] = (17, 20)) -> DataFrame:
    """``is_weekend`` (day >= 5) and peak-hour flags; hour bounds are inclusive."""
    h, d = F.col("hour_of_day"), F.col("day_of_week")

    def flag(c):
        return F.when(c, F.lit(1)).otherwise(F.lit(0))

    return (
        df.withColumn("is_weekend", flag(d >= 5))
        .withColumn("is_peak_morning", flag(h.between(morning[0], morning[1])))
        .withColumn("is_peak_evening", flag(h.between(evening[0], evening[1])))
    )


def select_features(df: DataFrame, cols: Sequence[str], id_col: str | None = None) -> DataFrame:
    """Project ``id_col`` and ``cols`` in that order; fail naming any missing feature."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing features: {missing}")
    lead = [id_col] if id_col else []
    return df.select(*lead, *cols)


def feature_rates(df: DataFrame, flags: Sequence[str], complement: Mapping[str, str] | None = None,
                  means: Sequence[str] = ()) -> DataFrame:
    """One row per measure: ``pct_<flag>`` = 100 * mean, complements, and plain means."""
    complement = dict(complement or {})
    aggs = [F.avg(F.col(f).cast("double")).alias(f"_f{i}") for i, f in enumerate(flags)]
    aggs += [F.avg(F.col(m).cast("double")).alias(f"_m{i}") for i, m in enumerate(means)]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f"pct_{f}").alias("measure"), (F.col(f"_f{i}") * 100.0).alias("value"))
        for i, f in enumerate(flags)
    ]
    for name, f in complement.items():
        i = list(flags).index(f)
        structs.append(F.struct(F.lit(name).alias("measure"), (100.0 - F.col(f"_f{i}") * 100.0).alias("value")))
    structs += [
        F.struct(F.lit(f"mean_{m}").alias("measure"), F.col(f"_m{i}").alias("value"))
        for i, m in enumerate(means)
    ]
    return rows_of_structs(wide, structs)
