"""Column scaling fitted by one aggregate and applied as one projection.

Standard scaling uses the population standard deviation and centres the
data; min-max scaling uses the observed range. A column with no spread gets
scale 1, so it maps to 0 instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import round_half_even
from strata.operators.common import params_row, rows_of_structs
from strata.sources.models import ScalerParams


def fit_scaler(df: DataFrame, standard: Sequence[str], minmax: Sequence[str],
               passthrough: Sequence[str] = (), order: Sequence[str] | None = None) -> ScalerParams:
    """Fit standard and min-max scalers in a single pass."""
    aggs = []
    for i, c in enumerate(standard):
        aggs += [F.avg(F.col(c)).alias(f"_m{i}"), F.stddev_pop(F.col(c)).alias(f"_s{i}")]
    for i, c in enumerate(minmax):
        aggs += [F.min(F.col(c)).cast("double").alias(f"_lo{i}"), F.max(F.col(c)).cast("double").alias(f"_hi{i}")]
    row = params_row(df.agg(*aggs)) if aggs else {}
    rows = []
    for i, c in enumerate(standard):
        mean, sd = row.get(f"_m{i}"), row.get(f"_s{i}")
        rows.append((c, "standard", float(mean) if mean is not None else 0.0, float(sd) if sd else 1.0))
    for i, c in enumerate(minmax):
        lo, hi = row.get(f"_lo{i}"), row.get(f"_hi{i}")
        span = (hi - lo) if (lo is not None and hi is not None) else 0.0
        rows.append((c, "minmax", float(lo) if lo is not None else 0.0, float(span) if span else 1.0))
    return ScalerParams(
        rows=rows,
        passthrough=list(passthrough),
        order=list(order) if order is not None else [*standard, *minmax, *passthrough],
    )


def apply_scaler(df: DataFrame, params: ScalerParams, keep: Sequence[str] = ()) -> DataFrame:
    """(x - center) / scale for fitted columns; pass-through columns unchanged; in ``params.order``."""
    fitted = {c: (center, scale) for c, _, center, scale in params.rows}
    exprs = []
    for c in params.order:
        if c in fitted:
            center, scale = fitted[c]
            exprs.append(((F.col(c).cast("double") - F.lit(center)) / F.lit(scale)).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*keep, *exprs)


def scaler_params(params: ScalerParams, spark) -> DataFrame:
    """The fitted parameters as a (column_name, method, center, scale) table."""
    return params.to_frame(spark)


def scaling_check(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sample std to 4 decimals (half-even) and null cells per column; OK if none is null."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.avg(v).alias(f"_m{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.count_if(v.isNull() | F.isnan(v)).cast("bigint").alias(f"_n{i}"),
        ]
    wide = df.agg(*aggs)
    total_nulls = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0))
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            round_half_even(f"_m{i}", 4).alias("mean"),
            round_half_even(f"_s{i}", 4).alias("std"),
            F.col(f"_n{i}").alias("nulls"),
            F.when(total_nulls == 0, F.lit("OK")).otherwise(F.lit("NULLS")).alias("status"),
        )
        for i, c in enumerate(cols)
    ]
    return rows_of_structs(wide, structs)


def standard_scale(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / population std of each column (a constant column becomes 0)."""
    return apply_scaler(df, fit_scaler(df, cols, [], order=list(cols)), keep=keep)


def minmax_scale(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(x - min) / (max - min) of each column from the observed range (a constant column becomes 0)."""
    return apply_scaler(df, fit_scaler(df, [], cols, order=list(cols)), keep=keep)


def invert_scaler(df: DataFrame, params: ScalerParams, keep: Sequence[str] = ()) -> DataFrame:
    """x * scale + center for fitted columns, the inverse of ``apply_scaler``; other columns unchanged."""
    fitted = {c: (center, scale) for c, _, center, scale in params.rows}
    exprs = [(F.col(c) * F.lit(fitted[c][1]) + F.lit(fitted[c][0])).alias(c) if c in fitted else F.col(c)
             for c in params.order]
    return df.select(*keep, *exprs)
