"""Column expressions that keep numeric edge cases right under ANSI mode.

Each helper returns a ``Column`` so the work stays inside Catalyst and
whole-stage codegen; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """A double with NaN read as NULL, so aggregates skip it like a missing value."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """(end - start) in fractional minutes, exact to the microsecond; may be negative."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(60_000_000.0)


def round_half_even(c: str | Column, decimals: int) -> Column:
    """Half-even rounding of the decimal value a double stands for.

    Arithmetic on doubles leaves noise in the last bits, so a result that is a
    decimal tie (11.905 as the midpoint of 11.90 and 11.91) may be stored a hair
    above or below it and round either way. Rounding first to ``decimals + 7``
    places removes that noise, and the tie is then broken to the even digit.
    """
    return F.bround(F.bround(col_of(c).cast("double"), decimals + 7), decimals)


def corrected_skewness(c: str | Column) -> Column:
    """Sample-corrected skewness G1 = g1 * sqrt(n(n-1)) / (n-2).

    NULL below three values, 0 for a constant column (Spark's ``skewness``
    is undefined there).
    """
    v = null_if_nan(c)
    n = F.count(v).cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.stddev_pop(v) == 0, F.lit(0.0))
        .otherwise(F.skewness(v) * F.sqrt(n * (n - 1)) / (n - 2))
    )


def corrected_kurtosis(c: str | Column) -> Column:
    """Sample-corrected excess kurtosis G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)).

    NULL below four values, 0 for a constant column.
    """
    v = null_if_nan(c)
    n = F.count(v).cast("double")
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(F.stddev_pop(v) == 0, F.lit(0.0))
        .otherwise(((n + 1) * F.kurtosis(v) + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


def skew_flag(skew: str | Column) -> Column:
    """Three-level flag on the absolute skewness; NULL when the skewness is NULL."""
    a = F.abs(col_of(skew))
    return (
        F.when(a > 2, F.lit("HIGH — log transform recommended"))
        .when(a > 1, F.lit("MODERATE"))
        .when(a.isNotNull(), F.lit("OK"))
    )


def pearson_r(a: str | Column, b: str | Column, same: bool = False) -> Column:
    """Pairwise-complete Pearson r; NULL for fewer than two pairs or a constant side.

    ``regr_*`` skip rows where either side is NULL, and ``try_divide`` turns
    the zero spread of a constant column into NULL instead of an ANSI error.
    The result is clamped to [-1, 1] against rounding, and a column with
    itself is exactly 1.
    """
    y, x = null_if_nan(a), null_if_nan(b)
    sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
    if same:
        return F.when(sxx > 0, F.lit(1.0))
    return clamp_unit(F.try_divide(F.regr_sxy(y, x), F.sqrt(sxx * syy)))


def clamp_unit(r: Column) -> Column:
    """Clamp to [-1, 1] against rounding, keeping NULL (``least``/``greatest`` would drop it)."""
    return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)


def md5_order_key(seed: int, id_col: str | Column) -> Column:
    """md5 hex digest of '<seed>:<id>', the sort key of the seeded sample."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(id_col).cast("string")))


def bin_index(v: str | Column, lo: str | Column, width: str | Column, bins: int) -> Column:
    """Equal-width bin b with lo + b*w <= v < lo + (b+1)*w; the top edge joins the last bin.

    The first guess floor((v - lo) / w) is corrected by one step either way so
    that the bin agrees with the edges lo + b*w exactly, as computed elsewhere.
    """
    v, lo, w = col_of(v), col_of(lo), col_of(width)
    guess = F.floor((v - lo) / w).cast("int")
    fixed = (
        F.when(v < lo + guess * w, guess - 1)
        .when(v >= lo + (guess + 1) * w, guess + 1)
        .otherwise(guess)
    )
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
