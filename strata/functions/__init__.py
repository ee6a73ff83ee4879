"""Column expressions shared by the operators."""

from strata.functions.columns import (
    bin_index,
    clamp_unit,
    corrected_kurtosis,
    corrected_skewness,
    duration_minutes,
    md5_order_key,
    null_if_nan,
    pearson_r,
    round_half_even,
    skew_flag,
)
