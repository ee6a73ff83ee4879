"""Numeric edge cases where the obvious Spark call gives another answer than intended."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata.operators import cleaning as C
from strata.operators import features as FE
from strata.operators import profiling as PR
from strata.operators.evaluation import label_segments
from strata.operators.scaling import apply_scaler, fit_scaler, invert_scaler
from strata.plans import trip_preset as P

SEVEN = [1.0, 2.0, 2.0, 3.0, 5.0, 8.0, 40.0]


def frame(spark, col, values, dtype="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id bigint, {col} {dtype}")


def test_interpolated_quantile(spark):
    caps = C.fit_caps(frame(spark, "x", SEVEN), ["x"], 0.995)
    assert caps["x"] == pytest.approx(39.04)


def test_corrected_moments(spark):
    row = PR.skew_kurtosis(frame(spark, "x", SEVEN), ["x"]).first()
    assert row.skewness == pytest.approx(2.494988, abs=1e-6)
    assert row.kurtosis == pytest.approx(6.357104, abs=1e-6)
    assert row.skew_flag == "HIGH — log transform recommended"


def test_constant_and_short_columns(spark):
    const = PR.skew_kurtosis(frame(spark, "x", [3.0] * 5), ["x"]).first()
    assert (const.skewness, const.kurtosis, const.skew_flag) == (0.0, 0.0, "OK")
    short = PR.skew_kurtosis(frame(spark, "x", [1.0, 2.0]), ["x"]).first()
    assert short.skewness is None and short.kurtosis is None and short.skew_flag is None


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (9.0, 4.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.r for r in PR.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] == pytest.approx(0.419314, abs=1e-6)
    assert rows[("b", "a")] == rows[("a", "b")]
    assert rows[("a", "a")] == 1.0


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.r for r in PR.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("b", "b")] is None


def test_nan_breaks_no_rule_in_script_variant_and_removes_in_inline(spark):
    rules = [C.Rule(1, "fare", "<", 0.0)]
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, -1.0), (4, 0.0)], "id bigint, fare double")
    kept = sorted(r.id for r in C.filter_valid(df, rules, keep_unknown=True).collect())
    assert kept == [1, 2, 4]
    kept_inline = sorted(r.id for r in C.filter_valid(df, rules, keep_unknown=False).collect())
    assert kept_inline == [4]


def test_clip_keeps_nan_and_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 50.0), (4, 5.0)], "id bigint, x double")
    out = {r.id: r.x for r in C.apply_caps(df, {"x": 10.0}).collect()}
    assert math.isnan(out[1]) and out[2] is None and out[3] == 10.0 and out[4] == 5.0


def test_positive_flag_of_nan_and_null_is_zero(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 2.5), (4, 0.0)], "id bigint, fee double")
    out = {r.id: r.flag for r in FE.positive_flags(df, {"fee": "flag"}).collect()}
    assert out == {1: 0, 2: 0, 3: 1, 4: 0}


def test_scaling_constant_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 5), (2, 2.0, 5)], "id bigint, a double, h int")
    params = fit_scaler(df, ["a"], ["h"])
    rows = apply_scaler(df, params, keep=["id"]).collect()
    assert all(r.a == 0.0 and r.h == 0.0 for r in rows)


def test_weekday_and_peak_hours(spark):
    times = [dt.datetime(2022, 1, 3, 6, 59), dt.datetime(2022, 1, 3, 7, 0), dt.datetime(2022, 1, 3, 9, 59),
             dt.datetime(2022, 1, 3, 10, 0), dt.datetime(2022, 1, 3, 20, 59)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id bigint, ts timestamp_ntz")
    out = FE.time_flags(FE.time_parts(df, "ts")).orderBy("id").collect()
    assert [r.day_of_week for r in out] == [0] * 5
    assert [r.is_peak_morning for r in out] == [0, 1, 1, 0, 0]
    assert out[-1].is_peak_evening == 1


def test_histogram_last_bin_closed_and_constant_widened(spark):
    h = PR.histogram(frame(spark, "x", [0.0, 5.0, 10.0]), ["x"], bins=2).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 2]
    c = PR.histogram(frame(spark, "x", [4.0, 4.0]), ["x"], bins=2).orderBy("bin").collect()
    assert (c[0].bin_lo, c[-1].bin_hi) == (3.5, 4.5) and sum(r["count"] for r in c) == 2


def test_dedupe_keeps_lowest_id(spark):
    # made-up repeated trip records for the test
    rows = [(7, "a", 1.0, 3.0), (3, "a", 1.0, 5.0), (9, "a", 1.0, 0.0), (4, None, 2.0, 1.0), (8, None, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "trip_id bigint, k string, m double, tips double")
    out = sorted((r.trip_id, r.tips) for r in C.dedupe(df, ["k", "m"], "trip_id").collect())
    assert out == [(3, 5.0), (4, 1.0)]


def test_rule_audit_counts_first_broken_rule(spark):
    rules = [C.Rule(1, "a", "<", 0.0), C.Rule(2, "b", "<=", 0.0)]
    df = spark.createDataFrame([(-1.0, 0.0), (1.0, 0.0), (1.0, 1.0), (None, -2.0)], "a double, b double")
    out = [(r.rule_no, r.removed, r.remaining) for r in C.rule_audit(df, rules).collect()]
    assert out == [(1, 1, 3), (2, 2, 1)]


PUBLISHED = [
    (0, 4.4, 18.9, 0.04, 0.00, "Non-Zone Mid-Distance"),
    (1, 1.7, 11.6, 0.00, 1.00, "Congestion Zone Short"),
    (2, 17.5, 54.7, 0.41, 0.42, "Airport Fee Trips (Long-Haul)"),
    (3, 1.0, 8.2, 0.00, 0.18, "Minimum Fare Micro-Trip"),
    (4, 3.8, 20.3, 0.00, 1.00, "Congestion Zone Mid"),
    (5, 2.1, 11.6, 0.01, 0.00, "Non-Zone Short"),
    (6, 8.5, 30.7, 0.12, 0.52, "Cross-Borough Long"),
    (7, 3.0, 15.0, 0.0, 1.0, "Congestion Zone Mid"),
    (8, 3.0, 15.0, 0.0, 0.0, "Non-Zone Short"),
    (9, 4.0, 15.0, 0.3, 0.5, "Unclassified"),
]


def test_segment_rules(spark):
    prof = spark.createDataFrame(
        [r[:5] for r in PUBLISHED],
        "cluster int, trip_miles_mean double, base_passenger_fare_mean double, "
        "is_airport_trip_mean double, is_congestion_zone_mean double")
    got = {r.cluster: r.segment_label for r in label_segments(prof, P.SEGMENT_RULES, P.DEFAULT_SEGMENT).collect()}
    assert got == {r[0]: r[5] for r in PUBLISHED}


def test_decimal_ties_round_to_even(spark):
    # Each quartile below is the midpoint of two neighbours, a decimal tie that
    # interpolation in doubles leaves a hair above or below.
    rows = PR.describe(frame(spark, "x", [11.9, 11.91, 20.0, 30.0, 40.0, 50.0, 60.0]), ["x"]).first()
    assert rows.q25 == 15.96 and rows.q50 == 30.0
    tie_low = PR.describe(frame(spark, "x", [11.9, 11.91]), ["x"]).first()
    tie_high = PR.describe(frame(spark, "x", [1.21, 1.22]), ["x"]).first()
    assert tie_low.q50 == 11.9 and tie_high.q50 == 1.22
    assert tie_low.mean == 11.9 and tie_high.mean == 1.22


def test_invert_scaler_round_trip(spark):
    rows = [(0, 1.0, 5.0, 1), (1, 2.0, 5.0, 0), (2, 40.0, 5.0, 1), (3, -3.5, 5.0, None)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, f int")
    params = fit_scaler(df, ["a"], ["b"], order=["a", "b", "f"])
    back = invert_scaler(apply_scaler(df, params, keep=["id"]), params, keep=["id"]).orderBy("id").collect()
    assert [r.a for r in back] == pytest.approx([r[1] for r in rows], abs=1e-12)
    assert [r.b for r in back] == [5.0] * 4 and [r.f for r in back] == [r[3] for r in rows]
