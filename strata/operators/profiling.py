"""Column-generic profiling: shapes, overviews, quantiles, moments, histograms, top values.

Every statistic family is computed for all requested columns in one
aggregate, so a profile costs a handful of scans however many columns it
covers. Doubles are read through ``null_if_nan`` so NaN counts as missing.
Quantiles are exact and linearly interpolated, found by rank without gathering
a column's values (``strata.operators.quantiles``); the ``approx_*`` variants
use ``percentile_approx`` and HyperLogLog and take one pass less.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import (
    bin_index,
    clamp_unit,
    corrected_kurtosis,
    corrected_skewness,
    null_if_nan,
    round_half_even,
    skew_flag,
)
from strata.operators.comoments import co_moments
from strata.operators.common import params_row, rows_of_structs
from strata.operators.quantiles import exact_quantiles



def _num(df: DataFrame, c: str) -> Column:
    """A column as a double with NaN read as NULL (timestamps are not accepted here)."""
    t = dict(df.dtypes)[c]
    v = F.col(c).cast("double")
    return null_if_nan(v) if t in ("double", "float") else v


def table_shape(df: DataFrame) -> DataFrame:
    """rows and columns of a table."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def _as_text(df: DataFrame, c: str) -> Column:
    """A value as text for distinct counting and display; -0.0 reads as 0.0 like in grouping."""
    t = dict(df.dtypes)[c]
    v = F.col(c)
    if t in ("double", "float"):
        v = F.when(v == 0, F.lit(0.0).cast(t)).otherwise(v)
    return v.cast("string")


def _distinct_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Exact distinct non-null values per column: unpivot, group by (column, value), count per column.

    Both steps are hash aggregates with map-side combining; nothing per
    column ever sits in one task beyond its distinct values' partial counts.
    """
    if not cols:
        return {}
    per_value = _text_long(df, cols).groupBy("i", "value").agg(F.count(F.lit(1)).alias("_c"))
    return {cols[r.i]: int(r["count"]) for r in per_value.groupBy("i").count().collect()}


def _text_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null (i, value) rows with each value as text: one array per row, exploded."""
    return df.select(F.array(*[_as_text(df, c) for c in cols]).alias("_t")).select(
        F.posexplode("_t").alias("i", "value")).filter(F.col("value").isNotNull())


def _distinct_estimates(df: DataFrame, cols: Sequence[str], rsd: float) -> dict[str, int]:
    """HyperLogLog estimates per column, one sketch per column group of the unpivoted values.

    Grouping the unpivoted values keeps one sketch per task and column; a
    wide aggregate would carry every column's sketch in every row's buffer.
    """
    est = _text_long(df, cols).groupBy("i").agg(F.approx_count_distinct("value", rsd).alias("_d"))
    got = {cols[r.i]: int(r._d) for r in est.collect()}
    return {c: got.get(c, 0) for c in cols}


def column_overview(df: DataFrame, id_col: str, approximate: bool = False, rsd: float = 0.01,
                    exact_below: int = 1000) -> DataFrame:
    """Per column: type, nulls, null % (2 dp, half-even), distinct non-null values, sample value.

    The sample value is the column's non-null value on the row with the
    lowest ``id_col``, as text, or 'ALL NULL'. One wide pass counts nulls and
    finds, per column, the lowest id holding a value; the at most one row per
    column behind those ids is then fetched with a pushed-down id filter.
    Distinct values are counted exactly by ``_distinct_counts``; with
    ``approximate`` a HyperLogLog estimate (``_distinct_estimates``) is taken
    instead, and recounted exactly for columns estimated below
    ``exact_below`` values.
    """
    spark = df.sparkSession
    types = dict(df.dtypes)
    cols = df.columns
    ident = F.col(id_col)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [F.count_if(v.isNull()).alias(f"_z{i}"), F.min(F.when(v.isNotNull(), ident)).alias(f"_id{i}")]
    wide = params_row(df.agg(*aggs))
    if approximate:
        distinct = _distinct_estimates(df, cols, rsd)
        distinct.update(_distinct_counts(df, [c for c in cols if distinct[c] <= exact_below]))
    else:
        distinct = _distinct_counts(df, cols)
    ids = sorted({wide[f"_id{i}"] for i in range(len(cols)) if wide[f"_id{i}"] is not None})
    samples = {}
    if ids:
        for r in df.filter(ident.isin(ids)).select(id_col, *[_as_text(df, c).alias(c) for c in cols]).collect():
            samples[r[id_col]] = r
    n = wide["_n"]
    rows = []
    for i, c in enumerate(cols):
        nulls = int(wide[f"_z{i}"])
        rid = wide[f"_id{i}"]
        sample = samples[rid][c] if rid is not None and rid in samples else None
        rows.append((c, types[c], nulls, nulls * 100.0 / n if n else None, distinct.get(c, 0),
                     sample if sample is not None else "ALL NULL"))
    name = "distinct_estimate" if approximate else "distinct_values"
    out = spark.createDataFrame(rows, f"column_name string, data_type string, nulls bigint, _pct double, "
                                      f"{name} bigint, sample_value string")
    out = out.select("column_name", "data_type", "nulls", round_half_even("_pct", 2).alias("null_pct"), name, "sample_value")
    return out.drop("sample_value") if approximate else out


def numeric_summary(df: DataFrame, cols: Sequence[str], approximate: bool = False,
                    accuracy: int = 100_000) -> DataFrame:
    """Median, % negative, % zero, p99, min and max of each column over its non-null values."""
    aggs, exact = [], {} if approximate else quantiles(df, cols, [0.5, 0.99])
    for i, c in enumerate(cols):
        v = _num(df, c)
        if approximate:
            q = F.percentile_approx(v, F.array(F.lit(0.5), F.lit(0.99)), accuracy)
        else:
            q = _literals(exact[c])
        aggs += [
            q.alias(f"_q{i}"),
            F.count(v).alias(f"_n{i}"),
            F.count_if(v < 0).alias(f"_neg{i}"),
            F.count_if(v == 0).alias(f"_zero{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_q{i}")[0].cast("double").alias("median"),
            F.try_divide(F.col(f"_neg{i}") * 100.0, F.col(f"_n{i}")).alias("pct_negative"),
            F.try_divide(F.col(f"_zero{i}") * 100.0, F.col(f"_n{i}")).alias("pct_zero"),
            F.col(f"_q{i}")[1].cast("double").alias("p99"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return rows_of_structs(wide, structs)


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column, fetched as parameters (one row per column)."""
    got = {int(r.i): list(r.q) for r in exact_quantiles(_long(df, cols), ["i"], probs).collect()}
    return {c: got.get(i, [None] * len(probs)) for i, c in enumerate(cols)}


def _literals(values: Sequence[float | None]) -> Column:
    """Fitted values as an array of doubles."""
    return F.array(*[F.lit(v).cast("double") for v in values])


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 60, trim_q: float | None = None,
              with_median: bool = False) -> DataFrame:
    """Equal-width histograms over each column's [min, max], last bin closed, empty bins as 0.

    With ``trim_q`` values above the column's interpolated ``trim_q`` quantile
    are removed first. A constant column gets the range widened by 0.5 each
    side. The bounds are fitted by one grouped aggregate and become literals;
    counting is one grouped count over the (column, value) long form.
    """
    spark = df.sparkSession
    i, v = F.col("i"), F.col("v")
    long = _long(df, cols)
    if trim_q is not None:
        caps = quantiles(df, cols, [trim_q])
        cap = F.element_at(F.array(*[F.lit(caps[c][0]).cast("double") for c in cols]), i + 1)
        long = long.select("i", F.when(v <= cap, v).alias("v")).filter(v.isNotNull())
    b = {int(r.i): r for r in long.groupBy("i").agg(F.min(v).alias("lo"), F.max(v).alias("hi")).collect()}
    edges = {}
    for k, c in enumerate(cols):
        if k not in b:
            continue
        lo, hi = float(b[k].lo), float(b[k].hi)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (lo, hi, (hi - lo) / bins)
    if edges:
        lo_at = F.element_at(F.array(*[F.lit(edges[c][0] if c in edges else None).cast("double") for c in cols]), i + 1)
        w_at = F.element_at(F.array(*[F.lit(edges[c][2] if c in edges else None).cast("double") for c in cols]), i + 1)
        counts = long.select(_named(i, cols).alias("column_name"), bin_index(v, lo_at, w_at, bins).alias("bin")).groupBy(
            "column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    else:
        counts = spark.createDataFrame([], "column_name string, bin int, count bigint")
    frame_rows = []
    for c in cols:
        if c not in edges:
            continue
        lo, hi, w = edges[c]
        for k in range(bins):
            top = hi if k == bins - 1 else lo + (k + 1) * w
            frame_rows.append((c, k, lo + k * w, top))
    frame = spark.createDataFrame(frame_rows, "column_name string, bin int, bin_lo double, bin_hi double")
    out = frame.join(F.broadcast(counts), ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    if with_median:
        found = {int(r.i): float(r.q[0]) for r in exact_quantiles(long, ["i"], [0.5]).collect()}
        meds = spark.createDataFrame([(c, found.get(k)) for k, c in enumerate(cols)], "column_name string, median double")
        out = out.join(F.broadcast(meds), "column_name", "left")
    return out


def _values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each row's measures as one ``array<double>`` (NaN read as NULL), each computed once.

    Long forms are built from this array by exploding an index and looking
    values up, so the generated code stays small however many columns are
    summarised.
    """
    return df.select(F.array(*[_num(df, c) for c in cols]).alias("_v"))


def _long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Non-null (i, v) rows: the 0-based column position and value of each measure of each row."""
    return df.select(*keep, F.array(*[_num(df, c) for c in cols]).alias("_v")).select(
        *keep, F.posexplode("_v").alias("i", "v")).filter(F.col("v").isNotNull())


def _named(idx: Column, cols: Sequence[str]) -> Column:
    """The name of the column at 0-based position ``idx``."""
    return F.element_at(F.array(*[F.lit(c) for c in cols]), idx + 1)


def skew_kurtosis(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, corrected skewness and excess kurtosis, and a three-level skew flag per column.

    One (column, value) row per measure, grouped by column: each task combines
    its rows into one partial state per column before the shuffle.
    """
    v = F.col("v")
    long = _values(df, cols).select(F.posexplode("_v").alias("i", "v"))
    moments = long.groupBy("i").agg(F.count(v).alias("n"), corrected_skewness(v).alias("skewness"),
                                    corrected_kurtosis(v).alias("kurtosis"))
    every = df.sparkSession.range(len(cols)).select(F.col("id").cast("int").alias("i"))
    return every.join(F.broadcast(moments), "i", "left").orderBy("i").select(
        _named(F.col("i"), cols).alias("column_name"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "skewness", "kurtosis", skew_flag(F.col("skewness")).alias("skew_flag"))


def _pair_r(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every unordered pair (i <= j), as (col_a, col_b, i, j, r) rows.

    Rows where either side is missing do not count for a pair. One scan; each
    task sends one state per pair.
    """
    moments = co_moments(df, [_num(df, c) for c in cols])
    sxx, syy = F.col("sxx"), F.col("syy")
    r = F.when(F.col("i") == F.col("j"), F.when(sxx > 0, F.lit(1.0))).otherwise(
        clamp_unit(F.try_divide(F.col("sxy"), F.sqrt(sxx * syy))))
    names = df.sparkSession.createDataFrame(
        [(i, j, cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))],
        "i int, j int, col_a string, col_b string")
    return names.join(F.broadcast(moments), ["i", "j"], "left").select("i", "j", "col_a", "col_b", r.alias("r"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair."""
    half = _pair_r(df, cols)
    mirror = half.filter(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return half.unionByName(mirror).orderBy("i", "j").select("col_a", "col_b", "r")


def high_correlations(df: DataFrame, cols: Sequence[str], threshold: float = 0.80) -> DataFrame:
    """Pairs a before b in column order whose |r| is strictly above ``threshold``."""
    half = _pair_r(df, cols)
    return half.filter((F.col("i") < F.col("j")) & (F.abs(F.col("r")) > F.lit(threshold))).orderBy("i", "j").select(
        "col_a", "col_b", "r")


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Count and % of non-null values strictly outside [q1 - k*iqr, q3 + k*iqr]."""
    q = quantiles(df, cols, [0.25, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        v = _num(df, c)
        q1, q3 = q[c]
        if q1 is None:
            aggs += [F.lit(0).alias(f"_o{i}"), F.count(v).alias(f"_n{i}")]
            continue
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        aggs += [F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"_o{i}"), F.count(v).alias(f"_n{i}")]
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        q1, q3 = q[c]
        iqr = None if q1 is None else q3 - q1
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"),
            F.lit(iqr).cast("double").alias("iqr"),
            F.lit(None if q1 is None else q1 - k * iqr).cast("double").alias("lower"),
            F.lit(None if q1 is None else q3 + k * iqr).cast("double").alias("upper"),
            F.col(f"_o{i}").cast("bigint").alias("outliers"),
            F.try_divide(F.col(f"_o{i}") * 100.0, F.col(f"_n{i}")).alias("outlier_pct")))
    return rows_of_structs(wide, structs)


def box_stats(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the 1.5-IQR fences, never inside the box) and fliers.

    Grouped by ``by`` when given, null being a group; there may be any number of groups.
    """
    keys = ([by] if by else []) + ["i"]
    long, q = _long(df, cols, keys[:-1]), F.col("q")
    quart = exact_quantiles(long, keys, [0.25, 0.5, 0.75]).select(
        *[F.col(k).alias(f"_{k}") for k in keys], q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"))
    same = F.col("i") == F.col("_i")
    if by:
        same = same & F.col(by).eqNullSafe(F.col(f"_{by}"))
    v, reach = F.col("v"), 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    found = long.join(F.broadcast(quart), same).groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(v >= low, v)).alias("_wl"), F.max(F.when(v <= high, v)).alias("_wh"),
        F.count_if((v < low) | (v > high)).cast("bigint").alias("fliers"))
    return found.select(
        *keys[:-1], _named(F.col("i"), cols).alias("column_name"), "q1", "median", "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
        "fliers")


def top_values(df: DataFrame, cols: Sequence[str], n: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The n most frequent values per column (NULL is a value), rank by count desc, value asc, NULL last.

    Ranking runs in two steps: first within (column, hash bucket of the value)
    in parallel, then over the at most n * buckets survivors per column, so no
    task ever ranks all distinct values of a column.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                        for c in cols])))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    order = [F.desc("count"), F.asc_nulls_last("value")]
    bucket = F.pmod(F.xxhash64("value"), F.lit(salt_buckets))
    local = counts.withColumn("_bk", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name", "_bk").orderBy(*order))).filter(F.col("_r") <= n)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("column_name", "rank", "value", "count")


def volume_by_hour(df: DataFrame, ts: str, count_name: str = "trips") -> DataFrame:
    """Rows per hour of day (0-23) of ``ts``, for hours that occur."""
    return df.groupBy(F.hour(ts).cast("int").alias("hour")).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


_DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def volume_by_weekday(df: DataFrame, ts: str, count_name: str = "trips") -> DataFrame:
    """Rows per weekday, Monday = 0, always seven rows; a day without rows has a NULL count."""
    spark = df.sparkSession
    counts = (df.filter(F.col(ts).isNotNull()).groupBy(F.weekday(ts).cast("int").alias("day_of_week"))
              .agg(F.count(F.lit(1)).cast("bigint").alias(count_name)))
    days = spark.createDataFrame(list(enumerate(_DAY_NAMES)), "day_of_week int, day_name string")
    return days.join(F.broadcast(counts), "day_of_week", "left").select("day_of_week", "day_name", count_name)


def busiest_hours(df: DataFrame, ts: str, n: int = 5, count_name: str = "trips") -> DataFrame:
    """The n hours with the most rows, rank 1..n, ties by the lower hour."""
    hours = volume_by_hour(df, ts, count_name)
    w = Window.orderBy(F.desc(count_name), F.asc("hour"))
    return hours.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "rank", "hour", count_name)


def describe(df: DataFrame, cols: Sequence[str], decimals: int = 2) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, rounded half-even."""
    aggs, quartiles = [], quantiles(df, cols, [0.25, 0.5, 0.75])
    for i, c in enumerate(cols):
        v = _num(df, c)
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.stddev_samp(v).alias(f"_s{i}"),
                 F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"),
                 _literals(quartiles[c]).alias(f"_q{i}")]
    wide = df.agg(*aggs)

    def r(e):
        return round_half_even(e, decimals)

    return rows_of_structs(wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("count"),
                 r(F.col(f"_m{i}")).alias("mean"),
                 r(F.when(F.col(f"_n{i}") >= 2, F.col(f"_s{i}"))).alias("std"),
                 r(F.col(f"_lo{i}")).alias("min"), r(F.col(f"_q{i}")[0]).alias("q25"),
                 r(F.col(f"_q{i}")[1]).alias("q50"), r(F.col(f"_q{i}")[2]).alias("q75"),
                 r(F.col(f"_hi{i}")).alias("max"))
        for i, c in enumerate(cols)])


def feature_distribution(df: DataFrame, cols: Sequence[str], max_discrete: int = 10, bins: int = 50) -> DataFrame:
    """Value counts for columns with at most ``max_discrete`` distinct values, else a histogram."""
    spark: SparkSession = df.sparkSession
    distinct = params_row(df.agg(*[F.count_distinct(_num(df, c)).alias(f"_d{i}") for i, c in enumerate(cols)]))
    discrete = [c for i, c in enumerate(cols) if (distinct.get(f"_d{i}") or 0) <= max_discrete]
    binned = [c for c in cols if c not in discrete]
    parts = []
    if discrete:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _num(df, c).alias("v"))
                                            for c in discrete]))).filter(F.col("v").isNotNull())
        vc = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        parts.append(vc.select(
            "column_name", F.lit("value").alias("kind"),
            (F.row_number().over(Window.partitionBy("column_name").orderBy("v")) - 1).cast("int").alias("bin"),
            F.col("v").alias("lo"), F.col("v").alias("hi"), "count"))
    if binned:
        h = histogram(df, binned, bins=bins)
        parts.append(h.select("column_name", F.lit("bin").alias("kind"), "bin",
                              F.col("bin_lo").alias("lo"), F.col("bin_hi").alias("hi"), "count"))
    if not parts:
        return spark.createDataFrame([], "column_name string, kind string, bin int, lo double, hi double, count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
