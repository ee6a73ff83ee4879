"""DuckDB statements that state what the trip jobs return.

Each constant is a query over the Parquet tables registered as DuckDB views
under their table names (``trips``, ``zones``, ``bases``, ``lineitem``,
``orders``). The tests run a job on Spark and its statement on DuckDB over
the same files and compare the rows. The statements are written from the
definitions of the results, independently of how the Spark jobs compute
them (window dedupe here, an aggregate there; ``ORDER BY ... LIMIT`` here, a
hash threshold there).
"""

from __future__ import annotations

from strata.plans import trip_preset as P


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _long(cols: list[str], source: str, value: str = "v") -> str:
    """Unpivot ``cols`` of ``source`` into (column_name, pos, v) rows, one per value."""
    return _union([f"SELECT '{c}' AS column_name, {i} AS pos, CAST({c} AS DOUBLE) AS {value} FROM {source}"
                   for i, c in enumerate(cols)])


_DURATION = "CAST(date_diff('microsecond', pickup_datetime, dropoff_datetime) AS DOUBLE) / 60000000"

_WITH_DURATION = f"prof AS (SELECT *, {_DURATION} AS trip_duration_min FROM trips)"

_CLEAN_COLS = ", ".join(c for c in P.CLEANED_COLUMNS if c != P.DURATION)

_RULES_SCRIPT = " AND ".join(
    f"({r.column} IS NULL OR {r.column} {'>=' if r.op == '<' else '>'} {r.value})" for r in P.RULES)
_RULES_INLINE = " AND ".join(
    f"({r.column} IS NOT NULL AND NOT isnan({r.column}) AND {r.column} {'>=' if r.op == '<' else '>'} {r.value})"
    for r in P.RULES)
_KEY = ", ".join(P.DEDUPE_KEY)


def _cleaning_ctes(variant: str) -> str:
    rules = _RULES_SCRIPT if variant == "script" else _RULES_INLINE
    caps = ", ".join(f"quantile_cont({c}, {P.CAP_Q}) AS cap_{c}" for c in P.CAPPED)
    capped = ", ".join(
        (f"CASE WHEN {c} > cap_{c} THEN cap_{c} ELSE {c} END AS {c}" if c in P.CAPPED else c)
        for c in P.CLEANED_COLUMNS)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in P.CLEANED_COLUMNS)
    final = f"SELECT * FROM capped WHERE {not_null}" if variant == "script" else "SELECT * FROM capped"
    return f"""base AS (SELECT {_CLEAN_COLS}, {_DURATION} AS trip_duration_min FROM trips),
passed AS (SELECT * FROM base WHERE {rules}),
dedup AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY trip_id) AS rn FROM passed) WHERE rn = 1),
caps AS (SELECT {caps} FROM dedup),
capped AS (SELECT {capped} FROM dedup, caps),
cleaned AS ({final})"""


_CLEANED = _cleaning_ctes("script")

_FEATURE_EXPRS = {
    "log_trip_miles": "ln(1 + trip_miles)",
    "log_base_passenger_fare": "ln(1 + base_passenger_fare)",
    "log_trip_duration_min": "ln(1 + trip_duration_min)",
    "has_tip": "CASE WHEN tips > 0 THEN 1 ELSE 0 END",
    "has_tolls": "CASE WHEN tolls > 0 THEN 1 ELSE 0 END",
    "is_congestion_zone": "CASE WHEN congestion_surcharge > 0 THEN 1 ELSE 0 END",
    "is_airport_trip": "CASE WHEN airport_fee > 0 THEN 1 ELSE 0 END",
    "is_uber": "CASE WHEN hvfhs_license_num = 'HV0003' THEN 1 ELSE 0 END",
    "is_shared": "CASE WHEN shared_match_flag = 'Y' THEN 1 ELSE 0 END",
    "is_wav": "CASE WHEN wav_match_flag = 'Y' THEN 1 ELSE 0 END",
    "hour_of_day": "CAST(hour(pickup_datetime) AS INTEGER)",
    "day_of_week": "CAST(isodow(pickup_datetime) - 1 AS INTEGER)",
    "is_weekend": "CASE WHEN isodow(pickup_datetime) - 1 >= 5 THEN 1 ELSE 0 END",
    "is_peak_morning": "CASE WHEN hour(pickup_datetime) BETWEEN 7 AND 9 THEN 1 ELSE 0 END",
    "is_peak_evening": "CASE WHEN hour(pickup_datetime) BETWEEN 17 AND 20 THEN 1 ELSE 0 END",
}
_FEATURES_ALL = "feat_all AS (SELECT trip_id, " + ", ".join(
    f"CAST({_FEATURE_EXPRS[c]} AS {'DOUBLE' if c.startswith('log_') else 'INTEGER'}) AS {c}"
    for c in P.ALL_FEATURES) + " FROM cleaned)"
_FEATURES = f"{_FEATURES_ALL},\nfeat AS (SELECT trip_id, {', '.join(P.FEATURES)} FROM feat_all)"

_SAMPLE = (f"sample AS (SELECT * FROM feat ORDER BY md5('{P.SEED}:' || CAST(trip_id AS VARCHAR)), trip_id "
           f"LIMIT {P.SAMPLE_N})")
_SCALE_FIT = ("fit AS (SELECT " + ", ".join(
    [f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in P.STANDARD]
    + [f"CAST(min({c}) AS DOUBLE) AS lo_{c}, CASE WHEN max({c}) = min({c}) THEN 1 "
       f"ELSE CAST(max({c}) - min({c}) AS DOUBLE) END AS w_{c}" for c in P.MINMAX]) + " FROM sample)")
_SCALED = "scaled AS (SELECT trip_id, " + ", ".join(
    (f"({c} - m_{c}) / s_{c} AS {c}" if c in P.STANDARD
     else f"({c} - lo_{c}) / w_{c} AS {c}" if c in P.MINMAX else c) for c in P.FEATURES) + " FROM sample, fit)"


def _quantiles(source: str, cols: list[str]) -> str:
    return f"""long AS ({_long(cols, source)}),
vals AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v))"""


def _half_even(expr: str, decimals: int) -> str:
    """Half-even rounding of the decimal value: float noise is rounded away first, so decimal ties stay ties."""
    return f"round_even(round({expr}, {decimals + 7}), {decimals})"


def _r2(expr: str) -> str:
    return _half_even(expr, 2)


def _r4(expr: str) -> str:
    return _half_even(expr, 4)


# stage 1 ------------------------------------------------------------------------------

TABLE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(25 AS INTEGER) AS columns FROM trips"

NUMERIC_SUMMARY_SQL = f"""WITH {_WITH_DURATION}, {_quantiles('prof', P.PROFILE_NUMERIC)}
SELECT column_name, quantile_cont(v, 0.5) AS median,
       100.0 * count_if(v < 0) / count(v) AS pct_negative, 100.0 * count_if(v = 0) / count(v) AS pct_zero,
       quantile_cont(v, 0.99) AS p99, min(v) AS min, max(v) AS max
FROM vals GROUP BY column_name"""

SKEW_KURTOSIS_SQL = f"""WITH {_WITH_DURATION}, {_quantiles('prof', P.PROFILE_NUMERIC)},
m AS (SELECT column_name, CAST(count(v) AS BIGINT) AS n,
        CASE WHEN count(v) < 3 THEN NULL WHEN stddev_pop(v) = 0 THEN 0 ELSE skewness(v) END AS skewness,
        CASE WHEN count(v) < 4 THEN NULL WHEN stddev_pop(v) = 0 THEN 0 ELSE kurtosis(v) END AS kurtosis
      FROM vals GROUP BY column_name)
SELECT column_name, n, skewness, kurtosis,
       CASE WHEN abs(skewness) > 2 THEN 'HIGH — log transform recommended'
            WHEN abs(skewness) > 1 THEN 'MODERATE' WHEN skewness IS NOT NULL THEN 'OK' END AS skew_flag
FROM m"""


def _pairs_sql(source_cte: str, source: str, cols: list[str], where: str, select: str) -> str:
    long_rows = _union([f"SELECT trip_id AS rid, '{c}' AS name, {i} AS pos, CAST({c} AS DOUBLE) AS v FROM {source}"
                        for i, c in enumerate(cols)])
    return f"""WITH {source_cte}, long AS ({long_rows}),
vals AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
pairs AS (SELECT a.name AS col_a, b.name AS col_b, a.pos AS pa, b.pos AS pb,
            CASE WHEN a.pos = b.pos THEN CASE WHEN regr_sxx(b.v, a.v) > 0 THEN 1.0 END
                 ELSE regr_sxy(b.v, a.v) / NULLIF(sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)), 0)
            END AS r
          FROM vals a JOIN vals b ON a.rid = b.rid GROUP BY a.name, b.name, a.pos, b.pos)
SELECT {select} FROM (SELECT col_a, col_b, pa, pb,
    CASE WHEN r > 1 THEN 1.0 WHEN r < -1 THEN -1.0 ELSE r END AS r FROM pairs) p {where}"""


CORRELATION_MATRIX_SQL = _pairs_sql(_WITH_DURATION, "prof", P.PROFILE_NUMERIC, "", "col_a, col_b, CAST(r AS DOUBLE) AS r")
HIGH_CORRELATIONS_SQL = _pairs_sql(_WITH_DURATION, "prof", P.PROFILE_NUMERIC, "WHERE pa < pb AND abs(r) > 0.8",
                                   "col_a, col_b, CAST(r AS DOUBLE) AS r")

IQR_OUTLIERS_SQL = f"""WITH {_WITH_DURATION}, {_quantiles('prof', P.PROFILE_NUMERIC)},
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY column_name)
SELECT q.column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       CAST(count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers,
       100.0 * count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / count(v) AS outlier_pct
FROM vals JOIN q USING (column_name) GROUP BY q.column_name, q1, q3"""


def _box_sql(source_cte: str, source: str, cols: list[str], group: str | None) -> str:
    g = f"{group}, " if group else ""
    long_rows = _union([f"SELECT {g}'{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM {source}" for c in cols])
    keys = f"{group}, column_name" if group else "column_name"
    return f"""WITH {source_cte}, long AS ({long_rows}),
vals AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
q AS (SELECT {keys}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY {keys})
SELECT {", ".join(f"q.{k.strip()}" for k in keys.split(","))}, q1, median, q3,
       least(min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END), q1) AS whisker_low,
       greatest(max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END), q3) AS whisker_high,
       CAST(count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS fliers
FROM vals JOIN q USING ({keys}) GROUP BY {", ".join(f"q.{k.strip()}" for k in keys.split(","))}, q1, median, q3"""


BOX_STATS_SQL = _box_sql(_WITH_DURATION, "prof", P.PROFILE_NUMERIC, None)

TOP_VALUES_SQL = "WITH long AS (" + _union(
    [f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM trips" for c in P.PROFILE_CATEGORICAL]) + """),
counts AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS count FROM long GROUP BY column_name, value),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank
           FROM counts)
SELECT column_name, rank, value, count FROM ranked WHERE rank <= 10"""

VOLUME_BY_HOUR_SQL = """SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY 1"""

_DAYS = ", ".join(f"({i}, '{d}')" for i, d in enumerate(
    ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]))


def _weekday_sql(table: str, ts: str, name: str) -> str:
    return f"""WITH days(day_of_week, day_name) AS (VALUES {_DAYS}),
c AS (SELECT CAST(isodow({ts}) - 1 AS INTEGER) AS day_of_week, CAST(count(*) AS BIGINT) AS n
      FROM {table} WHERE {ts} IS NOT NULL GROUP BY 1)
SELECT CAST(d.day_of_week AS INTEGER) AS day_of_week, d.day_name, c.n AS {name}
FROM days d LEFT JOIN c ON c.day_of_week = d.day_of_week"""


VOLUME_BY_WEEKDAY_SQL = _weekday_sql("trips", "pickup_datetime", "trips")
ORDERS_WEEKDAY_VOLUME_SQL = _weekday_sql("orders", "o_orderdate", "orders")

BUSIEST_HOURS_SQL = """WITH h AS (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips
           FROM trips GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY trips DESC, hour) AS INTEGER) AS rank, hour, trips FROM h)
SELECT rank, hour, trips FROM r WHERE rank <= 5"""


def _histogram_sql(source_cte: str, source: str, cols: list[str], bins: int, trim: float | None,
                   with_median: bool = False) -> str:
    long_rows = _union([f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM {source}" for c in cols])
    trim_cte = (f"cut AS (SELECT column_name, quantile_cont(v, {trim}) AS c FROM vals0 GROUP BY column_name),\n"
                f"vals AS (SELECT vals0.* FROM vals0 JOIN cut USING (column_name) WHERE v <= c),"
                if trim is not None else "vals AS (SELECT * FROM vals0),")
    med = ", quantile_cont(v, 0.5) AS median" if with_median else ""
    med_out = ", b.median" if with_median else ""
    return f"""WITH {source_cte}, long AS ({long_rows}),
vals0 AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
{trim_cte}
rng AS (SELECT column_name,
          CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
          CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi{med}
        FROM vals GROUP BY column_name),
b AS (SELECT column_name, lo, hi, (hi - lo) / {bins} AS w{", median" if with_median else ""} FROM rng),
g AS (SELECT b.column_name, CAST(bin AS INTEGER) AS bin, lo + bin * w AS bin_lo,
        CASE WHEN bin = {bins - 1} THEN hi ELSE lo + (bin + 1) * w END AS bin_hi, lo, w{med_out}
      FROM b, range(0, {bins}) t(bin)),
assigned AS (SELECT vals.column_name,
    least({bins - 1}, greatest(0, CASE
        WHEN v < lo + CAST(floor((v - lo) / w) AS BIGINT) * w THEN CAST(floor((v - lo) / w) AS BIGINT) - 1
        WHEN v >= lo + (CAST(floor((v - lo) / w) AS BIGINT) + 1) * w THEN CAST(floor((v - lo) / w) AS BIGINT) + 1
        ELSE CAST(floor((v - lo) / w) AS BIGINT) END)) AS bin
    FROM vals JOIN b USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM assigned GROUP BY column_name, bin)
SELECT g.column_name, g.bin, g.bin_lo, g.bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count{", g.median" if with_median else ""}
FROM g LEFT JOIN c ON c.column_name = g.column_name AND c.bin = g.bin"""


TRIMMED_HISTOGRAM_SQL = _histogram_sql(_WITH_DURATION, "prof", P.PROFILE_NUMERIC, P.HIST_BINS, 0.99)

# stage 2 ------------------------------------------------------------------------------

_FIRST_RULE = "CASE " + " ".join(
    f"WHEN {r.column} {r.op} {r.value} THEN {r.no}" for r in P.RULES) + " END"

RULE_AUDIT_SQL = f"""WITH {_WITH_DURATION},
f AS (SELECT {_FIRST_RULE} AS rule_no FROM prof),
total AS (SELECT count(*) AS n FROM f),
rules(rule_no) AS (VALUES {", ".join(f"({r.no})" for r in P.RULES)}),
per AS (SELECT r.rule_no, count(f.rule_no) AS removed FROM rules r LEFT JOIN f ON f.rule_no = r.rule_no GROUP BY r.rule_no),
run AS (SELECT rule_no, removed, sum(removed) OVER (ORDER BY rule_no) AS cum FROM per)
SELECT CAST(rule_no AS INTEGER) AS rule_no, CAST(removed AS BIGINT) AS removed, CAST(n - cum AS BIGINT) AS remaining,
       100.0 * removed / NULLIF(n - cum, 0) AS pct_of_remaining, 100.0 * removed / NULLIF(n, 0) AS pct_of_input
FROM run, total"""

DUPLICATE_COUNT_SQL = f"""WITH {_CLEANED},
k AS (SELECT count(*) AS c FROM passed GROUP BY {_KEY})
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS rows_checked, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicates,
       CAST(count(*) AS BIGINT) AS distinct_keys FROM k"""

CLEANING_TOTALS_SQL = f"""WITH {_CLEANED},
tot AS (SELECT count(*) AS input_rows FROM base),
pas AS (SELECT count(*) AS passed_rows FROM passed),
ded AS (SELECT count(*) AS dedup_rows FROM dedup)
SELECT CAST(input_rows AS BIGINT) AS input_rows, CAST(input_rows - passed_rows AS BIGINT) AS removed_by_rules,
       CAST(passed_rows - dedup_rows AS BIGINT) AS duplicates, CAST(input_rows - dedup_rows AS BIGINT) AS removed_total,
       100.0 * (input_rows - dedup_rows) / input_rows AS removed_pct, CAST(dedup_rows AS BIGINT) AS remaining
FROM tot, pas, ded"""

CAP_REPORT_SQL = f"""WITH {_CLEANED}
""" + _union([f"""SELECT '{c}' AS column_name, cap_{c} AS cap, CAST(count_if({c} > cap_{c}) AS BIGINT) AS above,
       100.0 * count_if({c} > cap_{c}) / count(*) AS pct_above FROM dedup, caps GROUP BY cap_{c}"""
              for c in P.CAPPED])

NONZERO_REPORT_SQL = f"""WITH {_CLEANED}
""" + _union([f"SELECT '{c}' AS column_name, CAST(count_if({c} > 0) AS BIGINT) AS nonzero, "
              f"100.0 * count_if({c} > 0) / count(*) AS pct FROM capped" for c in P.NONZERO])

NULL_REPORT_SQL = f"""WITH {_CLEANED}, n AS (
""" + _union([f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM capped"
              for c in P.CLEANED_COLUMNS]) + ")\nSELECT * FROM n WHERE nulls > 0"

CLEAN_TRIPS_SQL = f"WITH {_CLEANED}\nSELECT * FROM cleaned"
CLEAN_TRIPS_INLINE_SQL = f"WITH {_cleaning_ctes('inline')}\nSELECT * FROM cleaned"

DESCRIBE_CLEANED_SQL = f"""WITH {_CLEANED}, {_quantiles('cleaned', P.DESCRIBE_COLS)}
SELECT column_name, CAST(count(v) AS BIGINT) AS count, {_r2('avg(v)')} AS mean,
       {_r2('CASE WHEN count(v) >= 2 THEN stddev_samp(v) END')} AS std, {_r2('min(v)')} AS min,
       {_r2('quantile_cont(v, 0.25)')} AS q25, {_r2('quantile_cont(v, 0.5)')} AS q50,
       {_r2('quantile_cont(v, 0.75)')} AS q75, {_r2('max(v)')} AS max
FROM vals GROUP BY column_name"""

CLEANING_HISTOGRAMS_SQL = _histogram_sql(_CLEANED, "cleaned", P.CLEANED_HISTOGRAM_COLS, P.HIST_BINS, None,
                                         with_median=True)

LOG_SKEW_REPORT_SQL = f"""WITH {_CLEANED}
""" + _union([f"""SELECT '{c}' AS column_name,
    CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0 ELSE skewness({c}) END AS skew_before,
    CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop(ln(1 + {c})) = 0 THEN 0 ELSE skewness(ln(1 + {c})) END AS skew_after
FROM cleaned""" for c in P.LOG_COLS])

LICENSEE_BOX_STATS_SQL = _box_sql(_CLEANED, "cleaned", P.LOG_COLS, "hvfhs_license_num")

# stage 3 and 4 -----------------------------------------------------------------------

ENGINEER_FEATURES_SQL = f"WITH {_CLEANED}, {_FEATURES}\nSELECT * FROM feat"
ENGINEERED_FEATURES_ALL_SQL = f"WITH {_CLEANED}, {_FEATURES_ALL}\nSELECT * FROM feat_all"

FEATURE_RATES_SQL = f"WITH {_CLEANED}, {_FEATURES_ALL}\n" + _union(
    [f"SELECT 'pct_{f}' AS measure, 100.0 * avg({f}) AS value FROM feat_all" for f in P.RATE_FLAGS]
    + ["SELECT 'pct_not_uber' AS measure, 100.0 - 100.0 * avg(is_uber) AS value FROM feat_all",
       "SELECT 'mean_hour_of_day' AS measure, avg(hour_of_day) AS value FROM feat_all",
       "SELECT 'mean_day_of_week' AS measure, avg(day_of_week) AS value FROM feat_all"])

SAMPLE_TRIPS_SQL = f"""SELECT trip_id, CAST(row_number() OVER (ORDER BY md5('{P.SEED}:' || CAST(trip_id AS VARCHAR)), trip_id) AS BIGINT) AS sample_rank
FROM trips QUALIFY sample_rank <= {P.SAMPLE_N}"""

SCALE_FEATURES_SQL = f"WITH {_CLEANED}, {_FEATURES}, {_SAMPLE}, {_SCALE_FIT}, {_SCALED}\nSELECT * FROM scaled"

SCALER_PARAMS_SQL = f"WITH {_CLEANED}, {_FEATURES}, {_SAMPLE}, {_SCALE_FIT}\n" + _union(
    [f"SELECT '{c}' AS column_name, 'standard' AS method, m_{c} AS center, s_{c} AS scale FROM fit" for c in P.STANDARD]
    + [f"SELECT '{c}' AS column_name, 'minmax' AS method, lo_{c} AS center, w_{c} AS scale FROM fit" for c in P.MINMAX])

SCALING_CHECK_SQL = f"WITH {_CLEANED}, {_FEATURES}, {_SAMPLE}, {_SCALE_FIT}, {_SCALED},\nchk AS (" + _union(
    [f"SELECT '{c}' AS column_name, {_r4(f'avg({c})')} + 0.0 AS mean, {_r4(f'stddev_samp({c})')} AS std, "
     f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM scaled" for c in P.FEATURES]) + """)
SELECT column_name, mean, std, nulls, CASE WHEN sum(nulls) OVER () = 0 THEN 'OK' ELSE 'NULLS' END AS status FROM chk"""

# lookups and other tables ------------------------------------------------------------

REFERENCE_CHECK_SQL = """WITH t AS (SELECT * FROM trips),
f AS (SELECT
  count_if(PULocationID NOT IN (SELECT location_id FROM zones)) AS pickup_zone,
  count_if(DOLocationID NOT IN (SELECT location_id FROM zones)) AS dropoff_zone,
  count_if(dispatching_base_num NOT IN (SELECT base_num FROM bases)) AS dispatching_base,
  count_if(originating_base_num IS NOT NULL AND originating_base_num NOT IN (SELECT base_num FROM bases)) AS originating_base,
  count(*) AS n FROM t)
SELECT 'pickup_zone' AS check_name, CAST(pickup_zone AS BIGINT) AS failing, 100.0 * pickup_zone / n AS pct FROM f
UNION ALL SELECT 'dropoff_zone', CAST(dropoff_zone AS BIGINT), 100.0 * dropoff_zone / n FROM f
UNION ALL SELECT 'dispatching_base', CAST(dispatching_base AS BIGINT), 100.0 * dispatching_base / n FROM f
UNION ALL SELECT 'originating_base', CAST(originating_base AS BIGINT), 100.0 * originating_base / n FROM f"""

BASE_LICENSE_CHECK_SQL = """SELECT t.dispatching_base_num, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(DISTINCT t.hvfhs_license_num) AS BIGINT) AS licensees, any_value(b.license_num) AS registry_license,
       CAST(count_if(t.hvfhs_license_num = b.license_num) AS BIGINT) AS matching
FROM trips t LEFT JOIN bases b ON b.base_num = t.dispatching_base_num GROUP BY t.dispatching_base_num"""

TRIPS_UNDER_WAY_SQL = f"""WITH {_CLEANED},
parts AS (SELECT hvfhs_license_num, pickup_datetime AS p, dropoff_datetime AS d,
            unnest(generate_series(date_trunc('hour', pickup_datetime),
                                   date_trunc('hour', dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
          FROM cleaned),
cut AS (SELECT hvfhs_license_num, hour_start, date_trunc('hour', p) = hour_start AS started,
          greatest(p, hour_start) AS a, least(d, hour_start + INTERVAL 1 HOUR) AS b FROM parts),
busy AS (SELECT x.hvfhs_license_num, x.hour_start, x.a, count(*) AS n
         FROM (SELECT DISTINCT hvfhs_license_num, hour_start, a FROM cut) x
         JOIN cut y ON x.hvfhs_license_num = y.hvfhs_license_num AND x.hour_start = y.hour_start AND y.a <= x.a AND x.a < y.b
         GROUP BY ALL),
peaks AS (SELECT hvfhs_license_num, hour_start, max(n) AS peak FROM busy GROUP BY ALL)
SELECT hvfhs_license_num, hour_start, CAST(count_if(started) AS BIGINT) AS started, CAST(any_value(peak) AS BIGINT) AS peak,
       sum(epoch_us(b) - epoch_us(a)) / 3600e6 AS mean_under_way
FROM cut JOIN peaks USING (hvfhs_license_num, hour_start) GROUP BY hvfhs_license_num, hour_start"""

ZONE_WAIT_TIMES_SQL = f"""WITH {_CLEANED},
w AS (SELECT PULocationID, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
        (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 60e6 AS wait
      FROM trips WHERE trip_id IN (SELECT trip_id FROM cleaned))
SELECT PULocationID, any_value(nullif(trim(zone), '')) AS zone, hour_of_day, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(wait) AS BIGINT) AS waits, quantile_cont(wait, 0.5) AS wait_median, quantile_cont(wait, 0.9) AS wait_p90
FROM w LEFT JOIN zones ON location_id = PULocationID GROUP BY PULocationID, hour_of_day"""

_LINE = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]

LINEITEM_NUMERIC_SUMMARY_SQL = f"""WITH {_quantiles('lineitem', _LINE)}
SELECT column_name, quantile_cont(v, 0.5) AS median,
       100.0 * count_if(v < 0) / count(v) AS pct_negative, 100.0 * count_if(v = 0) / count(v) AS pct_zero,
       quantile_cont(v, 0.99) AS p99, min(v) AS min, max(v) AS max
FROM vals GROUP BY column_name"""

_LINE_PAIRS = _pairs_sql("li AS (SELECT row_number() OVER () AS trip_id, * FROM lineitem)", "li", _LINE, "",
                         "col_a, col_b, CAST(r AS DOUBLE) AS r")
LINEITEM_SKEW_CORRELATION_SQL = f"""WITH pr AS ({_LINE_PAIRS}),
{_quantiles('lineitem', _LINE)},
m AS (SELECT column_name AS col_a,
        CASE WHEN count(v) < 3 THEN NULL WHEN stddev_pop(v) = 0 THEN 0 ELSE skewness(v) END AS skew_a,
        CASE WHEN count(v) < 4 THEN NULL WHEN stddev_pop(v) = 0 THEN 0 ELSE kurtosis(v) END AS kurt_a
      FROM vals GROUP BY column_name)
SELECT pr.col_a, pr.col_b, pr.r, m.skew_a, m.kurt_a FROM pr JOIN m USING (col_a)"""


ORACLES = {
    "table_shape": TABLE_SHAPE_SQL,
    "numeric_summary": NUMERIC_SUMMARY_SQL,
    "skew_kurtosis": SKEW_KURTOSIS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "high_correlations": HIGH_CORRELATIONS_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "box_stats": BOX_STATS_SQL,
    "top_values": TOP_VALUES_SQL,
    "volume_by_hour": VOLUME_BY_HOUR_SQL,
    "volume_by_weekday": VOLUME_BY_WEEKDAY_SQL,
    "busiest_hours": BUSIEST_HOURS_SQL,
    "trimmed_histogram": TRIMMED_HISTOGRAM_SQL,
    "rule_audit": RULE_AUDIT_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "cleaning_totals": CLEANING_TOTALS_SQL,
    "cap_report": CAP_REPORT_SQL,
    "nonzero_report": NONZERO_REPORT_SQL,
    "null_report": NULL_REPORT_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "clean_trips_inline": CLEAN_TRIPS_INLINE_SQL,
    "describe_cleaned": DESCRIBE_CLEANED_SQL,
    "cleaning_histograms": CLEANING_HISTOGRAMS_SQL,
    "log_skew_report": LOG_SKEW_REPORT_SQL,
    "licensee_box_stats": LICENSEE_BOX_STATS_SQL,
    "engineer_features": ENGINEER_FEATURES_SQL,
    "engineered_features_all": ENGINEERED_FEATURES_ALL_SQL,
    "feature_rates": FEATURE_RATES_SQL,
    "sample_trips": SAMPLE_TRIPS_SQL,
    "scale_features": SCALE_FEATURES_SQL,
    "scaler_params": SCALER_PARAMS_SQL,
    "scaling_check": SCALING_CHECK_SQL,
    "reference_check": REFERENCE_CHECK_SQL,
    "base_license_check": BASE_LICENSE_CHECK_SQL,
    "trips_under_way": TRIPS_UNDER_WAY_SQL,
    "zone_wait_times": ZONE_WAIT_TIMES_SQL,
    "lineitem_numeric_summary": LINEITEM_NUMERIC_SUMMARY_SQL,
    "orders_weekday_volume": ORDERS_WEEKDAY_VOLUME_SQL,
    "lineitem_skew_correlation": LINEITEM_SKEW_CORRELATION_SQL,
}
