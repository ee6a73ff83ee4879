"""Ready-to-run trip jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet`` (``trips``, ``zones``,
``bases`` and others). Jobs that need an earlier stage (cleaned rows,
features, the scaled sample, the fitted model) take it from a stage store in
the session's ``spark.checkpoint.dir``, keyed by the input's size and time
stamp, and compute and store it first when it is missing. Stored stages are
Parquet on shared storage, so lineage stays short and a lost executor only
costs the tasks it was running.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import corrected_skewness, md5_order_key
from strata.operators import cleaning as C
from strata.operators import clustering as K
from strata.operators import evaluation as E
from strata.operators import features as FE
from strata.operators import profiling as PR
from strata.operators.common import order_index
from strata.operators.demand import fit_demand, hourly_counts
from strata.operators.intervals import overlaps_by_hour
from strata.operators.quantiles import exact_quantiles
from strata.operators.sampling import sample_n
from strata.operators.scaling import apply_scaler, invert_scaler
from strata.operators.scaling import scaling_check as scaled_check
from strata.operators.separation import separation
from strata.plans import trip_preset as P
from strata.plans import trips as T
from strata.plans.segment_job import SegmentJob
from strata.sources.models import load_model, load_scaler
from strata.sources.store import fingerprint, shared_dir
from strata.sources.tables import file_signature, hadoop_path, read_table, read_trips, table_path

_STORE_VERSION = "3"


# stage store -------------------------------------------------------------------------


def trip_job(spark: SparkSession, data_dir: str, variant: str = "script", **params) -> SegmentJob:
    """The segmentation job for ``<data_dir>/trips.parquet`` with its store in the checkpoint folder."""
    path = table_path(data_dir, "trips")
    key = fingerprint(_STORE_VERSION, file_signature(spark, path), variant, sorted(params.items()))
    return SegmentJob(spark, path, f"{shared_dir(spark)}/strata-stages/{key}", variant=variant, **params)


_STAGE_OF = {"cleaned": 2, "features": 3, "scaled": 4, "scaler": 4, "sample": 4, "model": 5, "labels": 5,
             "segments": 6}


def ensure(job: SegmentJob, *names: str) -> SegmentJob:
    """Compute and store whatever stages the named outputs need and an earlier run did not leave."""
    needed = max(_STAGE_OF[n] for n in names)
    first_missing = next((s for s in range(2, needed + 1)
                          if not all(job.store.has(n) for n, st in _STAGE_OF.items() if st == s)), None)
    if first_missing is not None:
        for s in range(first_missing, needed + 1):
            if s == 5:
                job.model_stage(with_sweep=False)
            else:
                job.run([s])
    return job


def ensure_sweep(job: SegmentJob) -> SegmentJob:
    """Stage 5 with the sweep over k, when no sweep is stored yet."""
    ensure(job, "scaled")
    if not job.store.has("sweep"):
        job.model_stage(with_sweep=True)
    return job


def _raw(spark, data_dir):
    return read_trips(spark, table_path(data_dir, "trips"))


def _profiled(spark, data_dir):
    return T.with_duration(_raw(spark, data_dir))


# stage 1: profile ---------------------------------------------------------------------


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw trip table."""
    return PR.table_shape(_raw(spark, data_dir))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, nulls, null %, exact distinct count and first non-null value."""
    return PR.column_overview(_raw(spark, data_dir), P.ID)


def approx_column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column overview with HyperLogLog distinct estimates, exact for low-cardinality columns."""
    return PR.column_overview(_raw(spark, data_dir), P.ID, approximate=True)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, % negative, % zero, p99, min and max of the ten raw measures."""
    return PR.numeric_summary(_profiled(spark, data_dir), P.PROFILE_NUMERIC)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with approximate median and p99 for very large inputs."""
    return PR.numeric_summary(_profiled(spark, data_dir), P.PROFILE_NUMERIC, approximate=True)


def trimmed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty-bin histograms of the raw measures after removing values above each p99."""
    return PR.histogram(_profiled(spark, data_dir), P.PROFILE_NUMERIC, P.HIST_BINS, trim_q=0.99)


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected skewness and kurtosis of the raw measures with a skew flag."""
    return PR.skew_kurtosis(_profiled(spark, data_dir), P.PROFILE_NUMERIC)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of raw measures."""
    return PR.correlation_matrix(_profiled(spark, data_dir), P.PROFILE_NUMERIC)


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of raw measures with |r| above 0.80."""
    return PR.high_correlations(_profiled(spark, data_dir), P.PROFILE_NUMERIC, 0.80)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the 1.5-IQR fences per raw measure."""
    return PR.iqr_outliers(_profiled(spark, data_dir), P.PROFILE_NUMERIC)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and fliers per raw measure."""
    return PR.box_stats(_profiled(spark, data_dir), P.PROFILE_NUMERIC)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of each categorical raw column."""
    return PR.top_values(_raw(spark, data_dir), P.PROFILE_CATEGORICAL, 10)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour of day."""
    return PR.volume_by_hour(_raw(spark, data_dir), P.PICKUP)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup weekday, Monday to Sunday."""
    return PR.volume_by_weekday(_raw(spark, data_dir), P.PICKUP)


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pickup hours with the most trips."""
    return PR.busiest_hours(_raw(spark, data_dir), P.PICKUP, 5)


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: writes every profile report and returns the per-measure profile.

    The returned table has one row per raw measure with its summary, moments
    and outlier count side by side.
    """
    job = trip_job(spark, data_dir)
    job.run([1])
    prof = _profiled(spark, data_dir)
    summary = PR.numeric_summary(prof, P.PROFILE_NUMERIC)
    moments = PR.skew_kurtosis(prof, P.PROFILE_NUMERIC)
    outliers = PR.iqr_outliers(prof, P.PROFILE_NUMERIC).select("column_name", "outliers", "outlier_pct")
    return summary.join(moments, "column_name").join(outliers, "column_name")


def read_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trip record, schema checked, unchanged."""
    return read_trips(spark, table_path(data_dir, "trips"))


# stage 2: clean ----------------------------------------------------------------------


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 (script variant): writes the cleaned table and its reports, returns the cleaned rows."""
    job = trip_job(spark, data_dir)
    job.run([2])
    return job.read("cleaned")


def clean_trips_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2, inline variant: unknown rule values remove the row, other nulls stay."""
    job = trip_job(spark, data_dir, variant="inline")
    job.run([2])
    return job.read("cleaned")


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule, in order."""
    return C.rule_audit(_profiled(spark, data_dir), P.RULES)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated trips among those passing the rules."""
    return C.duplicate_count(T.passing_rules(_raw(spark, data_dir)), P.DEDUPE_KEY)


def _deduped(spark, data_dir):
    """The trips between dedupe and caps, as stage 2 stores them."""
    return ensure(trip_job(spark, data_dir), "cleaned").read("deduped")


def cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99.5th percentile cap of each capped measure and rows above it."""
    deduped = _deduped(spark, data_dir)
    return C.cap_report(deduped, C.fit_caps(deduped, P.CAPPED, P.CAP_Q))


def approx_cap_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap report with approximate 99.5th percentile caps (exact counts above them)."""
    deduped = _deduped(spark, data_dir)
    row = deduped.agg(*[F.percentile_approx(c, F.lit(P.CAP_Q), 100_000).alias(c) for c in P.CAPPED]).first()
    return C.cap_report(deduped, {c: row[c] for c in P.CAPPED})


def _capped(spark, data_dir):
    return T.finish_cleaning(_deduped(spark, data_dir), "script").capped


def nonzero_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with a positive tip and with positive tolls."""
    return C.nonzero_report(_capped(spark, data_dir), P.NONZERO)


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts left after rules, dedupe and caps."""
    return C.null_report(_capped(spark, data_dir))


def cleaning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by rules and dedupe, and rows left before the null drop."""
    return C.cleaning_totals(T.with_duration(C.drop_columns(_raw(spark, data_dir), P.RAW_DROP)),
                             P.RULES, P.DEDUPE_KEY)


def _cleaned(spark, data_dir):
    return ensure(trip_job(spark, data_dir), "cleaned").read("cleaned")


def describe_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of each numeric cleaned column, 2 decimals."""
    return PR.describe(_cleaned(spark, data_dir), P.DESCRIBE_COLS, 2)


def cleaning_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty-bin histograms of eight cleaned measures, with each column's median."""
    return PR.histogram(_cleaned(spark, data_dir), P.CLEANED_HISTOGRAM_COLS, P.HIST_BINS, with_median=True)


def licensee_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of cleaned miles, fare and duration per licensee."""
    return PR.box_stats(_cleaned(spark, data_dir), P.LOG_COLS, by="hvfhs_license_num")


def log_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness of miles, fare and duration before and after ln(1 + x)."""
    df = _cleaned(spark, data_dir)
    aggs = []
    for i, c in enumerate(P.LOG_COLS):
        aggs += [corrected_skewness(F.col(c)).alias(f"_b{i}"), corrected_skewness(F.log1p(F.col(c))).alias(f"_a{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("skew_before"), F.col(f"_a{i}").alias("skew_after"))
        for i, c in enumerate(P.LOG_COLS)])))


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty-bin histograms of miles, fare and duration before ('raw') and after ('log') ln(1 + x)."""
    df = _cleaned(spark, data_dir)
    raw = PR.histogram(df, P.LOG_COLS, P.HIST_BINS).withColumn("stage", F.lit("raw"))
    logs = df.select(*[F.log1p(F.col(c)).alias(c) for c in P.LOG_COLS])
    lg = PR.histogram(logs, P.LOG_COLS, P.HIST_BINS).withColumn("stage", F.lit("log"))
    return raw.unionByName(lg).select("column_name", "stage", "bin", "bin_lo", "bin_hi", "count")


# stage 3: features -------------------------------------------------------------------


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: writes and returns the seven features of every cleaned trip."""
    job = ensure(trip_job(spark, data_dir), "cleaned")
    job.run([3])
    return job.read("features")


def engineered_features_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen engineered features of every cleaned trip."""
    return T.engineered_all(_cleaned(spark, data_dir))


def feature_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned trips per engineered flag, the licensee split, mean hour and weekday."""
    return FE.feature_rates(T.engineered_all(_cleaned(spark, data_dir)), P.RATE_FLAGS,
                            complement={"pct_not_uber": "is_uber"}, means=["hour_of_day", "day_of_week"])


def _features(spark, data_dir):
    return ensure(trip_job(spark, data_dir), "features").read("features")


def feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: value counts if at most ten values, else a fifty-bin histogram."""
    return PR.feature_distribution(_features(spark, data_dir), P.FEATURES, 10, 50)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, minimum, quartiles and maximum of the seven features, to three decimals."""
    return PR.describe(_features(spark, data_dir), P.FEATURES, 3)


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of min(300000, rows) trips with their 1-based rank."""
    return sample_n(_raw(spark, data_dir).select(P.ID), P.SAMPLE_N, P.ID, P.SEED)


# stage 4: scale ----------------------------------------------------------------------


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: writes the scaled sample and the scaler, returns the scaled sample."""
    job = ensure(trip_job(spark, data_dir), "features")
    job.run([4])
    return job.read("scaled")


def _stage(spark, data_dir, *names) -> SegmentJob:
    return ensure(trip_job(spark, data_dir), *names)


def scaler_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scaler parameters, reloaded from the store."""
    job = _stage(spark, data_dir, "scaler")
    return load_scaler(spark, job.store.path("scaler")).to_frame(spark)


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std and nulls of each scaled column."""
    return scaled_check(_stage(spark, data_dir, "scaled").read("scaled"), P.FEATURES)


def scaled_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the three log features before and after scaling, over the sample."""
    job = _stage(spark, data_dir, "scaled")
    before = PR.histogram(job.read("sample"), P.STANDARD, P.HIST_BINS).withColumn("stage", F.lit("before"))
    after = PR.histogram(job.read("scaled"), P.STANDARD, P.HIST_BINS).withColumn("stage", F.lit("after"))
    return before.unionByName(after).select("column_name", "stage", "bin", "bin_lo", "bin_hi", "count")


def scaled_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scaled feature: value counts if at most ten values, else a fifty-bin histogram."""
    return PR.feature_distribution(_stage(spark, data_dir, "scaled").read("scaled"), P.FEATURES, 10, 50)


# stage 5: model ----------------------------------------------------------------------


def fit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: sweep k, fit the final model, write sweep, model and labels; returns the labels."""
    job = ensure(trip_job(spark, data_dir), "scaled")
    job.run([5])
    return job.read("labels")


def _model_job(spark, data_dir) -> SegmentJob:
    return _stage(spark, data_dir, "labels")


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and sizes of the final model."""
    job = _model_job(spark, data_dir)
    model = job.stored_model()
    sizes = {r.cluster: r["count"] for r in job.read("labels").groupBy("cluster").count().collect()}
    return K.cluster_centers(model, spark, [sizes.get(i, 0) for i in range(model.k)])


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centre and its distance for every scaled trip."""
    job = _model_job(spark, data_dir)
    return K.kmeans_assign(job.read("scaled"), job.stored_model(), keep=[P.ID])


def inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """k, rows and inertia of the final model on the scaled trips."""
    job = _model_job(spark, data_dir)
    model = job.stored_model()
    return K.inertia(K.kmeans_assign(job.read("scaled"), model, keep=[P.ID]), model.k)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean silhouette of the final labels over the seeded 20,000-trip subsample."""
    job = _model_job(spark, data_dir)
    schema = "sample_rows bigint, clusters int, silhouette double"
    if job.store.has("reports/final_silhouette"):
        # the model stage scores these labels on this subsample when it runs the sweep
        stored = spark.read.schema(schema).option("header", True).csv(job.report_path("final_silhouette")).first()
        n, k, s = stored.sample_rows, stored.clusters, stored.silhouette
    else:
        rows = job.read("scaled").join(job.read("labels"), P.ID)
        n, k, s = K.silhouette(sample_n(rows, P.SILHOUETTE_N, P.ID, P.SEED), P.FEATURES, "cluster", P.ID)
    if s is None:
        raise ValueError(f"silhouette needs 2 to n - 1 clusters; got {k} clusters on {n} rows")
    return spark.createDataFrame([(n, k, s)], schema)


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-of-ten inertia and subsample silhouette for k = 2..10, as stored in the sweep CSV."""
    return ensure_sweep(trip_job(spark, data_dir)).read_sweep()


def inertia_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in inertia from the next smaller k."""
    return K.inertia_delta(k_sweep(spark, data_dir))


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k with the top silhouette beside the k the job uses."""
    return K.best_k(k_sweep(spark, data_dir), P.FINAL_K)


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means from the first seven distinct rows in sample order, ten rounded steps."""
    scaled = _stage(spark, data_dir, "scaled").read("scaled")
    order = F.struct(md5_order_key(P.SEED, P.ID), F.col(P.ID))
    centers, sizes = K.kmeans_fixed_start(scaled, P.FEATURES, order, k=P.FINAL_K, steps=10, decimals=9, id_col=P.ID)
    model = K.ClusterModel(centers=centers, features=list(P.FEATURES))
    return K.cluster_centers(model, spark, list(sizes))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels beside the labels of the reloaded model."""
    job = _model_job(spark, data_dir)
    scaled = job.read("scaled")
    model = load_model(spark, job.store.path("model"), expect_features=[c for c in scaled.columns if c != P.ID])
    after = K.kmeans_assign(scaled, model, keep=[P.ID], with_distance=False).withColumnRenamed("cluster", "cluster_after")
    before = job.read("labels").withColumnRenamed("cluster", "cluster_before")
    return before.join(after, P.ID, "inner").select(P.ID, "cluster_before", "cluster_after")


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of the first two principal components of the scaled sample."""
    scaled = _stage(spark, data_dir, "scaled").read("scaled")
    _, _, ratios = K.pca_fit(scaled, P.FEATURES, 2)
    return K.pca_variance_frame(spark, ratios)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component scores of every scaled trip with its cluster."""
    job = _model_job(spark, data_dir)
    scaled = job.read("scaled")
    means, pc, _ = K.pca_fit(scaled, P.FEATURES, 2)
    scores = K.pca_project(scaled, P.FEATURES, means, pc, keep=[P.ID])
    return scores.join(job.read("labels"), P.ID, "inner").select(P.ID, "pc1", "pc2", "cluster")


# stage 6: evaluate -------------------------------------------------------------------


def evaluate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 6: writes and returns size, share, means, medians and label of each cluster."""
    job = _model_job(spark, data_dir)
    job.run([6])
    return job.read("segments")


def _eval_inputs(spark, data_dir):
    job = _model_job(spark, data_dir)
    return job, job.read("features"), job.read("labels")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share per cluster of the final model."""
    _, _, labels = _eval_inputs(spark, data_dir)
    return E.cluster_sizes(labels)


def size_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest over largest cluster, against the 0.3 threshold."""
    _, _, labels = _eval_inputs(spark, data_dir)
    return E.size_balance(E.cluster_sizes(labels), P.BALANCE_THRESHOLD)


def _profile(spark, data_dir):
    _, feats, labels = _eval_inputs(spark, data_dir)
    return E.cluster_profile(T.back_transformed(feats, labels), P.PROFILE_COLS)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of the seven features per cluster, in original units."""
    return _profile(spark, data_dir)


def label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment name of each cluster by the first matching rule."""
    return E.label_segments(_profile(spark, data_dir), P.SEGMENT_RULES, P.DEFAULT_SEGMENT)


def normalize_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six cluster means min-max scaled across clusters."""
    return E.normalize_profile(_profile(spark, data_dir), P.NORMALIZED_COLS)


def cluster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of miles, fare and duration within each cluster."""
    _, feats, labels = _eval_inputs(spark, data_dir)
    return E.cluster_box_stats(T.back_transformed(feats, labels), P.LOG_COLS)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, share and the seven means (3 decimals) per cluster."""
    _, feats, labels = _eval_inputs(spark, data_dir)
    prof = E.cluster_profile(T.back_transformed(feats, labels), P.PROFILE_COLS)
    named = E.label_segments(prof, P.SEGMENT_RULES, P.DEFAULT_SEGMENT)
    return E.segment_summary(prof, named, E.cluster_sizes(labels), P.PROFILE_COLS, 3)


def segment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job, stages 1 to 6, each stored; one row per named segment."""
    return trip_job(spark, data_dir).run([1, 2, 3, 4, 5, 6])


def segment_trips_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with the inline cleaning variant."""
    return trip_job(spark, data_dir, variant="inline").run([1, 2, 3, 4, 5, 6])


def resume_segment_trips(spark: SparkSession, data_dir: str, stages=(5, 6)) -> DataFrame:
    """Rerun the chosen stages (default 5 and 6) on the stored output of an earlier run; fail without one."""
    return trip_job(spark, data_dir).run(stages)


# all cleaned trips -------------------------------------------------------------------


def label_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned trip scaled with the stored scaler and given its nearest stored segment."""
    job = ensure(trip_job(spark, data_dir), "segments")
    params = load_scaler(spark, job.store.path("scaler"))
    trips = job.read("features").withColumn("pickup_hour", F.col("hour_of_day"))
    labelled = T.label_all(trips, params, job.stored_model(), job.read("segments"), carry=["pickup_hour"])
    job.store.write("labelled", labelled)
    return job.read("labelled").drop("pickup_hour")


def _labelled(spark, data_dir):
    job = ensure(trip_job(spark, data_dir), "segments")
    if not job.store.has("labelled"):
        label_all_trips(spark, data_dir)
    return job, job.read("labelled")


def full_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share per segment over all cleaned trips."""
    _, labelled = _labelled(spark, data_dir)
    counts = labelled.groupBy("cluster", "segment_label").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    return counts.withColumn("share_pct", F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy(F.lit(1))))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, tips and driver pay per segment over all cleaned trips, as recorded before the caps."""
    _, labelled = _labelled(spark, data_dir)
    money = _raw(spark, data_dir).select(P.ID, "base_passenger_fare", "tips", "driver_pay")
    totals = labelled.select(P.ID, "cluster", "segment_label").join(money, P.ID).groupBy("cluster", "segment_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("base_passenger_fare").alias("fare_total"),
        F.sum("tips").alias("tips_total"), F.sum("driver_pay").alias("driver_pay_total"))
    all_fares = F.sum("fare_total").over(Window.partitionBy(F.lit(1)))
    return totals.select(
        "cluster", "segment_label", "trips", "fare_total",
        F.try_divide(F.col("fare_total") * 100.0, all_fares).alias("fare_share_pct"),
        (F.col("fare_total") / F.col("trips")).alias("fare_per_trip"), "tips_total", "driver_pay_total")


def segment_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clearly each segment stands apart from the others, over all cleaned trips."""
    job = ensure(trip_job(spark, data_dir), "segments")
    scaled = apply_scaler(job.read("features"), load_scaler(spark, job.store.path("scaler")), keep=[P.ID])
    placed = K.kmeans_assign(scaled, job.stored_model(), keep=[P.ID, *P.FEATURES], with_distance=False)
    names = job.read("segments").select(F.col("cluster").cast("int").alias("cluster"), "segment_label")
    return separation(placed, P.FEATURES, "cluster", P.ID).join(names, "cluster", "left").select(
        "cluster", "segment_label", F.col("rows").alias("trips"), "silhouette", "misplaced_pct")


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips each licensee has on the road at once, per calendar hour: the least fleet it needs."""
    cleaned = ensure(trip_job(spark, data_dir), "cleaned").read("cleaned")
    return overlaps_by_hour(cleaned, "hvfhs_license_num", P.PICKUP, P.DROPOFF)


def demand_forecast(spark: SparkSession, data_dir: str, split: str = "2022-01-25 00:00:00") -> DataFrame:
    """Expected trips per pickup zone for each hour of the week after ``split``, learned from the weeks before.

    The learned week is stored as ``demand_model``. The report ``demand_error``
    holds the forecast's error beside that of repeating the week before.
    """
    job, start = ensure(trip_job(spark, data_dir), "cleaned"), datetime.fromisoformat(split)
    trips = _raw(spark, data_dir).select(P.ID, P.PICKUP, F.col("PULocationID").alias("location_id"))
    trips = trips.join(job.read("cleaned").select(P.ID), P.ID, "left_semi")
    zones = read_table(spark, table_path(data_dir, "zones")).select("location_id")
    job.store.write("demand_model", fit_demand(trips, zones, "location_id", P.PICKUP, start))
    found = job.read("demand_model").join(
        hourly_counts(trips, "location_id", P.PICKUP, start, 1), ["location_id", "hour"], "left").na.fill(0, ["n"])

    def error(guess: str) -> Column:
        return F.sqrt(F.avg((F.col(guess) - F.col("n")) ** 2))

    job.store.report("demand_error", found.agg(error("expected").alias("forecast"), error("last_week").alias("week_before")))
    hour_start = F.lit(split).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return found.select("location_id", hour_start.alias("hour_start"), F.col("n").alias("actual"), F.col("expected").alias("forecast"))


def zone_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the minutes from request to pickup, per pickup zone and hour of day."""
    cleaned = ensure(trip_job(spark, data_dir), "cleaned").read("cleaned")
    wait, place = C.duration_minutes("request_datetime", P.PICKUP), ["PULocationID", "hour_of_day"]
    trips = _raw(spark, data_dir).join(cleaned.select(P.ID), P.ID, "left_semi").select(
        "PULocationID", F.hour(P.PICKUP).alias("hour_of_day"), wait.alias("wait"))
    counts = trips.groupBy(*place).agg(F.count(F.lit(1)).alias("trips"), F.count("wait").alias("waits"))
    waits = exact_quantiles(trips, place, [0.5, 0.9], "wait").select(*place, "q")
    zones = read_table(spark, table_path(data_dir, "zones")).select(
        F.col("location_id").alias("PULocationID"), F.nullif(F.trim("zone"), F.lit("")).alias("zone"))
    return counts.join(waits, place, "left").join(zones, "PULocationID", "left").select(
        "PULocationID", "zone", "hour_of_day", "trips", "waits",
        F.col("q")[0].alias("wait_median"), F.col("q")[1].alias("wait_p90"))


def late_records(spark: SparkSession, data_dir: str, month: str = "2022-01-01") -> DataFrame:
    """Records per licensee with a pickup before the month of the file; the records themselves are stored."""
    raw = _raw(spark, data_dir)
    late = F.col(P.PICKUP) < F.lit(month).cast("timestamp_ntz")
    trip_job(spark, data_dir).store.write("late_records", raw.where(late))
    counts = raw.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), F.count_if(late).cast("bigint").alias("late"))
    return counts.withColumn("late_pct", F.col("late") * 100.0 / F.col("records"))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that cleaning leaves out, with the first reason that applies.

    A reason is a broken rule, a copy of an earlier record (``kept_trip_id``) or
    a missing value. The whole records are stored with their reasons, so
    that cleaned and rejected records add up to the delivery.
    """
    checked = _profiled(spark, data_dir).withColumn("_rule", C.first_broken_rule(P.RULES))
    firsts = checked.where("_rule IS NULL").groupBy(*P.DEDUPE_KEY).agg(
        F.min(P.ID).alias("_first"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    firsts = firsts.select("_first", *[F.col(k).alias(f"_{k}") for k in P.DEDUPE_KEY])
    same = F.col("_rule").isNull()
    for k in P.DEDUPE_KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    kept_id = F.when(F.col("_first") < F.col(P.ID), F.col("_first"))
    complete = F.lit(True)
    for column, kind in checked.select(*P.CLEANED_COLUMNS).dtypes:
        complete = complete & F.col(column).isNotNull()
        if kind == "double":
            complete = complete & ~F.isnan(column)
    reason = (F.when(F.col("_rule").isNotNull(), F.concat(F.lit("rule "), F.col("_rule").cast("string")))
              .when(kept_id.isNotNull(), "duplicate").when(~complete, "null"))
    rejected = checked.join(firsts, same, "left").select(
        *[F.col(c) for c in checked.columns if c != "_rule"], reason.alias("reason"), kept_id.alias("kept_trip_id"))
    job = trip_job(spark, data_dir)
    job.store.write("rejected_trips", rejected.where("reason IS NOT NULL"))
    return job.read("rejected_trips").select(P.ID, "reason", "kept_trip_id")


def segment_stability(spark: SparkSession, data_dir: str, later_from: str = "2022-01-16", k: int = P.FINAL_K,
                      restarts: int = P.FINAL_RESTARTS) -> DataFrame:
    """Do the segments return in another period? Trips per pair of segments of two separately fitted models.

    Each period has its own scaler and K-Means over all its trips; then both
    models label every trip. ``ari``, the adjusted Rand index of the two
    labellings, is 1 if they agree and about 0 if they are unrelated.
    """
    cleaned = _cleaned(spark, data_dir)
    later = F.col(P.PICKUP) >= F.lit(later_from).cast("timestamp_ntz")
    rows, fitted = T.engineer_features(cleaned), {}
    rows = rows.select(P.ID, *[F.col(c).alias(f"raw_{c}") for c in P.FEATURES])
    for name, period in (("earlier", ~later), ("later", later)):
        features = T.engineer_features(cleaned.where(period))
        distinct = features.select(*P.FEATURES).distinct().limit(k).count()
        if distinct < k:
            raise ValueError(f"the {name} period has {distinct} distinct trips, fewer than {k} segments")
        params = T.fit_trip_scaler(features)
        found = K.kmeans_candidates(T.scale(features, params), P.FEATURES, P.ID, {k: restarts}, P.SEED)
        fitted[name] = K.best_per_k(found)[k]
        # Scaled anew for each model; the features themselves are carried along, so nothing is joined.
        carry = [c for c in rows.columns if c != P.ID]
        scaled = apply_scaler(rows.select("*", *[F.col(f"raw_{c}").alias(c) for c in P.FEATURES]), params, keep=[P.ID, *carry])
        model = K.ClusterModel(centers=fitted[name].centers, features=list(P.FEATURES))
        rows = K.kmeans_assign(scaled, model, keep=[P.ID, *carry], with_distance=False).withColumnRenamed("cluster", f"cluster_{name}")
    pairs = rows.groupBy("cluster_earlier", "cluster_later").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    return E.with_rand_index(pairs, "cluster_earlier", "cluster_later", "trips").withColumns(
        {f"inertia_{name}": F.lit(float(model.inertia)) for name, model in fitted.items()})


def segment_hourly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour and segment with each segment's share of the hour."""
    _, labelled = _labelled(spark, data_dir)
    counts = (labelled.groupBy(F.col("pickup_hour").alias("hour_of_day"), "cluster", "segment_label")
              .agg(F.count(F.lit(1)).cast("bigint").alias("trips")))
    return counts.withColumn(
        "hour_share_pct", F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy("hour_of_day")))


def segment_centres_original_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final centre in the units of the trips, beside its segment's mean, per measure.

    Centres are mapped back through the stored scaler and, for the log
    features, ``expm1``. For the flags and the hour the centre is the mean of
    the segment's rows; for miles, fare and duration it is the back-transformed
    mean of log values, which sits below the plain mean when a segment's
    values are spread out.
    """
    job = ensure(trip_job(spark, data_dir), "segments")
    model = job.stored_model()
    params = load_scaler(spark, job.store.path("scaler"))
    centres = spark.createDataFrame(
        [(i, *[float(v) for v in model.centers[i]]) for i in range(model.k)],
        "cluster int, " + ", ".join(f"`{f}` double" for f in model.features))
    unscaled = invert_scaler(centres, params, keep=["cluster"])
    at = [F.struct(F.lit(c).alias("measure"),
                   (F.expm1(F.col(f"log_{c}")) if c in P.LOG_COLS else F.col(c)).alias("centre"))
          for c in P.PROFILE_COLS]
    means = [F.struct(F.lit(c).alias("measure"), F.col(f"{c}_mean").alias("row_mean")) for c in P.PROFILE_COLS]
    segs = job.read("segments").select("cluster", "segment_label", F.inline(F.array(*means)))
    return (unscaled.select("cluster", F.inline(F.array(*at))).join(segs, ["cluster", "measure"])
            .orderBy("cluster", order_index(P.PROFILE_COLS, "measure"))
            .select("cluster", "segment_label", "measure", "centre", "row_mean"))


def drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup day and segment with each segment's share of the day.

    Shows whether the segment mix holds steady through the period or drifts,
    e.g. on weekends or holidays. Labelled trips meet their pickup time by
    trip_id (a unique key, so the join has no hot key); the window runs over
    the (day, segment) counts only.
    """
    job, labelled = _labelled(spark, data_dir)
    days = job.read("cleaned").select(P.ID, F.to_date(P.PICKUP).alias("pickup_date"))
    counts = (labelled.join(days, P.ID).groupBy("pickup_date", "cluster", "segment_label")
              .agg(F.count(F.lit(1)).cast("bigint").alias("trips")))
    return counts.withColumn(
        "day_share_pct", F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy("pickup_date")))


def _lookup(spark, data_dir, name):
    """A lookup table; Spark broadcasts it where its size allows."""
    return read_table(spark, table_path(data_dir, name))


def segment_borough_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough and segment with each segment's share of the borough."""
    _, labelled = _labelled(spark, data_dir)
    pickups = _raw(spark, data_dir).select(P.ID, "PULocationID")
    zones = _lookup(spark, data_dir, "zones").select(
        F.col("location_id").alias("PULocationID"), F.trim(F.col("borough")).alias("borough"))
    rows = labelled.join(pickups, P.ID).join(zones, "PULocationID", "left")
    counts = rows.groupBy("borough", "cluster", "segment_label").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    return counts.withColumn(
        "borough_share_pct", F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy("borough")))


def zone_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the congestion-zone and airport flags, inferred from fees, agree with the zones a trip touches."""
    ends = _raw(spark, data_dir).select(P.ID, "PULocationID", "DOLocationID")
    zones = _lookup(spark, data_dir, "zones")
    for end in ("PULocationID", "DOLocationID"):
        named = zones.select(F.col("location_id").alias(end), F.col("service_zone").alias(f"{end}_zone"))
        ends = ends.join(named, end, "left")
    flags = {"is_congestion_zone": "Core Zone", "is_airport_trip": "Airports"}
    trips = _features(spark, data_dir).select(P.ID, *flags).join(ends, P.ID)
    counts = []
    for flag, zone in flags.items():
        on = F.col(flag) == 1
        touches = F.coalesce(F.col("PULocationID_zone") == zone, F.lit(False)) | F.coalesce(
            F.col("DOLocationID_zone") == zone, F.lit(False))
        cases = {"both": on & touches, "flag_only": on & ~touches, "zone_only": ~on & touches, "neither": ~on & ~touches}
        counts.append(F.struct(F.lit(flag).alias("flag"), *[F.count_if(c).alias(name) for name, c in cases.items()]))
    rows = trips.agg(F.array(*counts).alias("checks")).select(F.inline("checks"))
    agree, total = F.col("both") + F.col("neither"), F.col("both") + F.col("flag_only") + F.col("zone_only") + F.col("neither")
    return rows.withColumn("agree_pct", F.try_divide(agree * 100.0, total))


# lookups -----------------------------------------------------------------------------


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose pickup zone, drop-off zone, dispatching or originating base is unknown.

    Failing records are written, with the check they failed, to a quarantine
    table in the stage store.
    """
    raw = _raw(spark, data_dir)
    zones = _lookup(spark, data_dir, "zones").select(F.col("location_id"), F.lit(True).alias("_z"))
    bases = _lookup(spark, data_dir, "bases").select(F.col("base_num"), F.lit(True).alias("_b"))
    flagged = (
        raw.join(zones.withColumnRenamed("location_id", "PULocationID").withColumnRenamed("_z", "_pu"), "PULocationID", "left")
        .join(zones.withColumnRenamed("location_id", "DOLocationID").withColumnRenamed("_z", "_do"), "DOLocationID", "left")
        .join(bases.withColumnRenamed("base_num", "dispatching_base_num").withColumnRenamed("_b", "_db"),
              "dispatching_base_num", "left")
        .join(bases.withColumnRenamed("base_num", "originating_base_num").withColumnRenamed("_b", "_ob"),
              "originating_base_num", "left")
    )
    checks = {
        "pickup_zone": F.col("_pu").isNull(),
        "dropoff_zone": F.col("_do").isNull(),
        "dispatching_base": F.col("_db").isNull(),
        "originating_base": F.col("originating_base_num").isNotNull() & F.col("_ob").isNull(),
    }
    failed = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull())
    job = trip_job(spark, data_dir)
    quarantine = flagged.withColumn("failed_checks", failed).filter(F.size("failed_checks") > 0)
    job.store.write("quarantine", quarantine.select(*raw.columns, "failed_checks"))
    wide = flagged.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failing"),
                 F.try_divide(F.col(n) * 100.0, F.col("_n")).alias("pct")) for n in checks])))


def base_license_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dispatching base: trips, distinct licensees, registry licence and matching trips."""
    raw = _raw(spark, data_dir).select("dispatching_base_num", "hvfhs_license_num")
    bases = _lookup(spark, data_dir, "bases").select(
        F.col("base_num").alias("dispatching_base_num"), F.col("license_num").alias("registry_license"))
    rows = raw.join(bases, "dispatching_base_num", "left")
    return rows.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.count_distinct("hvfhs_license_num").cast("bigint").alias("licensees"),
        F.first("registry_license", ignorenulls=True).alias("registry_license"),
        F.count_if(F.col("hvfhs_license_num") == F.col("registry_license")).cast("bigint").alias("matching"),
    )


# other tables ------------------------------------------------------------------------


def _embedding_rows(spark, data_dir, dims=64):
    emb = read_table(spark, table_path(data_dir, "embeddings"))
    v = F.col("embedding")
    ok = (F.size(v) == dims) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))
    return emb.filter(v.isNotNull() & ok).select(
        "vec_id", "label", *[v[i].cast("double").alias(f"e{i}") for i in range(dims)]), [f"e{i}" for i in range(dims)]


def embedding_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean silhouette of the embeddings under their given labels."""
    rows, cols = _embedding_rows(spark, data_dir)
    rows = rows.filter(F.col("label").isNotNull())
    n, k, s = K.silhouette(rows, cols, "label", "vec_id")
    return spark.createDataFrame([(n, k, s)], "rows bigint, clusters int, silhouette double")


def embedding_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-cluster restarted K-Means of the embeddings."""
    rows, cols = _embedding_rows(spark, data_dir)
    cands = K.kmeans_candidates(rows, cols, "vec_id", {10: 10}, seed=P.SEED, refine=[10])
    best = [c for c in cands if c.refined][0]
    model = K.ClusterModel(centers=best.centers, features=cols)
    return K.kmeans_assign(rows, model, keep=["vec_id"], with_distance=False)


def embedding_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of the first two principal components of the embeddings."""
    rows, cols = _embedding_rows(spark, data_dir)
    if rows.limit(2).count() < 2:
        return K.pca_variance_frame(spark, [None, None])
    _, _, ratios = K.pca_fit(rows, cols, 2)
    return K.pca_variance_frame(spark, ratios)


_LINE_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary of the line-item measures."""
    return PR.numeric_summary(read_table(spark, table_path(data_dir, "lineitem")), _LINE_MEASURES)


def orders_weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday of the order date, Monday to Sunday."""
    return PR.volume_by_weekday(read_table(spark, table_path(data_dir, "orders")), "o_orderdate", "orders")


def lineitem_skew_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of the line-item measures with each first column's skewness and kurtosis."""
    li = read_table(spark, table_path(data_dir, "lineitem"))
    corr = PR.correlation_matrix(li, _LINE_MEASURES)
    moments = PR.skew_kurtosis(li, _LINE_MEASURES).select(
        F.col("column_name").alias("col_a"), F.col("skewness").alias("skew_a"), F.col("kurtosis").alias("kurt_a"))
    return corr.join(moments, "col_a").select("col_a", "col_b", "r", "skew_a", "kurt_a")


# streams -----------------------------------------------------------------------------


def _stream_dir(spark, data_dir):
    """Where the streams over a trip table keep their progress: one place however many files have arrived."""
    fs, path = hadoop_path(spark, table_path(data_dir, "trips"))
    return f"{shared_dir(spark)}/strata-streams/{fingerprint(_STORE_VERSION, fs.makeQualified(path).toString())}"


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip records as a stream (rules, dedupe, null drop; no caps), resumable."""
    from strata.streaming.trips import stream_clean, trip_source
    out = _stream_dir(spark, data_dir)
    return stream_clean(spark, trip_source(spark, table_path(data_dir, "trips")), out)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar hour of pickup, counted as records arrive."""
    from strata.streaming.trips import stream_hourly_volume as hourly, trip_source
    return hourly(spark, trip_source(spark, table_path(data_dir, "trips")), _stream_dir(spark, data_dir))


def stream_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records removed per cleaning rule, counted as records arrive."""
    from strata.streaming.trips import stream_rule_audit as audit, trip_source
    return audit(spark, trip_source(spark, table_path(data_dir, "trips")), _stream_dir(spark, data_dir))


def profile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw measures per pickup day and over all days; a new file is profiled without reading old ones."""
    from strata.streaming.trips import stream_profile, trip_source
    return stream_profile(spark, trip_source(spark, table_path(data_dir, "trips")), _stream_dir(spark, data_dir))


def stream_label_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every streamed clean trip from the caps, scaler and centres of the batch run."""
    from strata.streaming.trips import stream_label
    stream_clean_trips(spark, data_dir)
    job = ensure(trip_job(spark, data_dir), "segments")
    caps = {r.column_name: r.cap for r in spark.read.schema(
        "column_name string, cap double, above bigint, pct_above double").option("header", True).csv(
        job.report_path("cap_report")).collect()}
    params = load_scaler(spark, job.store.path("scaler"))
    out = _stream_dir(spark, data_dir)
    return stream_label(spark, out, out, caps, params, job.stored_model(), job.read("segments"))
