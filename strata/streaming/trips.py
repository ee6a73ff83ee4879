"""Trip records as they arrive: clean, audit, count per hour and label with a stored model.

Every stream reads the raw trip files in arrival order with the file stream
source and is run with ``availableNow`` so it processes everything that has
arrived and stops; run again later it resumes from its checkpoint, so a
restart neither loses nor repeats a record.

* Cleaning is a ``foreachBatch`` step. Each micro-batch applies the rules,
  takes the lowest trip_id per duplicate key and holds it against the ones kept
  so far. A new key is kept; a lower trip_id takes the place of the one kept
  earlier, which is put on a list of replaced trips that readers leave out. So
  the result does not depend on the order of arrival. Kept keys live in a table
  partitioned by pickup date, and a batch reads only the days it touches.
  Outputs are written per batch with dynamic partition overwrite: a retried
  batch replaces its own output instead of adding to it.
* Hourly volume and the rule audit are streaming aggregations in complete
  mode; their state is one row per calendar hour or per rule, however many
  records pass, and late records simply update their own hour.
* Profiles store the sketches of each micro-batch per pickup day. A reader merges
  them, so no record is read twice however often the profile is asked for.
* Labelling streams the cleaned output and applies the caps, scaler and
  centres stored by a batch run. It leaves out the same replaced trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning as C
from strata.operators.clustering import kmeans_assign
from strata.operators.scaling import apply_scaler
from strata.operators.sketches import merged_profile, sketch_measures
from strata.plans import trip_preset as P
from strata.plans import trips as T
from strata.sources.models import ClusterModel, ScalerParams
from strata.sources.store import StageStore
from strata.sources.tables import TRIP_SCHEMA, hadoop_path, path_exists, schema_of

_TYPES = {**dict(TRIP_SCHEMA), P.DURATION: "double"}
CLEANED_SCHEMA = [(c, _TYPES[c]) for c in P.CLEANED_COLUMNS]
KEYS_SCHEMA = ", ".join([*(f"{c} {_TYPES[c]}" for c in [*P.DEDUPE_KEY, P.ID]), "pickup_date date", "batch bigint"])


def trip_source(spark: SparkSession, path: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Raw trip files under ``path`` (a folder, or one file) as a stream, in arrival order.

    A backlog is worked off in batches of ``max_files_per_trigger`` files.
    """
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"  # the source reads folders and patterns only
    reader = spark.readStream.schema(schema_of(TRIP_SCHEMA))
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions=()) -> None:
    """Write one micro-batch's rows under batch=<id>, replacing what a failed try of it left."""
    (df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch").parquet(path))


def _standing(spark: SparkSession, rows: DataFrame, clean_dir: str) -> DataFrame:
    """``rows`` without the trips that a lower trip_id has replaced since."""
    path = f"{clean_dir}/replaced"
    return rows.join(spark.read.schema(f"{P.ID} bigint").parquet(path), P.ID, "left_anti") if path_exists(spark, path) else rows


def stream_clean(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Clean arriving trips into ``out_dir``; returns the cleaned table as it stands now."""
    keys_path, cleaned_path, replaced_path = f"{out_dir}/keys", f"{out_dir}/cleaned", f"{out_dir}/replaced"

    def kept_before(batch_id: int, dates: list) -> DataFrame:
        """The trip kept for each key by other batches, for the days of this one."""
        known = [d for d in dates if d is not None]
        day = F.col("pickup_date").isin(known) if known else F.lit(False)
        if len(known) < len(dates):
            day = day | F.col("pickup_date").isNull()
        keys = spark.read.schema(KEYS_SCHEMA).parquet(keys_path).where(day & (F.col("batch") != batch_id))
        return keys.groupBy(*[F.col(k).alias(f"_kept_{k}") for k in P.DEDUPE_KEY]).agg(F.min(P.ID).alias("_kept"))

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = C.dedupe(T.passing_rules(batch), P.DEDUPE_KEY, order_by=P.ID).select(*P.CLEANED_COLUMNS)
        firsts = firsts.withColumn("pickup_date", F.to_date(P.PICKUP)).persist()
        dates = [r.pickup_date for r in firsts.select("pickup_date").distinct().collect()]
        held = firsts.withColumn("_kept", F.lit(None).cast("bigint"))
        if dates and path_exists(spark, keys_path):
            same = [F.col(k).eqNullSafe(F.col(f"_kept_{k}")) for k in P.DEDUPE_KEY]
            held = firsts.join(kept_before(batch_id, dates), same, "left")
        new = held.where(F.col("_kept").isNull() | (F.col(P.ID) < F.col("_kept"))).select(*firsts.columns, "_kept").persist()
        try:
            _write_batch(C.drop_incomplete(new.select(*P.CLEANED_COLUMNS)), cleaned_path, batch_id)
            _write_batch(new.where("_kept IS NOT NULL").select(F.col("_kept").alias(P.ID)), replaced_path, batch_id)
            # Last, so that a batch which fails half-way is done again against the same keys.
            # The keys of a day meet first: else every task would write a file for each day.
            keys = new.select("pickup_date", *P.DEDUPE_KEY, P.ID).hint("rebalance", "pickup_date")
            _write_batch(keys, keys_path, batch_id, ["pickup_date"])
        finally:
            new.unpersist()
            firsts.unpersist()

    _run(source.writeStream.foreachBatch(clean_batch), f"{out_dir}/_checkpoint_clean")
    if not path_exists(spark, cleaned_path):
        return spark.createDataFrame([], schema_of(CLEANED_SCHEMA))
    cleaned = spark.read.schema(schema_of(CLEANED_SCHEMA)).parquet(cleaned_path)
    return _standing(spark, cleaned.select(*P.CLEANED_COLUMNS), out_dir)


def _latest_counts(store: StageStore, name: str):
    """Stores each batch's complete counts as a new version, so that readers of the last one are not disturbed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(name, batch)
    return write


def stream_hourly_volume(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Records per calendar hour of pickup, kept up to date as records arrive."""
    counts = source.groupBy(F.window(P.PICKUP, "1 hour")).agg(F.count(F.lit(1)).alias("trips")).select(
        F.col("window.start").alias("window_start"), F.col("trips").cast("bigint").alias("trips"))
    store = StageStore(spark, out_dir)
    _run(counts.writeStream.outputMode("complete").foreachBatch(_latest_counts(store, "hourly")),
         f"{out_dir}/_checkpoint_hourly")
    return spark.read.parquet(store.path("hourly"))


def stream_rule_audit(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Running count of records removed by each rule (first broken rule), with all records seen."""
    firsts = T.with_duration(source).select(C.first_broken_rule(P.RULES).alias("rule_no"))
    counts = firsts.groupBy("rule_no").agg(F.count(F.lit(1)).alias("n"))
    store = StageStore(spark, out_dir)
    _run(counts.writeStream.outputMode("complete").foreachBatch(_latest_counts(store, "rule_audit")),
         f"{out_dir}/_checkpoint_rules")
    counts = {r.rule_no: int(r.n) for r in spark.read.parquet(store.path("rule_audit")).collect()}
    seen = sum(counts.values())
    rows = [(r.no, counts.get(r.no, 0), seen) for r in P.RULES]
    return spark.createDataFrame(rows, "rule_no int, removed bigint, seen bigint")


def stream_profile(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Profile of the raw measures per pickup day and over all days, from the stored sketches of all batches."""
    path, day = f"{out_dir}/profiles", F.col(P.PICKUP).cast("date").cast("string")

    def sketch_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(sketch_measures(T.with_duration(batch), P.PROFILE_NUMERIC, day), path, batch_id)

    _run(source.writeStream.foreachBatch(sketch_batch), f"{out_dir}/_checkpoint_profiles")
    if path_exists(spark, path):
        return merged_profile(spark.read.parquet(path))
    return merged_profile(sketch_measures(T.with_duration(spark.createDataFrame([], schema_of(TRIP_SCHEMA))), P.PROFILE_NUMERIC, day))


def stream_label(spark: SparkSession, clean_dir: str, out_dir: str, caps: dict[str, float],
                 params: ScalerParams, model: ClusterModel, segments: DataFrame) -> DataFrame:
    """Label the trips that ``stream_clean`` wrote to ``clean_dir`` with stored caps, scaler and centres."""
    source = spark.readStream.schema(schema_of([*CLEANED_SCHEMA, ("batch", "bigint")])).parquet(f"{clean_dir}/cleaned")
    names = segments.select(F.col("cluster").cast("int").alias("cluster"), "segment_label")
    path = f"{out_dir}/labelled"

    def label_batch(batch: DataFrame, batch_id: int) -> None:
        feats = T.engineer_features(C.apply_caps(batch.drop("batch"), caps))
        scaled = apply_scaler(feats, params, keep=[P.ID])
        labels = kmeans_assign(scaled, model, keep=[P.ID], with_distance=False)
        out = labels.join(F.broadcast(names), "cluster", "left").select(P.ID, "cluster", "segment_label")
        _write_batch(out, path, batch_id)

    _run(source.writeStream.foreachBatch(label_batch), f"{out_dir}/_checkpoint_label")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "trip_id bigint, cluster int, segment_label string")
    labelled = spark.read.parquet(path).select(P.ID, "cluster", "segment_label")
    return _standing(spark, labelled, clean_dir)
