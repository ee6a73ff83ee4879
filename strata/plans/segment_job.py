"""The staged trip-segmentation job: raw trips to named segments.

Stages, always run in this order whatever order they are asked in:

1. profile   reports on the raw table
2. clean     rules, dedupe, caps, null drop          -> cleaned
3. features  seven clustering features               -> features
4. scale     seeded sample, fitted scaler            -> scaled, scaler
5. model     k sweep, final K-Means, labels          -> sweep (CSV), model, labels
6. evaluate  profile, size and name each cluster     -> segments

Each stage reads the stored output of the stage before it, so a stopped job
resumes from any stage. Outputs are Parquet in ``out_dir`` (shared storage
on a cluster), reports CSV in ``out_dir/reports``. Each run adds new versions of
them, so results of earlier runs can still be read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning as C
from strata.operators import profiling as PR
from strata.operators.clustering import (
    best_per_k,
    kmeans_assign,
    kmeans_candidates,
    assign_many,
    pca_fit,
    silhouette_multi,
)
from strata.operators.evaluation import cluster_sizes, size_balance
from strata.operators.sampling import sample_n
from strata.operators.scaling import scaling_check
from strata.plans import trip_preset as P
from strata.plans import trips as T
from strata.sources.models import ClusterModel, load_model, load_scaler, save_model, save_scaler
from strata.sources.store import StageStore
from strata.sources.tables import read_table, read_trips, write_stage

STAGE_METHODS = {1: "profile", 2: "clean", 3: "features", 4: "scale", 5: "model_stage", 6: "evaluate"}
# What each stage needs stored before it can start.
STAGE_INPUTS = {1: [], 2: [], 3: ["cleaned"], 4: ["features"], 5: ["scaled"], 6: ["features", "labels", "scaler", "model"]}
SWEEP_SCHEMA = "k int, inertia double, silhouette double"


class SegmentJob:
    """Runs the stages of the trip segmentation against one raw table and one output folder."""

    def __init__(self, spark: SparkSession, trips_path: str, out_dir: str, variant: str = "script",
                 sample_size: int = P.SAMPLE_N, seed: int = P.SEED, k: int = P.FINAL_K,
                 restarts: int = P.FINAL_RESTARTS, sweep_ks: Iterable[int] = P.SWEEP_KS,
                 sweep_restarts: int = P.SWEEP_RESTARTS, silhouette_size: int = P.SILHOUETTE_N,
                 max_iter: int = 300, sweep: bool = True, report_threads: int = 4):
        self.spark = spark
        self.trips_path = trips_path
        self.store = StageStore(spark, out_dir)
        self.variant = variant
        self.sample_size = sample_size
        self.seed = seed
        self.k = k
        self.restarts = restarts
        self.sweep_ks = list(sweep_ks)
        self.sweep_restarts = sweep_restarts
        self.silhouette_size = silhouette_size
        self.max_iter = max_iter
        self.sweep = sweep
        self.report_threads = report_threads

    # stored tables ------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.store.path(name))

    def report_path(self, name: str) -> str:
        return self.store.path(f"reports/{name}")

    def _report(self, name: str, df: DataFrame) -> None:
        self.store.report(f"reports/{name}", df)

    def _reports(self, reports: dict[str, Callable[[], DataFrame]]) -> None:
        """Build and write independent reports from a few driver threads.

        Each report is its own small Spark job over the same input; submitting
        them concurrently lets the driver plan one while the executors run
        another, and Spark's scheduler shares the executors between them.
        """
        with ThreadPoolExecutor(max_workers=max(1, self.report_threads)) as pool:
            done = [pool.submit(lambda n=n, f=f: self._report(n, f())) for n, f in reports.items()]
            for d in done:
                d.result()

    def raw(self) -> DataFrame:
        return read_trips(self.spark, self.trips_path)

    def stored_model(self) -> ClusterModel:
        return load_model(self.spark, self.store.path("model"), expect_features=P.FEATURES)

    def read_sweep(self) -> DataFrame:
        return self.spark.read.schema(SWEEP_SCHEMA).option("header", True).csv(self.store.path("sweep"))

    # stages ---------------------------------------------------------------------------
    def run(self, stages: Iterable[int] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
        """Run the chosen stages in ascending order; fail before writing if the first one's input is missing."""
        chosen = sorted(set(int(s) for s in stages))
        if not chosen or any(s not in STAGE_METHODS for s in chosen):
            raise ValueError(f"stages must be chosen from 1 to 6, got {list(stages)}")
        first = chosen[0]
        if first <= 2:
            self.raw()
        else:
            missing = [n for n in STAGE_INPUTS[first] if not self.store.has(n)]
            if missing:
                raise FileNotFoundError(f"stage {first} needs stored {missing} in {self.store.root}")
        for s in chosen:
            getattr(self, STAGE_METHODS[s])()
        return T.segment_table(self.read("segments")) if self.store.has("segments") else None

    def profile(self) -> None:
        """Stage 1: shape, overview, distributions, skew, correlations, outliers, top values, volumes."""
        raw = self.raw()
        prof = T.with_duration(raw)
        self._reports({
            "table_shape": lambda: PR.table_shape(raw),
            "column_overview": lambda: PR.column_overview(raw, P.ID),
            "numeric_summary": lambda: PR.numeric_summary(prof, P.PROFILE_NUMERIC),
            "trimmed_histogram": lambda: PR.histogram(prof, P.PROFILE_NUMERIC, P.HIST_BINS, trim_q=0.99),
            "skew_kurtosis": lambda: PR.skew_kurtosis(prof, P.PROFILE_NUMERIC),
            "correlation_matrix": lambda: PR.correlation_matrix(prof, P.PROFILE_NUMERIC),
            "high_correlations": lambda: PR.high_correlations(prof, P.PROFILE_NUMERIC),
            "iqr_outliers": lambda: PR.iqr_outliers(prof, P.PROFILE_NUMERIC),
            "box_stats": lambda: PR.box_stats(prof, P.PROFILE_NUMERIC),
            "top_values": lambda: PR.top_values(raw, P.PROFILE_CATEGORICAL),
            "volume_by_hour": lambda: PR.volume_by_hour(raw, P.PICKUP),
            "volume_by_weekday": lambda: PR.volume_by_weekday(raw, P.PICKUP),
            "busiest_hours": lambda: PR.busiest_hours(raw, P.PICKUP),
        })

    def clean(self) -> None:
        """Stage 2: store the cleaned table and the cleaning reports.

        The reports on caps, positive values and nulls are counted while the
        table is written; only the rule audit reads the raw trips once more.
        """
        raw, watch = self.raw(), T.Watch()
        res = T.clean_trips(raw, self.variant, self.store, watch)
        self.store.write("cleaned", res.cleaned)

        def counts(seen: Observation) -> DataFrame:
            return self.spark.createDataFrame([Row(**seen.get)])

        before, after = counts(watch.before_caps), counts(watch.after_caps)
        audit = C.rule_audit(T.with_duration(raw), P.RULES)
        audit = self.spark.createDataFrame(audit.collect(), audit.schema)
        # The inline variant also drops rows with unknown values, which are no duplicates.
        totals = C.totals_of_audit(audit, watch.before_caps.get["_n"]) if self.variant == "script" else C.cleaning_totals(
            T.with_duration(C.drop_columns(raw, P.RAW_DROP)), P.RULES, P.DEDUPE_KEY)
        self._reports({
            "rule_audit": lambda: audit,
            "cleaning_totals": lambda: totals,
            "cap_report": lambda: C.cap_rows(before, res.caps),
            "nonzero_report": lambda: C.nonzero_rows(after, P.NONZERO),
            "null_report": lambda: C.null_rows(after, res.capped.columns),
        })

    def features(self) -> None:
        """Stage 3: store the seven features of every cleaned trip."""
        self.store.write("features", T.engineer_features(self.read("cleaned")))

    def scale(self) -> None:
        """Stage 4: sample, fit the scaler on the sample, store scaled sample and parameters."""
        sample = T.modelling_sample(self.read("features"), self.sample_size, self.seed)
        self.store.write("sample", sample)
        sample = self.read("sample")
        params = T.fit_trip_scaler(sample)
        with self.store.new("scaler") as folder:
            save_scaler(self.spark, params, folder)
        self.store.write("scaled", T.scale(sample, params))
        self._report("scaling_check", scaling_check(self.read("scaled"), P.FEATURES))

    def fit(self, with_sweep: bool) -> tuple[ClusterModel, dict | None]:
        """Final K-Means and, with the sweep, the best restart per swept k, in one batch of candidates."""
        scaled = self.read("scaled")
        plan = {self.k: self.restarts}
        if with_sweep:
            for k in self.sweep_ks:
                plan[k] = max(plan.get(k, 0), self.sweep_restarts)
        cands = kmeans_candidates(scaled, P.FEATURES, P.ID, plan, self.seed, self.max_iter, refine=[self.k])
        final = [c for c in cands if c.refined][0]
        model = ClusterModel(centers=final.centers, features=list(P.FEATURES), inertia=final.inertia)
        best = None
        if with_sweep:
            best = best_per_k([c for c in cands if not c.refined and c.restart < self.sweep_restarts])
        return model, best

    def model_stage(self, with_sweep: bool | None = None) -> None:
        """Stage 5 body: store sweep CSV, model and labels, and the model reports.

        The swept k's and the final labels are scored on the same seeded
        subsample in one silhouette pass.
        """
        with_sweep = self.sweep if with_sweep is None else with_sweep
        model, best = self.fit(with_sweep)
        scaled = self.read("scaled")
        with self.store.new("model") as model_folder, self.store.new("labels") as labels_folder:
            save_model(self.spark, model, model_folder)
            write_stage(T.label_rows(scaled, model), labels_folder)
        labels = self.read("labels")
        if with_sweep:
            sub = sample_n(scaled.join(labels, P.ID), self.silhouette_size, P.ID, self.seed)
            labelled = assign_many(sub, P.FEATURES, {f"k{k}": best[k].centers for k in self.sweep_ks},
                                   keep=[P.ID, *P.FEATURES, "cluster"])
            sil = silhouette_multi(labelled, P.FEATURES, [*[f"k{k}" for k in self.sweep_ks], "cluster"], P.ID)
            rows = [(k, float(best[k].inertia), sil[f"k{k}"][2]) for k in self.sweep_ks]
            self.store.report("sweep", self.spark.createDataFrame(rows, SWEEP_SCHEMA))
            self._report("final_silhouette", self.spark.createDataFrame(
                [sil["cluster"]], "sample_rows bigint, clusters int, silhouette double"))
        assigned = kmeans_assign(scaled, model, keep=[P.ID])
        self._report("final_inertia", assigned.agg(F.lit(model.k).alias("k"),
                                                   F.sum(F.col("distance") ** 2).alias("inertia")))
        self._report("cluster_sizes", cluster_sizes(labels))
        _, pc, ratios = pca_fit(scaled, P.FEATURES, 2)
        self._report("pca_variance", self.spark.createDataFrame(
            [(i + 1, r) for i, r in enumerate(ratios)], "component int, variance_ratio double"))

    def evaluate(self) -> None:
        """Stage 6: profile, size and name the clusters of the stored labels."""
        load_scaler(self.spark, self.store.path("scaler"))
        self.stored_model()
        labels = self.read("labels")
        self.store.write("segments", T.evaluate(self.read("features"), labels))
        self._report("size_balance", size_balance(cluster_sizes(labels), P.BALANCE_THRESHOLD))
