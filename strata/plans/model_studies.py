"""Other ways to model the trips, to hold against the segments in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.clustering import assign_many, best_per_k, kmeans_candidates, silhouette_multi
from strata.operators.mixture import Mixture, fit_mixture, most_probable
from strata.operators.sampling import sample_n
from strata.operators.scaling import apply_scaler, fit_scaler
from strata.plans import trip_preset as P
from strata.plans import trips as T
from strata.plans.trip_jobs import ensure, ensure_sweep, trip_job
from strata.sources.models import load_scaler


def mixture_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments that may be elongated and overlap: a mixture model over all cleaned trips.

    Stored beside it: every trip's most probable segment with its probability
    (``mixture_labels``), and the mean log-likelihood per trip as a report.
    """
    job = ensure(trip_job(spark, data_dir), "scaled")
    trips = apply_scaler(job.read("features"), load_scaler(spark, job.store.path("scaler")), keep=[P.ID])
    normal, flags = [*P.STANDARD, *P.MINMAX], P.PASSTHROUGH
    model, likelihood = fit_mixture(trips, job.read("scaled"), normal, flags, P.ID, P.FINAL_K, P.FINAL_RESTARTS, P.SEED)
    job.store.write("mixture_model", model.to_frame(spark, [*normal, *flags]))
    job.store.report("reports/mixture_likelihood", spark.createDataFrame([(likelihood,)], "mean_log_likelihood double"))
    stored = job.read("mixture_model")
    model = Mixture.from_frame(stored, [*normal, *flags])
    job.store.write("mixture_labels", most_probable(trips, model, [*normal, *flags], P.ID))
    return stored.select("segment", "share", *P.FEATURES, "covariance")


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the seven selected features separate the trips better than all fifteen, for every swept k."""
    job = ensure_sweep(trip_job(spark, data_dir))
    chosen = job.read_sweep().select(
        F.lit("selected").alias("feature_set"), "k", F.lit(len(P.FEATURES)).alias("features"), "inertia", "silhouette")

    sample = T.engineered_all(job.read("cleaned")).join(job.read("scaled").select(P.ID), P.ID, "left_semi")
    ranged = ["hour_of_day", "day_of_week"]
    flags = [c for c in P.ALL_FEATURES if c not in (*P.STANDARD, *ranged)]
    scaler = fit_scaler(sample, P.STANDARD, ranged, flags, order=P.ALL_FEATURES)
    job.store.write("scaled_all", apply_scaler(sample, scaler, keep=[P.ID]))
    scaled = job.read("scaled_all")
    best = best_per_k(kmeans_candidates(scaled, P.ALL_FEATURES, P.ID, dict.fromkeys(P.SWEEP_KS, P.SWEEP_RESTARTS), P.SEED))
    scored = assign_many(sample_n(scaled, P.SILHOUETTE_N, P.ID, P.SEED), P.ALL_FEATURES,
                         {f"k{k}": best[k].centers for k in P.SWEEP_KS}, keep=[P.ID, *P.ALL_FEATURES])
    silhouettes = silhouette_multi(scored, P.ALL_FEATURES, [f"k{k}" for k in P.SWEEP_KS], P.ID)
    every = [("all", k, len(P.ALL_FEATURES), float(best[k].inertia), silhouettes[f"k{k}"][2]) for k in P.SWEEP_KS]
    return chosen.unionByName(spark.createDataFrame(every, chosen.schema))
