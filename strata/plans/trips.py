"""The trip stages as compositions of the generic operators.

Each function takes and returns DataFrames (plus small fitted parameters);
storing and resuming is the job's business (``strata.plans.segment_job``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators import cleaning as C
from strata.operators import features as FE
from strata.operators.clustering import kmeans_assign
from strata.operators.evaluation import (
    attach_labels,
    cluster_profile,
    cluster_sizes,
    inverse_log,
    label_segments,
)
from strata.operators.sampling import sample_n
from strata.operators.scaling import apply_scaler, fit_scaler
from strata.plans import trip_preset as P
from strata.sources.models import ClusterModel, ScalerParams
from strata.sources.store import StageStore
from strata.sources.tables import read_table


def with_duration(raw: DataFrame) -> DataFrame:
    """Raw trips with ``trip_duration_min`` derived from pickup and drop-off."""
    return C.add_duration(raw, P.PICKUP, P.DROPOFF, P.DURATION)


def passing_rules(raw: DataFrame, variant: str = "script") -> DataFrame:
    """Trips after the column drops, the duration and the seven rules."""
    df = with_duration(C.drop_columns(raw, P.RAW_DROP))
    return C.filter_valid(df, P.RULES, keep_unknown=(variant == "script"))


def deduplicated(raw: DataFrame, variant: str = "script", store: StageStore | None = None) -> DataFrame:
    """Trips after the rules and the dedupe (lowest trip_id kept), before caps.

    With a ``store`` the keys that repeat are written there first, so that the other trips need not move.
    """
    passing, repeated = passing_rules(raw, variant), None
    if store is not None:
        store.write("repeated_keys", C.repeated_keys(passing, P.DEDUPE_KEY))
        repeated = read_table(raw.sparkSession, store.path("repeated_keys"))
    return C.dedupe(passing, P.DEDUPE_KEY, order_by=P.ID, repeated=repeated).select(*P.CLEANED_COLUMNS)


@dataclass
class Watch:
    """Counts of the cleaning reports, taken while the cleaned table is written.

    The caps and the null drop move no rows between tasks, so each row counts
    once even when a task runs again.
    """

    before_caps: Observation = field(default_factory=Observation)
    after_caps: Observation = field(default_factory=Observation)


@dataclass
class Cleaned:
    """The cleaned trips with the intermediate frames the cleaning reports read."""

    cleaned: DataFrame
    deduped: DataFrame
    capped: DataFrame
    caps: dict


def clean_trips(raw: DataFrame, variant: str = "script", store: StageStore | None = None,
                watch: Watch | None = None) -> Cleaned:
    """Stage 2: rules, dedupe, caps at the 99.5th percentile and (script variant) the null drop.

    ``variant='script'``: a NULL rule value breaks no rule and rows with any
    NULL are dropped at the end. ``variant='inline'``: a NULL or NaN rule
    value removes the row at once and other NULLs stay.

    Fitting and applying the caps reads the deduplicated trips several times;
    with a ``store`` they are written there first. A ``watch`` needs that store
    and receives its counts from the first action on ``cleaned``.
    """
    if variant not in ("script", "inline"):
        raise ValueError(f"unknown cleaning variant {variant!r}")
    deduped = deduplicated(raw, variant, store)
    if watch is not None and store is None:
        raise ValueError("counts can only be taken over stored deduplicated trips")
    if store is not None:
        store.write("deduped", deduped)
        deduped = read_table(raw.sparkSession, store.path("deduped"))
    return finish_cleaning(deduped, variant, watch)


def finish_cleaning(deduped: DataFrame, variant: str, watch: Watch | None = None) -> Cleaned:
    """What follows the dedupe: caps and (script variant) the null drop."""
    caps = C.fit_caps(deduped, P.CAPPED, P.CAP_Q)
    capped = C.apply_caps(deduped, caps)
    counted = capped
    if watch is not None:
        counted = C.apply_caps(deduped.observe(watch.before_caps, C.row_count(), *C.cap_counts(caps)), caps).observe(
            watch.after_caps, C.row_count(), *C.nonzero_counts(P.NONZERO), *C.null_counts(capped))
    cleaned = C.drop_incomplete(counted) if variant == "script" else counted
    return Cleaned(cleaned=cleaned, deduped=deduped, capped=capped, caps=caps)


def engineered_all(cleaned: DataFrame) -> DataFrame:
    """All fifteen engineered features of each cleaned trip."""
    df = C.drop_columns(cleaned, P.FEATURE_DROP)
    df = FE.log_transform(df, P.LOG_COLS)
    df = FE.positive_flags(df, P.POSITIVE_FLAGS)
    df = FE.equality_flags(df, P.EQUALITY_FLAGS)
    df = FE.time_parts(df, P.PICKUP)
    df = FE.time_flags(df, P.PEAK_MORNING, P.PEAK_EVENING)
    return FE.select_features(df, P.ALL_FEATURES, id_col=P.ID)


def engineer_features(cleaned: DataFrame) -> DataFrame:
    """Stage 3: the seven clustering features in their fixed order after trip_id."""
    return FE.select_features(engineered_all(cleaned), P.FEATURES, id_col=P.ID)


def modelling_sample(features: DataFrame, n: int = P.SAMPLE_N, seed: int = P.SEED) -> DataFrame:
    """The seeded sample of min(n, rows) feature rows, without its rank column."""
    return sample_n(features, n, P.ID, seed).drop("sample_rank")


def fit_trip_scaler(sample: DataFrame) -> ScalerParams:
    """Standard scaling of the log features, min-max of the hour, flags unchanged."""
    return fit_scaler(sample, P.STANDARD, P.MINMAX, P.PASSTHROUGH, order=P.FEATURES)


def scale(sample: DataFrame, params: ScalerParams) -> DataFrame:
    """Apply fitted scaler parameters, keeping trip_id first."""
    return apply_scaler(sample, params, keep=[P.ID])


def label_rows(scaled: DataFrame, model: ClusterModel) -> DataFrame:
    """(trip_id, cluster) for every scaled row, nearest stored centre."""
    return kmeans_assign(scaled, model, keep=[P.ID], with_distance=False)


def back_transformed(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows joined to their labels, logs turned back into original units."""
    joined = attach_labels(features, labels.select(P.ID, "cluster"), P.ID)
    return inverse_log(joined, P.BACK_TRANSFORM)


def evaluate(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Stage 6: per cluster its size, share, means, medians and segment label."""
    rows = back_transformed(features, labels)
    profile = cluster_profile(rows, P.PROFILE_COLS)
    named = label_segments(profile, P.SEGMENT_RULES, P.DEFAULT_SEGMENT)
    sizes = cluster_sizes(labels)
    prof_cols = [c for c in profile.columns if c != "cluster"]
    out = (profile.join(sizes.select("cluster", "trips", "share_pct"), "cluster")
           .join(named, "cluster"))
    return out.select("cluster", "trips", "share_pct", *prof_cols, "segment_label").orderBy("cluster")


SEGMENT_COLUMNS = [
    "cluster", "segment_label", "trips", "share_pct", "trip_miles_mean", "base_passenger_fare_mean",
    "trip_duration_min_mean", "is_airport_trip_mean", "is_congestion_zone_mean", "has_tip_mean",
    "hour_of_day_mean",
]


def segment_table(evaluated: DataFrame) -> DataFrame:
    """The job's answer: one row per cluster with label, size, share and the seven means."""
    return evaluated.select(*SEGMENT_COLUMNS)


def label_all(features: DataFrame, params: ScalerParams, model: ClusterModel, segments: DataFrame,
              carry: Sequence[str] = ()) -> DataFrame:
    """Scale every cleaned trip with the stored scaler and give it the nearest stored centre and its label.

    ``segments`` has one row per cluster (k rows), so joining it is a
    broadcast of k rows. Columns in ``carry`` pass through unscaled.
    """
    scaled = apply_scaler(features, params, keep=[P.ID, *carry])
    labels = kmeans_assign(scaled, model, keep=[P.ID, *carry], with_distance=False)
    names = segments.select(F.col("cluster").cast("int").alias("cluster"), "segment_label")
    return labels.join(F.broadcast(names), "cluster", "left").select(P.ID, "cluster", "segment_label", *carry)
