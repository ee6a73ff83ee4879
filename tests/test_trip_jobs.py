"""Laws of the trip jobs that have no SQL statement, on the small tables."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators import clustering as K
from strata.operators.sampling import sample_n
from strata.plans import trip_jobs as J
from strata.plans import trip_preset as P
from strata.plans import trips as T
from tests.conftest import data_root


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.001")


def pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_approximate_overview_is_close(spark, d):
    exact = {r.column_name: r.distinct_values for r in J.column_overview(spark, d).collect()}
    approx = {r.column_name: r.distinct_estimate for r in J.approx_column_overview(spark, d).collect()}
    for c, n in exact.items():
        if n <= 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.1 * n, c


def test_approximate_quantiles_are_values_of_near_rank(spark, d):
    prof = J._profiled(spark, d).toPandas()
    for r in J.approx_numeric_summary(spark, d).collect():
        v = np.sort(prof[r.column_name].dropna().to_numpy())
        n = len(v)
        for q, got in ((0.5, r.median), (0.99, r.p99)):
            ranks = np.nonzero(v == got)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= max(1, 0.001 * n) + 1


def test_approximate_caps(spark, d):
    exact = {r.column_name: r for r in J.cap_report(spark, d).collect()}
    deduped = T.deduplicated(J._raw(spark, d)).select(*P.CAPPED).toPandas()
    for r in J.approx_cap_percentile(spark, d).collect():
        assert r.above <= 0.006 * (exact[r.column_name].above / (exact[r.column_name].pct_above / 100.0)) + 1
        values = np.sort(deduped[r.column_name].dropna().to_numpy())
        ranks = np.nonzero(values == r.cap)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - P.CAP_Q * len(values))) <= 0.001 * len(values) + 1


def test_model_laws(spark, d):
    centres = pdf(J.kmeans_centers(spark, d)).sort_values("cluster")
    assigned = pdf(J.kmeans_assign(spark, d))
    scaled = pdf(J.scale_features(spark, d)).set_index("trip_id").loc[assigned.trip_id]
    x = scaled[P.FEATURES].to_numpy()
    c = centres[[f"c{i}" for i in range(7)]].to_numpy()
    d2 = ((x[:, None, :] - c[None]) ** 2).sum(2)
    assert (assigned.cluster.to_numpy() == d2.argmin(1)).all()
    assert np.allclose(assigned.distance.to_numpy(), np.sqrt(d2.min(1)), atol=1e-9)
    for k in range(7):
        assert np.allclose(c[k], x[assigned.cluster.to_numpy() == k].mean(0), atol=1e-4)
    assert list(centres["size"]) == [int((assigned.cluster == k).sum()) for k in range(7)]
    inertia = J.inertia(spark, d).first()
    assert inertia.k == 7 and inertia.inertia == pytest.approx(d2.min(1).sum(), rel=1e-9)
    rt = J.model_roundtrip(spark, d)
    assert rt.filter("cluster_before <> cluster_after").count() == 0


def test_sweep_laws(spark, d):
    sweep = pdf(J.k_sweep(spark, d)).sort_values("k")
    assert list(sweep.k) == list(range(2, 11))
    assert all(b <= a * 1.02 for a, b in zip(sweep.inertia, sweep.inertia[1:]))
    assert sweep.silhouette.between(-1, 1).all()
    best = J.best_k(spark, d).first()
    top = sweep.sort_values(["silhouette", "k"], ascending=[False, True]).iloc[0]
    assert (best.best_k, best.chosen_k) == (int(top.k), 7)
    delta = pdf(J.inertia_delta(spark, d)).sort_values("k")
    assert pd.isna(delta.delta.iloc[0])
    assert np.allclose(delta.delta.iloc[1:].to_numpy(), -np.diff(sweep.inertia.to_numpy()))


def test_silhouette_score_range(spark, d):
    r = J.silhouette_score(spark, d).first()
    assert r.clusters == 7 and -1 <= r.silhouette <= 1
    assert r.sample_rows == min(20000, J.scale_features(spark, d).count())


def test_stored_silhouette_equals_a_fresh_one(spark, d):
    job = J.ensure_sweep(J.trip_job(spark, d))
    assert job.store.has("reports/final_silhouette")
    stored = J.silhouette_score(spark, d).first()
    rows = job.read("scaled").join(job.read("labels"), P.ID)
    n, k, s = K.silhouette(sample_n(rows, P.SILHOUETTE_N, P.ID, P.SEED), P.FEATURES, "cluster", P.ID)
    assert (stored.sample_rows, stored.clusters) == (n, k) and stored.silhouette == pytest.approx(s, abs=1e-12)


def test_pca_laws(spark, d):
    var = pdf(J.pca_variance(spark, d)).sort_values("component")
    assert var.variance_ratio.is_monotonic_decreasing and var.variance_ratio.between(0, 1).all()
    proj = pdf(J.pca_project(spark, d))
    assert abs(proj.pc1.mean()) < 1e-9 and abs(proj.pc2.mean()) < 1e-9
    assert abs(np.corrcoef(proj.pc1, proj.pc2)[0, 1]) < 1e-6


def test_segment_tables_agree(spark, d):
    sizes = pdf(J.cluster_sizes(spark, d))
    assert sizes.share_pct.sum() == pytest.approx(100.0) and (sizes.clusters == 7).all()
    bal = J.size_balance(spark, d).first()
    assert bal.balance == pytest.approx(sizes.trips.min() / sizes.trips.max())
    assert bal.balanced == (bal.balance > 0.3)
    summary = pdf(J.segment_summary(spark, d)).set_index("cluster")
    labels = pdf(J.label_segments(spark, d)).set_index("cluster")
    assert (summary.segment_label == labels.segment_label).all()
    norm = pdf(J.normalize_profile(spark, d))
    for c in P.NORMALIZED_COLS:
        assert norm[c].min() >= -1e-12 and norm[c].max() <= 1 + 1e-12


def test_all_trips_labels_and_mixes(spark, d):
    labelled = pdf(J.label_all_trips(spark, d)).set_index("trip_id")
    sample = pdf(J.fit_segments(spark, d)).set_index("trip_id")
    assert (labelled.loc[sample.index, "cluster"] == sample.cluster).all()
    cleaned = J.clean_trips(spark, d).count()
    full = pdf(J.full_segment_sizes(spark, d))
    assert full.trips.sum() == cleaned and full.share_pct.sum() == pytest.approx(100.0)
    hourly = pdf(J.segment_hourly_mix(spark, d))
    assert np.allclose(hourly.groupby("hour_of_day").hour_share_pct.sum(), 100.0)
    hours = pdf(J.engineered_features_all(spark, d)).set_index("trip_id").hour_of_day
    want = labelled.join(hours).groupby(["hour_of_day", "cluster"]).size()
    assert hourly.set_index(["hour_of_day", "cluster"]).trips.sort_index().to_dict() == want.to_dict()
    borough = pdf(J.segment_borough_mix(spark, d))
    assert borough.trips.sum() == cleaned
    assert np.allclose(borough.groupby(borough.borough.fillna("<none>")).borough_share_pct.sum(), 100.0)


def test_stream_jobs_agree_with_batch(spark, d):
    audit = {r.rule_no: r.removed for r in J.stream_rule_audit(spark, d).collect()}
    assert audit == {r.rule_no: r.removed for r in J.rule_audit(spark, d).collect()}
    hourly = pdf(J.stream_hourly_volume(spark, d))
    assert hourly.trips.sum() == J.table_shape(spark, d).first().rows
    labels = pdf(J.stream_label_trips(spark, d)).set_index("trip_id")
    batch = pdf(J.label_all_trips(spark, d)).set_index("trip_id")
    common = labels.index.intersection(batch.index)
    assert len(common) > 0 and (labels.loc[common, "cluster"] == batch.loc[common, "cluster"]).all()


def test_read_trips_checks_schema(spark, d, tmp_path):
    assert J.read_trips_job(spark, d).count() == J.table_shape(spark, d).first().rows
    bad = tmp_path / "bad"
    bad.mkdir()
    spark.read.parquet(os.path.join(d, "trips.parquet")).drop("tips").write.parquet(str(bad / "trips.parquet"))
    with pytest.raises(ValueError, match="tips"):
        J.read_trips_job(spark, str(bad))
    with pytest.raises(FileNotFoundError):
        J.read_trips_job(spark, str(tmp_path / "absent"))
    wrong = tmp_path / "wrong"
    wrong.mkdir()
    spark.read.parquet(os.path.join(d, "trips.parquet")).withColumn("tips", F.col("tips").cast("string")).write.parquet(
        str(wrong / "trips.parquet"))
    with pytest.raises(TypeError):
        J.read_trips_job(spark, str(wrong))


def test_embedding_jobs(spark, d):
    s = J.embedding_silhouette(spark, d).first()
    assert s.clusters >= 2 and -1 <= s.silhouette <= 1
    km = pdf(J.embedding_kmeans(spark, d))
    assert set(km.cluster) == set(range(10))
    var = pdf(J.embedding_pca_variance(spark, d))
    assert len(var) == 2 and var.cumulative.iloc[-1] <= 1 + 1e-12


def test_drift_by_day_covers_every_labelled_trip(spark, d):
    drift = pdf(J.drift_by_day(spark, d))
    labelled = J.label_all_trips(spark, d)
    assert drift.trips.sum() == labelled.count()
    per_day = drift.groupby("pickup_date").day_share_pct.sum()
    assert np.allclose(per_day.to_numpy(), 100.0)
    cleaned_days = {r[0] for r in J._cleaned(spark, d).select(F.to_date(P.PICKUP)).distinct().collect()}
    assert set(drift.pickup_date) == cleaned_days
    sizes = pdf(J.full_segment_sizes(spark, d)).set_index("cluster").trips
    assert (drift.groupby("cluster").trips.sum() == sizes.reindex(drift.groupby("cluster").trips.sum().index)).all()


def test_centres_in_original_units(spark, d):
    got = pdf(J.segment_centres_original_units(spark, d))
    assert len(got) == 7 * len(P.PROFILE_COLS)
    linear = got[~got.measure.isin(P.LOG_COLS)]
    # refined centres are the means of their rows, and unscaling is linear outside the log features
    assert np.allclose(linear.centre, linear.row_mean, rtol=1e-9, atol=1e-9)
    logged = got[got.measure.isin(P.LOG_COLS)]
    assert (logged.centre <= logged.row_mean * (1 + 1e-9) + 1e-9).all() and (logged.centre > 0).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overview_counts_match_duckdb(spark, folder):
    import duckdb

    path = os.path.join(data_root(), folder, "trips.parquet")
    got = {r.column_name: (r.nulls, r.distinct_values) for r in J.column_overview(spark, os.path.dirname(path)).collect()}
    con = duckdb.connect()
    for c, counts in got.items():
        want = con.execute(f"SELECT count(*) - count(\"{c}\"), count(DISTINCT \"{c}\") FROM read_parquet('{path}')").fetchone()
        assert counts == tuple(want), c
