"""K-Means, silhouette, PCA and sampling against brute-force NumPy versions on built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions import md5_order_key
from strata.operators import clustering as K
from strata.operators.sampling import sample_n


def blobs(spark, n=300, seed=2, parts=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[-1.5, -1.0, 0.5], [0.0, 0.5, -0.5], [1.5, 1.5, 1.0]])
    pick = rng.integers(0, 3, n)
    x = centres[pick] + rng.normal(0, 0.4, (n, 3))
    rows = [(int(i), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, f0 double, f1 double, f2 double").repartition(parts), x


COLS = ["f0", "f1", "f2"]


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_small_example(spark):
    df = spark.createDataFrame([(i, float(v), c) for i, (v, c) in enumerate(
        [(0, 0), (1, 0), (2, 0), (6, 1), (7, 1), (10, 1)])], "id bigint, x double, c int")
    n, k, s = K.silhouette(df, ["x"], "c", "id")
    assert (n, k) == (6, 2) and s == pytest.approx(0.694570, abs=1e-6)


def test_silhouette_matches_brute_force_with_singleton(spark):
    df, x = blobs(spark, 120)
    lab = (x[:, 0] > 0).astype(int) + (x[:, 1] > 1).astype(int)
    lab[5] = 3
    labelled = spark.createDataFrame([(i, *map(float, x[i]), int(lab[i])) for i in range(len(x))],
                                     "id bigint, f0 double, f1 double, f2 double, c int")
    want = brute_silhouette(x, lab)
    _, _, one_block = K.silhouette_multi(labelled, COLS, ["c"], "id")["c"]
    _, _, many_blocks = K.silhouette_multi(labelled, COLS, ["c"], "id", block_rows=13)["c"]
    assert one_block == pytest.approx(want, abs=1e-9) and many_blocks == pytest.approx(want, abs=1e-9)


def test_silhouette_counts_repeated_rows(spark):
    _, x = blobs(spark, 60)
    pick = [*range(60), 3, 3, 17]
    rows = [(i, *map(float, x[i]), int(x[i, 0] > 0)) for i in pick]
    df = spark.createDataFrame(rows, "id bigint, f0 double, f1 double, f2 double, c int")
    n, k, found = K.silhouette_multi(df, COLS, ["c"], "id", block_rows=20)["c"]
    want = brute_silhouette(x[pick], (x[pick, 0] > 0).astype(int))
    assert (n, k) == (63, 2) and found == pytest.approx(want, abs=1e-6)


def test_silhouette_needs_two_to_n_minus_one_clusters(spark):
    df = spark.createDataFrame([(1, 1.0, 0), (2, 2.0, 0)], "id bigint, x double, c int")
    assert K.silhouette(df, ["x"], "c", "id")[2] is None


def test_kmeans_fit_invariants(spark):
    df, x = blobs(spark)
    model = K.kmeans_fit(df, COLS, "id", k=7, n_init=4, seed=42)
    assigned = K.kmeans_assign(df, model, keep=["id"]).orderBy("id").collect()
    lab = np.array([r.cluster for r in assigned])
    assert set(lab) == set(range(7))
    for c in range(7):
        assert np.allclose(model.centers[c], x[lab == c].mean(0), atol=1e-9)
    d2 = ((x[:, None, :] - model.centers[None]) ** 2).sum(2)
    assert (lab == d2.argmin(1)).all()
    assert model.inertia == pytest.approx(d2.min(1).sum(), rel=1e-9)


def test_same_seed_same_labels_on_any_layout(spark):
    df, _ = blobs(spark)
    a = K.kmeans_fit(df, COLS, "id", k=3, n_init=3, seed=42)
    b = K.kmeans_fit(df.repartition(1), COLS, "id", k=3, n_init=3, seed=42)
    assert np.allclose(a.centers, b.centers, atol=1e-9)


def test_inertia_falls_with_k(spark):
    df, _ = blobs(spark)
    cands = K.kmeans_candidates(df, COLS, "id", {k: 5 for k in range(2, 6)}, seed=42)
    best = K.best_per_k(cands)
    values = [best[k].inertia for k in range(2, 6)]
    assert all(b <= a * 1.02 for a, b in zip(values, values[1:]))


def plus_plus_inertia(x, k, rng):
    """Inertia of one plain k-means++ run."""
    c = x[[rng.integers(len(x))]]
    while len(c) < k:
        d2 = ((x[:, None] - c[None]) ** 2).sum(2).min(1)
        c = np.vstack([c, x[rng.choice(len(x), p=d2 / d2.sum())]])
    c, _ = lloyd_fixed(x, c, 60, 12)
    return ((x[:, None] - c[None]) ** 2).sum(2).min(1).sum()


def test_inertia_is_near_the_best_of_many_runs(spark):
    df, x = blobs(spark)
    best = K.best_per_k(K.kmeans_candidates(df, COLS, "id", {k: 20 for k in range(2, 11)}, seed=42))
    rng = np.random.default_rng(1)
    for k in range(2, 11):
        assert best[k].inertia <= 1.02 * min(plus_plus_inertia(x, k, rng) for _ in range(20))


def test_refinement_that_does_not_settle_fails(spark):
    df, _ = blobs(spark)
    with pytest.raises(RuntimeError, match="still change cluster"):
        K.kmeans_candidates(df, COLS, "id", {7: 1}, seed=42, max_iter=1, refine=[7], settle_iter=1)


def lloyd_fixed(x, start, steps, decimals):
    c = start.copy()
    for _ in range(steps):
        d2 = ((x[:, None, :] - c[None]) ** 2).sum(2)
        lab = d2.argmin(1)
        sizes = np.bincount(lab, minlength=len(c))
        for i in range(len(c)):
            if sizes[i]:
                c[i] = np.round(x[lab == i].mean(0), decimals)
    return c, sizes


def test_fixed_start_matches_numpy(spark):
    df, x = blobs(spark, 200)
    order = md5_order_key(42, "id")
    centres, sizes = K.kmeans_fixed_start(df, COLS, order, k=4, steps=6, decimals=9, id_col="id")
    keys = df.select("id", order.alias("o")).collect()
    ranked = [r.id for r in sorted(keys, key=lambda r: (r.o, r.id))]
    start, seen = [], set()
    for i in ranked:
        v = tuple(x[i])
        if v not in seen:
            seen.add(v)
            start.append(x[i])
        if len(start) == 4:
            break
    want, want_sizes = lloyd_fixed(x, np.array(start), 6, 9)
    assert np.allclose(centres, want, atol=1e-9) and list(sizes) == list(want_sizes)


def test_assignment_ties_go_to_lower_cluster(spark):
    model = K.ClusterModel(centers=np.array([[1.0], [-1.0]]), features=["x"])
    df = spark.createDataFrame([(1, 0.0)], "id bigint, x double")
    assert K.kmeans_assign(df, model, keep=["id"]).first().cluster == 0


def test_pca_matches_numpy(spark):
    df, x = blobs(spark)
    means, pc, ratios = K.pca_fit(df, COLS, 2)
    ev, vec = np.linalg.eigh(np.cov(x.T))
    order = ev.argsort()[::-1]
    assert ratios == pytest.approx(list(ev[order][:2] / ev.sum()), abs=1e-9)
    for j in range(2):
        v = vec[:, order[j]]
        v = v if v[np.abs(v).argmax()] > 0 else -v
        assert np.allclose(pc[:, j], v, atol=1e-8)
    scores = K.pca_project(df, COLS, means, pc, keep=["id"]).agg(F.avg("pc1"), F.avg("pc2")).first()
    assert abs(scores[0]) < 1e-9 and abs(scores[1]) < 1e-9


def test_sample_is_layout_free_and_nested(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "trip_id")
    a = [r.trip_id for r in sample_n(df.repartition(7), 300, "trip_id").orderBy("sample_rank").collect()]
    b = [r.trip_id for r in sample_n(df.repartition(2), 300, "trip_id").orderBy("sample_rank").collect()]
    small = [r.trip_id for r in sample_n(df, 120, "trip_id").orderBy("sample_rank").collect()]
    keys = sorted(df.select("trip_id", md5_order_key(42, "trip_id").alias("k")).collect(), key=lambda r: (r.k, r.trip_id))
    assert a == b == [r.trip_id for r in keys[:300]]
    assert small == a[:120]
    assert sample_n(df, 10_000, "trip_id").count() == 5000


def test_equally_near_centres_share_no_row(spark):
    # Rows in the middle between centres, and two equal centres: the lower cluster takes them.
    x = np.array([[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [1.0, 3.0]])
    centers = np.array([[[0.0, 0.0], [2.0, 0.0], [2.0, 0.0]], [[2.0, 0.0], [0.0, 0.0], [1.0, 3.0]]])
    counts, errors, sums = K._cluster_totals(x, K._dists_by_cluster(x, centers))
    assert counts.T.tolist() == [[3, 1, 0], [2, 1, 1]]
    assert errors.T.tolist() == [[11.0, 0.0, 0.0], [1.0, 0.0, 0.0]]
    assert sums[:, 0].tolist() == [[2.0, 3.0], [2.0, 0.0], [0.0, 0.0]]


def test_distances_of_two_blocks_serve_both(spark):
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(7, 3)), rng.normal(size=(5, 3))
    of_a, of_b = K._distance_sums(a, b, np.ones((7, 1)), np.eye(5))
    want = np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))
    assert np.allclose(of_a, want) and np.allclose(of_b[:, 0], want.sum(0))


def test_rows_are_packed_once_for_all_passes(spark):
    df, x = blobs(spark)
    data = K._prepare(df, COLS, "id")
    assert data.columns == ["ids", "x"]
    found = np.concatenate([np.frombuffer(r.x).reshape(-1, 3)[np.argsort(np.frombuffer(r.ids, np.int64))] for r in data.collect()])
    assert np.array_equal(found, x)
    data.unpersist()
