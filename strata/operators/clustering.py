"""Euclidean K-Means, silhouette and PCA on Spark.

K-Means is fitted for many candidates at once. A candidate is one (k,
restart) pair; every pass over the cached rows advances all candidates
together:

* seeding (k-means++) draws each next centre with probability proportional
  to the squared distance to the nearest centre already chosen. The draw is
  an exponential race keyed by a hash of (seed, candidate, step, row id):
  each partition reports its smallest key per candidate and ``groupBy``
  keeps the global smallest, so the choice is exact and independent of how
  rows are partitioned;
* each Lloyd step has every partition emit, per candidate and cluster, the
  row count, the coordinate sums and the squared error (``mapInArrow``),
  and a ``groupBy`` adds them up. Only centres, at most sum(k) x d numbers,
  ever reach the driver.

Assignment of rows to a fitted model is pure Spark SQL: the distance to
each centre is plain arithmetic and ``array_min`` over (distance, cluster)
structs picks the nearest centre, ties to the lower cluster.

The silhouette pairs blocks of rows: each two blocks meet in one task that
adds up distances from every row to each cluster of the other block, and the
sums of a row are added over all blocks. No task ever holds more than two
blocks, and no pair of rows is emitted as a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.shipping import ship_with_tasks
from strata.sources.models import ClusterModel

ship_with_tasks(__name__)

_U64 = np.uint64
_MASK53 = float(1 << 53)
_PART = 512
#: Distances held at a time by the silhouette.
_DISTANCES = 1 << 20
#: The silhouette of few rows is still shared out among tasks.
_LEAST_BLOCKS = 6


def _splitmix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        z = x + _U64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> _U64(27))) * _U64(0x94D049BB133111EB)
        return z ^ (z >> _U64(31))


def uniform_draw(ids: np.ndarray, stream: int) -> np.ndarray:
    """A uniform (0, 1) number per row id, fixed by ``stream``; the same on any layout."""
    s = _splitmix(np.array([stream & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64))[0]
    h = _splitmix(ids.astype(np.int64).view(np.uint64) ^ s)
    return ((h >> _U64(11)).astype(np.float64) + 0.5) / _MASK53


def _stream_id(seed: int, k: int, restart: int, step: int) -> int:
    """Random stream of one seeding step: fixed by (seed, k, restart, step) alone, so a
    restart draws the same centres whichever other candidates share the pass."""
    return (seed * 1_000_003 + k * 7_919 + restart * 104_729 + step * 15_485_863) & 0x7FFFFFFFFFFFFFFF


@dataclass
class Candidate:
    """One K-Means run: ``k`` clusters started from restart number ``restart``."""

    cid: int
    k: int
    restart: int
    centers: np.ndarray | None = None
    inertia: float | None = None
    iterations: int = 0
    converged: bool = False
    refined: bool = False


def _matrix(batch: pa.RecordBatch, cols: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in cols]
    ) if cols else np.zeros((batch.num_rows, 0))


def nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (ties to the lower index) and the squared distance."""
    d2 = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    lab = np.argmin(d2, axis=1)
    return lab, d2[np.arange(x.shape[0]), lab]


def _prepare(df: DataFrame, cols: Sequence[str], id_col: str, rows_per_task: int = 32_768) -> DataFrame:
    """Complete rows only, cached for the passes, in about ``rows_per_task`` rows per partition.

    The number of partitions follows the row count alone, so tasks keep their
    size on any table and any cluster. A hash repartition on the id gives every pass the
    same row placement, so the partial sums are added in a repeatable way. Rows are
    cached as packed matrices, so that a pass hands them to Python without touching each value.
    """
    clean = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    parts = max(1, math.ceil(clean.count() / rows_per_task))

    def pack(batches):
        for b in batches:
            if b.num_rows:
                ids = b.column(id_col).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "x": [_matrix(b, cols).tobytes()]})

    out = clean.repartition(parts, id_col).mapInArrow(pack, "ids binary, x binary").persist()
    out.count()
    return out


def _unpack(batches, d: int):
    """The ids and the matrix of ``d`` columns of each packed row."""
    for b in batches:
        for ids, x in zip(b.column("ids"), b.column("x"), strict=True):
            yield np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(x.as_buffer()).reshape(-1, d)


def _sq_dists(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances (m, n, k) from rows x (m, d) to n stacked centre sets (n, k, d)."""
    n, k, d = centers.shape
    flat = centers.reshape(n * k, d)
    d2 = (x * x).sum(1)[:, None] - 2.0 * x @ flat.T + (flat * flat).sum(1)[None, :]
    np.maximum(d2, 0.0, out=d2)
    return d2.reshape(x.shape[0], n, k)


def _dists_by_cluster(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The distances of ``_sq_dists`` as (k, n, m), so that clusters are compared over whole runs of memory."""
    n, k, d = centers.shape
    flat = centers.transpose(1, 0, 2).reshape(k * n, d)
    d2 = flat @ (-2.0 * x).T
    d2 += (x * x).sum(1)
    d2 += (flat * flat).sum(1)[:, None]
    np.maximum(d2, 0.0, out=d2)
    return d2.reshape(k, n, len(x))


def _cluster_totals(x: np.ndarray, d2: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row counts, squared errors and coordinate sums by cluster and centre set; ties go to the lower cluster."""
    best = d2.min(axis=0)
    own = d2 == best
    counts = np.count_nonzero(own, axis=2)
    if counts.sum() > best.size:
        taken = own[0].copy()
        for nearest_too in own[1:]:
            nearest_too &= ~taken
            taken |= nearest_too
        counts = np.count_nonzero(own, axis=2)
    weights = own.astype(np.float64)
    sums = (weights.reshape(-1, len(x)) @ x).reshape(*counts.shape, x.shape[1])
    return counts, np.einsum("knm,nm->kn", weights, best), sums


def _by_k(cands: Sequence[Candidate]) -> dict[int, list[Candidate]]:
    groups: dict[int, list[Candidate]] = {}
    for c in cands:
        groups.setdefault(c.centers.shape[0] if c.centers is not None else 0, []).append(c)
    return groups


def _seed_pass(data: DataFrame, cols: Sequence[str], cands: list[Candidate], step: int, seed: int) -> dict[int, np.ndarray]:
    """Pick centre number ``step`` for every candidate still needing one, all in one pass."""
    todo = [c for c in cands if c.k > step]
    cids = np.array([c.cid for c in todo])
    streams = [_stream_id(seed, c.k, c.restart, step) for c in todo]
    stacked = np.stack([c.centers for c in todo]) if step > 0 else None
    d = len(cols)

    def run(batches):
        best_key = np.full(len(todo), np.inf)
        best_row = np.zeros((len(todo), d))
        for ids, x in _unpack(batches, d):
            e = -np.log(np.column_stack([uniform_draw(ids, st) for st in streams]))
            if stacked is None:
                key = e
            else:
                d2 = _sq_dists(x, stacked).min(axis=2)
                with np.errstate(divide="ignore"):
                    key = np.where(d2 > 0, e / d2, np.inf)
            i = key.argmin(axis=0)
            k = key[i, np.arange(len(todo))]
            better = k < best_key
            best_key[better] = k[better]
            best_row[better] = x[i[better]]
        keep = np.isfinite(best_key)
        yield pa.RecordBatch.from_pydict({
            "cid": pa.array(cids[keep], pa.int32()), "key": pa.array(best_key[keep]),
            "x": pa.array([x.tobytes() for x in best_row[keep]], pa.binary())})

    rows = data.mapInArrow(run, "cid int, key double, x binary").groupBy("cid").agg(F.min_by("x", "key").alias("x")).collect()
    return {r.cid: np.frombuffer(r.x) for r in rows}


def _lloyd_pass(data: DataFrame, cols: Sequence[str], cands: list[Candidate], exact: bool = False):
    """Assign rows to each candidate's centres; return per (cid, cluster) count, sums and error.

    Candidates with the same k are stacked, so one matrix product and one
    argmin serve all of them; ``exact`` computes distances from differences
    instead (exact ties go to the lower cluster).
    """
    d = len(cols)
    groups = [(k, np.array([c.cid for c in g]), np.stack([c.centers for c in g]))
              for k, g in sorted(_by_k(cands).items())]
    schema = "k int, sums binary"

    def run(batches):
        acc = [(np.zeros(len(cid) * k, np.int64), np.zeros(len(cid) * k), np.zeros((len(cid) * k, d)))
               for k, cid, _ in groups]
        for _, rows in _unpack(batches, d):
            # In parts whose distances stay in the processor's cache.
            for x in (rows[at:at + _PART] for at in range(0, len(rows), _PART)):
                for (k, cid, cen), (n, sse, sums) in zip(groups, acc):
                    if exact:
                        d2 = ((cen.transpose(1, 0, 2)[:, :, None, :] - x) ** 2).sum(axis=3)
                    else:
                        d2 = _dists_by_cluster(x, cen)
                    for total, part in zip((n, sse, sums), _cluster_totals(x, d2)):
                        total += part.swapaxes(0, 1).reshape(total.shape)
        yield pa.RecordBatch.from_pydict({
            "k": pa.array([k for k, _, _ in groups], pa.int32()),
            "sums": [np.column_stack(total).tobytes() for total in acc]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for b in batches:
            for sums in b.column("sums"):
                total = total + np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_pydict({"k": b.column("k")[:1], "sums": [total.tobytes()]})

    # Packed, as naming each coordinate to Spark takes longer than a pass.
    totals = {r.k: np.frombuffer(r.sums) for r in data.mapInArrow(run, schema).groupBy("k").applyInArrow(add, schema).collect()}
    result: dict[int, dict[int, tuple[int, float, np.ndarray]]] = {}
    for k, cids, _ in (g for g in groups if g[0] in totals):
        for cid, clusters in zip(cids, totals[k].reshape(len(cids), k, 2 + d)):
            result[int(cid)] = {i: (int(v[0]), float(v[1]), v[2:]) for i, v in enumerate(clusters) if v[0] > 0}
    return result


def _update(c: Candidate, stats: dict[int, tuple[int, float, np.ndarray]], decimals: int | None):
    """New centres as the means of their rows; an empty cluster keeps its centre."""
    new = c.centers.copy()
    for i, (n, _, s) in stats.items():
        if n > 0:
            new[i] = s / n
    if decimals is not None:
        new = np.round(new, decimals)
    shift = float(((new - c.centers) ** 2).sum())
    return new, shift, float(sum(v[1] for v in stats.values()))


def kmeans_candidates(df: DataFrame, cols: Sequence[str], id_col: str, restarts: Mapping[int, int],
                      seed: int = 42, max_iter: int = 300, tol: float = 1e-4,
                      refine: Sequence[int] = (), settle_iter: int = 3000) -> list[Candidate]:
    """Fit ``restarts[k]`` k-means++ restarts for every k, all advanced in shared passes.

    A candidate stops when its total squared centre shift is at most ``tol``
    times the mean feature variance, or after ``max_iter`` steps. For each k
    in ``refine`` a copy of its least-inertia restart keeps stepping until no
    row changes cluster, so its centres are exactly the means of their rows;
    that copy is returned with ``refined=True``. It has ``settle_iter`` steps
    of its own; a copy that still moves after them is an error. Inertia is measured against
    the final centres.
    """
    data = _prepare(df, cols, id_col)
    try:
        cands = [Candidate(cid=i, k=k, restart=r)
                 for i, (k, r) in enumerate((k, r) for k in sorted(restarts) for r in range(restarts[k]))]
        tol_abs = tol * _mean_variance(data, cols)
        for step in range(max(restarts)):
            picked = _seed_pass(data, cols, cands, step, seed)
            for c in cands:
                if c.k > step:
                    if c.cid not in picked:
                        raise ValueError(f"fewer than k = {c.k} distinct rows to start from")
                    p = picked[c.cid][None, :]
                    c.centers = p if c.centers is None else np.vstack([c.centers, p])
        extra = _iterate(data, cols, cands, max_iter, tol_abs, refine, settle_iter)
        _measure(data, cols, cands + extra)
        return cands + extra
    finally:
        data.unpersist()


def _mean_variance(data, cols):
    """Mean variance of the columns: the squared error of all rows as one cluster around their mean."""
    whole, n, error = Candidate(cid=0, k=1, restart=0, centers=np.zeros((1, len(cols)))), 0, 0.0
    for _ in range(2):
        for n, error, sums in _lloyd_pass(data, cols, [whole]).get(0, {}).values():
            whole.centers = sums[None, :] / n
    return error / (n * len(cols)) if n else 0.0


def _measure(data, cols, cands):
    """Inertia of each candidate against its current centres, in one pass."""
    final = _lloyd_pass(data, cols, cands)
    for c in cands:
        c.inertia = float(sum(v[1] for v in final.get(c.cid, {}).values()))


def _iterate(data, cols, cands, max_iter, tol_abs, refine, settle_iter):
    """Lloyd steps for all candidates in shared passes.

    As soon as every restart of a k in ``refine`` has converged, a copy of
    the one with the least error joins the passes with a zero tolerance, so
    the refinement overlaps with candidates that are still converging.
    """
    waiting = {k: [c for c in cands if c.k == k] for k in refine}
    last_sse: dict[int, float] = {}
    extra: list[Candidate] = []
    next_cid = max((c.cid for c in cands), default=-1) + 1
    active = [c for c in cands if not c.converged]
    while active:
        stats = _lloyd_pass(data, cols, active)
        still = []
        for c in active:
            new, shift, sse = _update(c, stats.get(c.cid, {}), None)
            c.centers = new
            c.iterations += 1
            last_sse[c.cid] = sse
            if shift <= (1e-24 if c.refined else tol_abs):
                c.converged = True
            elif c.refined and c.iterations >= settle_iter:
                raise RuntimeError(f"k = {c.k}: rows still change cluster after {settle_iter} refining steps")
            elif c.refined or c.iterations < max_iter:
                still.append(c)
        for k, group in list(waiting.items()):
            if all(c.converged or c.iterations >= max_iter for c in group):
                best = min(group, key=lambda c: (last_sse.get(c.cid, math.inf), c.restart))
                twin = Candidate(cid=next_cid, k=k, restart=best.restart, centers=best.centers.copy(),
                                 refined=True)
                next_cid += 1
                extra.append(twin)
                still.append(twin)
                del waiting[k]
        active = still
    return extra


def best_per_k(cands: Sequence[Candidate]) -> dict[int, Candidate]:
    """Least-inertia restart per k (lower restart on ties)."""
    best: dict[int, Candidate] = {}
    for c in cands:
        score = c.inertia if c.inertia is not None else math.inf
        b = best.get(c.k)
        if b is None or score < (b.inertia if b.inertia is not None else math.inf):
            best[c.k] = c
    return best


def kmeans_fit(df: DataFrame, cols: Sequence[str], id_col: str, k: int = 7, n_init: int = 20,
               seed: int = 42, max_iter: int = 300, tol: float = 1e-4) -> ClusterModel:
    """Euclidean K-Means; the restart with least inertia wins, refined until its labels settle."""
    cands = kmeans_candidates(df, cols, id_col, {k: n_init}, seed, max_iter, tol, refine=[k])
    b = [c for c in cands if c.refined][0]
    return ClusterModel(centers=b.centers, features=list(cols), inertia=b.inertia)


def kmeans_fixed_start(df: DataFrame, cols: Sequence[str], order: Column, k: int = 7, steps: int = 10,
                       decimals: int = 9, id_col: str = "trip_id") -> tuple[np.ndarray, np.ndarray]:
    """Reproducible K-Means: start from the first k distinct rows in ``order``, run ``steps`` steps.

    Each step assigns rows to the nearest centre (exact squared distance,
    ties to the lower cluster) and moves each centre to the mean of its rows
    rounded to ``decimals``; an empty cluster keeps its centre. Returns the
    final centres and the row count per cluster in the last step.
    """
    firsts = (
        df.select(*cols, order.alias("_o")).na.drop()
        .groupBy(*cols).agg(F.min("_o").alias("_o"))
        .orderBy("_o").limit(k).collect()
    )
    if len(firsts) < k:
        raise ValueError(f"fewer than k = {k} distinct feature vectors")
    data = _prepare(df, cols, id_col)
    try:
        cand = Candidate(cid=0, k=k, restart=0,
                         centers=np.array([[r[c] for c in cols] for r in firsts], dtype=np.float64))
        sizes = np.zeros(k, dtype=np.int64)
        for _ in range(steps):
            stats = _lloyd_pass(data, cols, [cand], exact=True).get(0, {})
            sizes = np.array([stats.get(i, (0, 0.0, None))[0] for i in range(k)], dtype=np.int64)
            cand.centers, _, _ = _update(cand, stats, decimals)
        return cand.centers, sizes
    finally:
        data.unpersist()


def assign_many(df: DataFrame, cols: Sequence[str], models: Mapping[str, np.ndarray],
                keep: Sequence[str]) -> DataFrame:
    """One label column per named set of centres, computed for all of them in one Arrow pass."""
    names = list(models)
    schema = ", ".join([*[f"`{c}` {t}" for c, t in df.select(*keep).dtypes], *[f"`{n}` int" for n in names]])

    def run(batches):
        for b in batches:
            x = _matrix(b, cols)
            out = {c: b.column(c) for c in keep}
            for n in names:
                lab, _ = nearest(x, models[n]) if len(x) else (np.zeros(0, np.int64), None)
                out[n] = pa.array(lab.astype(np.int32), pa.int32())
            yield pa.RecordBatch.from_pydict(out)

    return df.select(*keep, *[c for c in cols if c not in keep]).mapInArrow(run, schema)


def _sq_dist_exprs(cols: Sequence[str], centers: np.ndarray) -> list[Column]:
    out = []
    for i in range(centers.shape[0]):
        terms = [(F.col(c) - F.lit(float(centers[i, j]))) ** 2 for j, c in enumerate(cols)]
        expr = terms[0]
        for t in terms[1:]:
            expr = expr + t
        out.append(expr)
    return out


def nearest_center(cols: Sequence[str], centers: np.ndarray) -> Column:
    """struct(d2, cluster) of the nearest centre, ties to the lower cluster, as a Spark expression."""
    pairs = [F.struct(d.alias("d2"), F.lit(i).alias("cluster"))
             for i, d in enumerate(_sq_dist_exprs(cols, centers))]
    return F.array_min(F.array(*pairs))


def kmeans_assign(df: DataFrame, model: ClusterModel, keep: Sequence[str] = ("trip_id",),
                  with_distance: bool = True) -> DataFrame:
    """Nearest centre per row (0 to k-1) and its Euclidean distance; JVM-side, no Python."""
    n = nearest_center(model.features, model.centers)
    out = df.select(*keep, n.alias("_n"))
    cols = [*keep, F.col("_n.cluster").cast("int").alias("cluster")]
    if with_distance:
        cols.append(F.sqrt(F.col("_n.d2")).alias("distance"))
    return out.select(*cols)


def inertia(assigned: DataFrame, k: int) -> DataFrame:
    """k, rows and the sum of squared distances of an assignment."""
    return assigned.agg(
        F.lit(k).cast("int").alias("k"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("inertia"),
    )


def cluster_centers(model: ClusterModel, spark: SparkSession, sizes: Sequence[int] | None = None) -> DataFrame:
    """One row per cluster with its size and coordinates c0..c{d-1}."""
    d = model.centers.shape[1]
    rows = [
        (i, int(sizes[i]) if sizes is not None else None, *[float(v) for v in model.centers[i]])
        for i in range(model.k)
    ]
    schema = "cluster int, size bigint, " + ", ".join(f"c{j} double" for j in range(d))
    return spark.createDataFrame(rows, schema)


# Silhouette -------------------------------------------------------------------------


def _distance_sums(a: np.ndarray, b: np.ndarray, clusters_a: np.ndarray, clusters_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed Euclidean distances of each row of ``a`` to the clusters of ``b``, and of each row of ``b`` to those of ``a``.

    ``clusters_a`` and ``clusters_b`` hold how often each row counts in each cluster.
    """
    of_a, of_b = np.zeros((len(a), clusters_b.shape[1])), np.zeros((len(b), clusters_a.shape[1]))
    squares, step = (b * b).sum(1), max(1, _DISTANCES // len(b))
    for at in range(0, len(a), step):
        part = a[at:at + step]
        dist = (-2.0 * part) @ b.T
        dist += (part * part).sum(1)[:, None]
        dist += squares
        np.sqrt(np.maximum(dist, 0.0, out=dist), out=dist)
        of_a[at:at + step] = dist @ clusters_b
        of_b += dist.T @ clusters_a[at:at + step]
    return of_a, of_b


def _scores(sums: np.ndarray, own: dict[str, np.ndarray], sizes: dict[str, np.ndarray],
            offsets: dict[str, int], kmax: dict[str, int]) -> dict[str, np.ndarray]:
    """Silhouette of each row from its per-cluster distance sums; 0 for a row alone in its cluster."""
    out = {}
    rows = np.arange(sums.shape[0])
    for lc, lab in own.items():
        sz = sizes[lc]
        s = sums[:, offsets[lc]:offsets[lc] + kmax[lc]]
        own_n = sz[lab]
        a = np.where(own_n > 1, s[rows, lab] / np.maximum(own_n - 1, 1), 0.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_other = np.where(sz[None, :] > 0, s / sz[None, :], np.inf)
        mean_other[rows, lab] = np.inf
        b = mean_other.min(axis=1)
        m = np.maximum(a, b)
        with np.errstate(divide="ignore", invalid="ignore"):
            out[lc] = np.where((own_n > 1) & (m > 0), (b - a) / m, 0.0)
    return out


def silhouette_multi(df: DataFrame, cols: Sequence[str], label_cols: Sequence[str], id_col: str,
                     block_rows: int = 32_768) -> dict[str, tuple[int, int, float | None]]:
    """Mean Euclidean silhouette of each labelling in ``label_cols`` over all rows of ``df``.

    Rows are hashed into blocks of at most about ``block_rows``; each pair of
    blocks meets once, in one task, which sums distances per row and cluster of
    the other block, and the sums of a row are added up over all blocks. Work and
    copies depend on the number of rows alone. Equal rows are taken once, with their count. Returns
    per label column (rows, clusters, silhouette); a row alone in its cluster
    scores 0, and the silhouette is None unless 2 <= clusters <= rows - 1.
    """
    base = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols],
                     *[F.col(c).cast("int").alias(c) for c in label_cols]).na.drop()
    base = base.groupBy(*base.columns).agg(F.count(F.lit(1)).alias("_copies")).persist()
    try:
        counts: dict[str, dict[int, int]] = {c: {} for c in label_cols}
        stacked = base.select("_copies", F.inline(F.array(*[
            F.struct(F.lit(lc).alias("lc"), F.col(lc).alias("label")) for lc in label_cols])))
        for r in stacked.groupBy("lc", "label").agg(F.sum("_copies").alias("n")).collect():
            if r.label < 0:
                raise ValueError(f"cluster labels must be non-negative integers, got {r.label}")
            counts[r.lc][int(r.label)] = int(r.n)
        n = sum(counts[label_cols[0]].values())
        valid = [lc for lc in label_cols if 2 <= len(counts[lc]) <= n - 1]
        result: dict[str, tuple[int, int, float | None]] = {lc: (n, len(counts[lc]), None) for lc in label_cols}
        if not valid:
            return result
        offsets, kmax, total = {}, {}, 0
        for lc in valid:
            kmax[lc] = max(counts[lc]) + 1
            offsets[lc] = total
            total += kmax[lc]
        sizes = {lc: np.array([counts[lc].get(i, 0) for i in range(kmax[lc])], dtype=np.float64) for lc in valid}
        blocks = max(math.ceil(n / block_rows), min(_LEAST_BLOCKS, math.ceil(n / 1024)))
        d, width = len(cols), len(cols) + len(valid) + 1

        def pack(batches):
            for i, b in enumerate(batches):
                if b.num_rows:
                    x = _matrix(b, [*cols, *valid, "_copies"])
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([TaskContext.get().partitionId()], pa.int32()), "part": pa.array([i], pa.int32()),
                        "x": [x.tobytes()]})

        # Sorted, so that a block has the same order of rows wherever it is sent, also if it is made again.
        packed = base.repartition(blocks, id_col).sortWithinPartitions(*base.columns).mapInArrow(
            pack, "block int, part int, x binary")
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
        sent = packed.select("*", other).select(
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "part", "x")

        def pair(table: pa.Table) -> pa.Table:
            table = table.sort_by([("block", "ascending"), ("part", "ascending")])
            met: dict[int, list[np.ndarray]] = {}
            for block, x in zip(table.column("block").to_pylist(), table.column("x"), strict=True):
                met.setdefault(block, []).append(np.frombuffer(x.as_buffer()).reshape(-1, width))
            alone = table.column("low")[0] == table.column("high")[0]
            rows = [np.concatenate(x) for x in met.values()]
            clusters = [np.zeros((len(x), total)) for x in rows]
            for x, own in zip(rows, clusters):
                for i, lc in enumerate(valid):
                    own[np.arange(len(x)), offsets[lc] + x[:, d + i].astype(np.int64)] = x[:, -1]
            if alone:
                # A block brings its labels and counts along when it meets itself.
                sums = [np.column_stack([_distance_sums(rows[0][:, :d], rows[0][:, :d], clusters[0], clusters[0])[0], rows[0][:, d:]])]
            elif len(rows) == 2:
                sums = [np.column_stack([s, np.zeros((len(s), width - d))])
                        for s in _distance_sums(rows[0][:, :d], rows[1][:, :d], *clusters)]
            else:
                sums = []  # the other block is empty
            found = [(block, at, s[at:at + 1024].tobytes()) for block, s in zip(met, sums) for at in range(0, len(s), 1024)]
            return pa.Table.from_pydict({
                "block": pa.array([f[0] for f in found], pa.int32()), "at": pa.array([f[1] for f in found], pa.int32()),
                "sums": pa.array([f[2] for f in found], pa.binary())})

        pairs = blocks * (blocks + 1) // 2
        partial = sent.repartition(pairs, "low", "high").groupBy("low", "high").applyInArrow(pair, "block int, at int, sums binary")

        def score(table: pa.Table) -> pa.Table:
            added = sum(np.frombuffer(s.as_buffer()).reshape(-1, total + width - d) for s in table.column("sums"))
            labels = {lc: added[:, total + i].astype(np.int64) for i, lc in enumerate(valid)}
            found = _scores(added[:, :total], labels, sizes, offsets, kmax)
            return pa.Table.from_pydict({lc: [float((found[lc] * added[:, -1]).sum())] for lc in valid})

        scores = partial.groupBy("block", "at").applyInArrow(score, ", ".join(f"`{lc}` double" for lc in valid))
        totals = scores.agg(*[F.sum(lc).alias(lc) for lc in valid]).first()
        return result | {lc: (n, len(counts[lc]), float(totals[lc]) / n) for lc in valid}
    finally:
        base.unpersist()


def silhouette(df: DataFrame, cols: Sequence[str], label_col: str, id_col: str) -> tuple[int, int, float | None]:
    """(rows, clusters, mean Euclidean silhouette) of one labelling over all rows of ``df``."""
    return silhouette_multi(df, cols, [label_col], id_col)[label_col]


# PCA -------------------------------------------------------------------------------


def pca_fit(df: DataFrame, cols: Sequence[str], k: int = 2):
    """Means, the k leading unit components (sign: largest loading positive) and variance ratios.

    The covariance is computed by MLlib's distributed PCA; only the d x k
    loadings and the ratios come back.
    """
    from pyspark.ml.feature import PCA, VectorAssembler

    assembled = VectorAssembler(inputCols=list(cols), outputCol="_v", handleInvalid="skip").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(assembled)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    ratios = [float(v) for v in model.explainedVariance.toArray()]
    means_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    means = np.array([means_row[c] for c in cols], dtype=np.float64)
    return means, pc, ratios


def pca_variance_frame(spark: SparkSession, ratios: Sequence[float | None]) -> DataFrame:
    """component, variance_ratio, cumulative for the leading components."""
    rows, cum = [], 0.0
    for i, r in enumerate(ratios):
        if r is None:
            rows.append((i + 1, None, None))
        else:
            cum += r
            rows.append((i + 1, float(r), float(cum)))
    return spark.createDataFrame(rows, "component int, variance_ratio double, cumulative double")


def pca_project(df: DataFrame, cols: Sequence[str], means: np.ndarray, pc: np.ndarray,
                keep: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Scores of every row on the components: dot products of the centred row, as Spark expressions."""
    exprs = []
    for j in range(pc.shape[1]):
        terms = [(F.col(c).cast("double") - F.lit(float(means[i]))) * F.lit(float(pc[i, j]))
                 for i, c in enumerate(cols)]
        e = terms[0]
        for t in terms[1:]:
            e = e + t
        exprs.append(e.alias(f"pc{j + 1}"))
    return df.select(*keep, *exprs)


# Sweep reports -----------------------------------------------------------------------


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """The feature columns as one MLlib vector column, in column order."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df).select(*keep, out)


def inertia_delta(sweep: DataFrame) -> DataFrame:
    """Inertia of the next smaller k minus this one; NULL for the smallest k."""
    from pyspark.sql import Window

    return sweep.withColumn("delta", F.lag("inertia").over(Window.orderBy("k")) - F.col("inertia"))


def best_k(sweep: DataFrame, chosen_k: int) -> DataFrame:
    """The k with the highest silhouette (smaller k on ties) beside the k actually used."""
    top = sweep.orderBy(F.desc_nulls_last("silhouette"), F.asc("k")).limit(1)
    return top.select(F.col("k").cast("int").alias("best_k"), F.col("silhouette").alias("best_silhouette"),
                      F.lit(chosen_k).cast("int").alias("chosen_k"))
