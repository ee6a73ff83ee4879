"""Near-duplicate documents by SetSketch.

A document is the set of its distinct 5-word shingles. Its sketch holds, for
each of many hash functions, the least hash value on an exponential scale,
truncated to 16 bits. Sketches of a union are the maxima of the registers, and
two sketches agree in a register about as often as the sets are similar.

Documents with equal sets are one class. Classes that agree in all registers
of a band meet in a bucket. Nothing compares all pairs of a bucket: its members
are compared with a pivot, and members of the same component need no
comparison. The likelihood of the registers rules out most pairs, and full sets
confirm the rest.

Two such passes link nearly all copies. What keeps a bucket open after them is
mostly texts that share a common passage but not enough else. Their classes meet
anew in buckets of single shingles, the rarest of each set, where two similar
sets cannot miss each other and a common passage brings nobody together.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import new_folder
from strata.llm.words import mix, ragged, small_batches, span_hashes, split_words

SHINGLE = 5
REGISTERS, BAND = 128, 4
#: Base and rate of the exponential scale; registers reach from 0 to LIMIT.
BASE, RATE, LIMIT = 1.001, 20.0, (1 << 16) - 1

_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingle hashes have 50 bits; the 14 bits above them number the texts of a block.
_HASH = np.uint64((1 << 50) - 1)
_TEXTS = 1 << 14
#: Counters of shingle hashes, by which rare ones are told from common ones.
_COUNTERS = 22


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of up to 16,384 texts, ascending by text and hash, with the text above bit 50.

    Also the size of each set. Fewer than five words are one shingle.
    """
    words = split_words(texts, lower_ascii=True)
    size = np.diff(words.first)
    number = np.where(size > 0, np.maximum(1, size - SHINGLE + 1), 0)
    start = ragged(words.first[:-1], number)
    text = np.repeat(np.arange(len(size)), number)
    found = span_hashes(words.hashes(), start, start + np.minimum(size, SHINGLE)[text])
    keys = np.sort((found & _HASH) | text.astype(np.uint64) << np.uint64(50))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return keys, np.bincount((keys >> np.uint64(50)).astype(np.int64), minlength=len(size))


def sketches(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Registers of each set, all 0 for an empty one."""
    found = np.zeros((len(sizes), REGISTERS), np.uint16)
    some = np.flatnonzero(sizes)
    first = np.cumsum(sizes) - sizes
    hashes = mix(keys & _HASH)
    # Blocks of sets that fit the processor's cache.
    block = first[some] >> 15
    for rows in np.split(some, np.flatnonzero(np.diff(block)) + 1) if len(some) else []:
        values = hashes[first[rows[0]] : first[rows[-1]] + sizes[rows[-1]]]
        at = first[rows] - first[rows[0]]
        least = np.empty((len(rows), REGISTERS), np.uint64)
        for i, factor in enumerate(_FACTORS):
            least[:, i] = np.minimum.reduceat(values * factor, at)
        exponential = -np.log1p(-(least.astype(float) + 1) / 2.0**64 * (1 - 2.0**-53)) / RATE
        found[rows] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT)
    return found


def log_likelihood(similarity: np.ndarray, u: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Of register comparisons, for sets of which the first has the share ``u`` of both sizes."""

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    v = 1 - u
    more, less = chance(u - v * similarity), chance(v - u * similarity)
    same = np.clip(1 - more - less, 1e-9, 1)
    return above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)


def may_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the sketches leave a similarity of ``least`` possible, at five standard deviations."""
    u = (size_a / (size_a + size_b))[:, None]
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    limit = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    grid = np.linspace(0, 1, 41)[None, :] * limit[:, None]
    best = log_likelihood(grid, u, above, below).max(1)
    wanted = least + np.linspace(0, 1, 21)[None, :] * np.maximum(0, limit - least)[:, None]
    return (limit >= least) & (log_likelihood(wanted, u, above, below).max(1) >= best - 12.5)


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set (null if empty or without doc_id) and the sketch."""

    def describe(batches):
        for small in small_batches(batches):
            for at in range(0, small.num_rows, _TEXTS):
                batch = small.slice(at, _TEXTS)
                keys, sizes = shingle_sets(batch.column("text"))
                total = np.zeros((2, len(sizes)), np.uint64)
                if len(keys):
                    some, first = sizes > 0, (np.cumsum(sizes) - sizes)[sizes > 0]
                    total[0, some] = np.add.reduceat(mix(keys & _HASH), first)
                    total[1, some] = np.add.reduceat(mix((keys & _HASH) + np.uint64(1 << 60)), first)
                empty = (sizes == 0) | batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(sizes),
                        pa.array(total[0].view(np.int64), mask=empty),
                        pa.array(total[1].view(np.int64), mask=empty),
                        pa.array([r.tobytes() for r in sketches(keys, sizes)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "a", "b", "sketch"],
                )

    schema = "doc_id long, n_shingles long, a long, b long, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def buckets(classes: DataFrame) -> DataFrame:
    """A row for each class (id, n_shingles, sketch) and band: bucket, id, size, follow."""

    def band(batches):
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS // BAND, BAND)
            packed = np.ascontiguousarray(registers).view(np.uint64)[:, :, 0]
            key = mix(mix(packed) + np.arange(REGISTERS // BAND, dtype=np.uint64)[None, :])
            rows = batch.select(["id", "n_shingles"]).take(pa.array(np.repeat(np.arange(batch.num_rows), key.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), *rows.columns], ["bucket", "id", "size"])

    found = classes.select("id", "n_shingles", "sketch").mapInArrow(band, "bucket long, id long, size long")
    return found.withColumn("follow", F.col("size"))


def shingle_levels(texts: DataFrame) -> np.ndarray:
    """How common shingles are in ``texts``: 0 for a counter that saw one, else rising with the logarithm.

    The table has a fixed size, whatever the number of texts; shingles that
    share a counter count as equally common.
    """

    def tally(batches):
        total = np.zeros(1 << _COUNTERS, np.int64)
        for small in small_batches(batches):
            for at in range(0, small.num_rows, _TEXTS):
                keys, _ = shingle_sets(small.slice(at, _TEXTS).column("text"))
                total += np.bincount(((keys & _HASH) >> np.uint64(50 - _COUNTERS)).astype(np.int64), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "n"])

    seen = texts.select("text").mapInArrow(tally, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    seen = seen.where("n > 1").select(F.col("counter").cast("int"), F.least(F.lit(255), F.floor(6 * F.log2("n"))).cast("short").alias("level"))
    table, levels = seen.toArrow(), np.zeros(1 << _COUNTERS, np.uint8)
    levels[table.column("counter").to_numpy()] = table.column("level").to_numpy()
    return levels


def rare_shingle_buckets(texts: DataFrame, percent: int) -> DataFrame:
    """Buckets of single shingles in which any two similar sets of ``texts`` (id, text) meet: bucket, id, size, follow.

    With shingles ordered from rare to common, the first one that two similar
    sets share stands early in both: all that they share is among the shingles
    that ``follow`` in each set, itself included.
    """
    levels = shingle_levels(texts)

    def rare(batches):
        for small in small_batches(batches):
            for at in range(0, small.num_rows, _TEXTS):
                batch = small.slice(at, _TEXTS)
                keys, sizes = shingle_sets(batch.column("text"))
                level = levels[((keys & _HASH) >> np.uint64(50 - _COUNTERS)).astype(np.int64)].astype(np.uint64)
                keys = np.sort(keys & ~_HASH | level << np.uint64(42) | keys & np.uint64((1 << 42) - 1))
                text = (keys >> np.uint64(50)).astype(np.int64)
                follow = sizes[text] - np.arange(len(keys)) + (np.cumsum(sizes) - sizes)[text]
                # Level 0 stands for shingles of a single text.
                early = (100 * follow >= percent * sizes[text]) & (keys & _HASH >= np.uint64(1 << 42))
                text, follow = text[early], follow[early]
                bucket = (keys[early] & _HASH).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), batch.column("id").take(pa.array(text)), pa.array(sizes[text]), pa.array(follow)],
                    ["bucket", "id", "size", "follow"],
                )

    return texts.select("id", "text").mapInArrow(rare, "bucket long, id long, size long, follow long")


def labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the component of each id: itself where ``labels`` has none."""
    return members.drop("component").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))


def leads(percent: int) -> Column:
    """Whether enough shingles follow for a similar set that is no smaller; of two similar sets the smaller leads."""
    return (100 + percent) * F.col("follow") >= 2 * percent * F.col("size")


def unsettled(members: DataFrame, percent: int) -> DataFrame:
    """Members of the buckets where sets of different components are still to be compared."""
    groups = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max(leads(percent)).alias("open")
    )
    return members.join(groups.where("low < high and open").select("bucket"), "bucket")


def choose_pivots(members: DataFrame, percent: int, most: int, seed: int) -> DataFrame:
    """Up to ``most`` leading members of each bucket: bucket, pivot, and its component, size and followers."""
    slot = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(most))
    chosen = members.where(leads(percent)).groupBy("bucket", slot.alias("slot")).agg(
        F.min("id").alias("pivot"),
        *(F.min_by(of, "id").alias(name) for of, name in (("component", "other"), ("size", "n_other"), ("follow", "m_other"))),
    )
    return chosen.drop("slot")


def pivot_pairs(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Members and pivots of different components that can share enough to be similar: id, pivot, bands."""
    enough = (100 + percent) * F.least("follow", "m_other") >= percent * (F.col("size") + F.col("n_other"))
    met = members.join(pivots, "bucket").where("component != other").where(enough)
    return met.groupBy("id", "pivot").agg(F.count("*").alias("bands"))


def plausible(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs (id, pivot) whose sketches may belong to similar sets."""

    def test(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("sketch", "other"))
            size = [batch.column(c).to_numpy().astype(float) for c in ("n_shingles", "n_other")]
            yield batch.select(["id", "pivot"]).filter(pa.array(may_be_similar(a, b, *size, least)))

    own = classes.select("id", "sketch", "n_shingles")
    other = classes.select(F.col("id").alias("pivot"), F.col("sketch").alias("other"), F.col("n_shingles").alias("n_other"))
    return pairs.join(own, "id").join(other, "pivot").mapInArrow(test, "id long, pivot long")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (id, pivot) whose full sets overlap in ``percent`` of their union."""

    def confirm(batches):
        for small in small_batches(batches, 4 << 20):
            for at in range(0, small.num_rows, _TEXTS):
                batch = small.slice(at, _TEXTS)
                (a, size_a), (b, size_b) = shingle_sets(batch.column("text")), shingle_sets(batch.column("other"))
                both = np.sort(np.concatenate([a, b]))
                both = both[1:][both[1:] == both[:-1]]
                shared = np.bincount((both >> np.uint64(50)).astype(np.int64), minlength=len(size_a))
                yield batch.select(["id", "pivot"]).filter(pa.array(100 * shared >= percent * (size_a + size_b - shared)))

    other = texts.select(F.col("id").alias("pivot"), F.col("text").alias("other"))
    return pairs.join(texts, "id").join(other, "pivot").mapInArrow(confirm, "id long, pivot long")


def components(links: DataFrame, labels: DataFrame | None, folder: str) -> DataFrame:
    """Least id reachable over ``links`` (id, pivot), for every id in them: id, component.

    Each step takes the least label among the neighbours and then the label of
    that label, so long chains shrink by half. ``labels`` may hold the result
    for a part of the links.
    """
    spark = links.sparkSession
    edges = links.unionAll(links.select(F.col("pivot").alias("id"), F.col("id").alias("pivot"))).distinct()
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    current = edges.select("id").distinct()
    if labels is None:
        current = current.withColumn("component", F.col("id"))
    else:
        current = current.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    for step in count():
        near = edges.join(current.withColumnRenamed("id", "pivot"), "pivot").groupBy("id").agg(F.min("component").alias("near"))
        lower = current.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = current.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = lower.join(jump, "component", "left").select("id", "before", F.least("component", "next").alias("component"))
        moved.write.parquet(f"{folder}/step-{step}")
        moved = spark.read.parquet(f"{folder}/step-{step}")
        current = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return current


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group ``docs`` (doc_id, text) by similar shingle sets: doc_id, n_shingles, component_id, kept.

    Two documents are linked if the overlap of their sets is at least
    ``percent`` of the union. ``component_id`` is the least doc_id that links
    lead to; the document with that doc_id is ``kept``. Bands miss a pair of
    similarity 0.75 once in 200,000. Texts that are null or without words, and
    rows without doc_id, are linked with nothing and kept. Rows that repeat a
    doc_id count as one document. An empty table gives no rows; further
    columns are ignored. Intermediate tables lie below the session's
    checkpoint folder.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(describe_sets(docs), "sets")
    named = sets.where("a is not null").groupBy("a", "b").agg(F.min("doc_id").alias("id"))
    classes = stored(
        named.join(sets.withColumnRenamed("doc_id", "id"), ["id", "a", "b"]).dropDuplicates(["id", "a", "b"]), "classes"
    )
    members = stored(unsettled(buckets(classes).withColumn("component", F.col("id")), percent), "members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    texts = stored(docs.select("doc_id", "text").join(wanted, "doc_id").withColumnRenamed("doc_id", "id"), "texts")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        likely = plausible(pairs.select("id", "pivot"), classes, percent / 100)
        return stored(confirmed(likely, texts, percent), f"links-{name}")

    # First only the likeliest pivot of each member: most others turn out to be in the same component.
    pairs = pivot_pairs(members, choose_pivots(members, percent, 1, 0), percent)
    links = linked(pairs.groupBy("id").agg(F.max_by("pivot", "bands").alias("pivot")), "likeliest")
    labels = components(links, None, f"{folder}/components-likeliest")

    members = stored(unsettled(labelled(members, labels), percent), "members-again")
    pivots = choose_pivots(members, percent, 1, 1)
    links = links.unionAll(linked(pivot_pairs(members, pivots, percent), "pivots"))
    labels = components(links, labels, f"{folder}/components-pivots")

    compared = pivots.select("bucket", F.col("pivot").alias("id"))
    left = unsettled(labelled(members.join(compared, ["bucket", "id"], "left_anti"), labels), percent)
    left = stored(texts.join(left.select("id").distinct(), "id"), "texts-left")
    members = labelled(stored(rare_shingle_buckets(left, percent), "rare"), labels)
    for round_ in count(1):
        members = stored(unsettled(members, percent), f"rare-{round_}")
        if members.isEmpty():
            break
        pivots = choose_pivots(members, percent, 8**round_, round_)
        links = links.unionAll(linked(pivot_pairs(members, pivots, percent), f"rare-{round_}"))
        members = members.join(pivots.select("bucket", F.col("pivot").alias("id")), ["bucket", "id"], "left_anti")
    if round_ > 1:
        labels = components(links, labels, f"{folder}/components")

    named = named.join(labels, "id", "left").withColumn("id", F.coalesce("component", "id"))
    result = sets.select("doc_id", "n_shingles", "a", "b").join(named.select("a", "b", "id"), ["a", "b"], "left")
    component = F.coalesce("id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
