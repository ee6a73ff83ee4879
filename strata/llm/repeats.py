"""Cuts passages that occur earlier in the corpus, found by recompression.

Recompression shortens a text in rounds: runs of one word, then pairs of
neighbours, are replaced by new names. Names are fingerprints of what they
stand for, so they mean the same in every task, and which neighbours form a
pair depends on their names alone. Equal passages therefore get equal symbols
in their interior, wherever they stand; only symbols near their ends differ.

Every window of ``WINDOW`` words picks one symbol that it determines by
itself, and neighbouring windows that pick the same one form a group. Groups
whose symbol is in one document only cannot repeat anything from another.
For the others whole groups are compared first, and single windows only where
the surroundings of a shared symbol differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import new_folder
from strata.llm.words import Words, mix, ragged, small_batches, span_hashes, split_words, text_bytes

#: Words of the shortest passage that counts as a repeat.
WINDOW = 20
#: A context that no window can see.
FAR = 1 << 20


def symbols(words: np.ndarray, text: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recompress words (hashes, and the text of each): start, name, low and high of the final symbols.

    The words from ``low`` up to ``high`` are those that the symbol depends on.
    """
    n = len(words)
    new = np.ones(n, bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], n)
    name = mix(words[start] + (end - start).astype(np.uint64))
    owner = text[start]
    # Where a run ends shows only beside the next word.
    joined = np.append(owner[1:] == owner[:-1], False)  # a right neighbour in the same text
    low = np.where(np.append(False, joined[:-1]), start - 1, start - FAR)
    high = np.where(joined, end + 1, end + FAR)
    for _ in range(rounds):
        right = (name >> np.uint64(17) & np.uint64(1)).astype(bool)
        after = np.append(owner[1:] == owner[:-1], False)
        before = np.append(False, after[:-1])[: len(after)]
        pair = after & ~right & np.append(right[1:], False)
        taken = np.append(False, pair[:-1])[: len(pair)]
        # A symbol depends on the neighbour that it pairs with or might have paired with.
        other = np.where(right, -1, 1) + np.arange(len(name))
        seen = np.where(right, before, after)
        other = np.clip(other, 0, len(name) - 1)
        low, high = (
            np.where(seen, np.minimum(low, low[other]), start - FAR),
            np.where(seen, np.maximum(high, high[other]), start + FAR),
        )
        follower = np.append(name[1:], np.uint64(0))
        name = mix(np.where(pair, name * np.uint64(3) + mix(follower), name))
        start, name, low, high, owner = (x[~taken] for x in (start, name, low, high, owner))
    return start, name, low, high


def windows(words: Words) -> np.ndarray:
    """Positions where a window of one text starts."""
    count = np.maximum(0, np.diff(words.first) - WINDOW + 1)
    return ragged(words.first[:-1], count)


def groups(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same symbol: key, first window and their number.

    Equal windows have equal keys. A window without a symbol of its own is a
    group by itself, and its key is its content.
    """
    at = windows(words)
    if len(at) == 0:
        return np.zeros(0, np.uint64), at, at
    start, name, low, high = symbols(hashes, words.text_of())
    # By position: the symbol that starts there, and the windows that determine it.
    size = len(hashes) + WINDOW
    order = np.full(size, np.iinfo(np.uint64).max)
    order[start] = mix(name) >> np.uint64(1)
    nearest, furthest = np.full(size, WINDOW, np.int32), np.full(size, -1, np.int32)
    nearest[start] = np.minimum(start - low, WINDOW)
    furthest[start] = np.maximum(WINDOW - (high - start), -1)
    best = np.full(len(at), np.iinfo(np.uint64).max)
    chosen = np.full(len(at), -1, np.int32)
    for step in range(1, WINDOW - 1):
        here = at + step
        value = order[here]
        better = (value < best) & (nearest[here] <= step) & (furthest[here] >= step)
        best[better] = value[better]
        chosen[better] = step
    symbol = np.where(chosen >= 0, at + chosen, -1)
    new = np.append(True, (symbol[1:] != symbol[:-1]) | (symbol[1:] < 0))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    symbol, first = symbol[first], at[first]
    index = np.searchsorted(start, np.maximum(symbol, 0), "right") - 1
    alone = symbol < 0
    key = span_hashes(hashes, np.where(alone, first, low[index]), np.where(alone, first + WINDOW, high[index]))
    return key, first, count


def repeats_within(words: Words, window: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which windows have the content of an earlier one of the same text."""
    text = np.repeat(np.arange(len(words.first) - 1), np.maximum(0, np.diff(words.first) - WINDOW + 1))
    keys = found ^ mix(text.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice) == 0:
        return window[:0]
    some = np.flatnonzero(np.isin(keys, twice))
    later = np.ones(len(some), bool)
    later[np.unique(keys[some], return_index=True)[1]] = False
    return window[some[later]]


def cut_texts(texts: pa.Array, row: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut ``count`` windows from word ``start`` on out of text ``row``, and what a text repeats of itself.

    Gives the texts left, their words before, and the words removed. White
    space after a removed word goes with it.
    """
    words = split_words(texts)
    hashes, at = words.hashes(), windows(words)
    change = np.zeros(len(words) + 1, np.int64)
    begin = words.first[row] + start
    np.add.at(change, begin, 1)
    np.add.at(change, begin + count + WINDOW - 1, -1)
    own = repeats_within(words, at, span_hashes(hashes, at, at + WINDOW))
    np.add.at(change, own, 1)
    np.add.at(change, own + WINDOW, -1)
    removed = np.cumsum(change[:-1]) > 0
    gone = np.append(0, np.cumsum(removed))
    n_removed = gone[words.first[1:]] - gone[words.first[:-1]]
    if not removed.any():
        return texts, np.diff(words.first), n_removed
    bounds = text_bytes(texts)[1]
    text = words.text_of()
    upto = np.append(words.start[1:], len(words.data))
    upto = np.minimum(upto, bounds[text + 1])
    edge = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(edge, words.start[removed], 1)
    np.add.at(edge, upto[removed], -1)
    stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
    offsets = np.append(0, np.cumsum(stays))[bounds].astype(np.int32)
    data = words.data[stays]
    left = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
    return left, np.diff(words.first), n_removed


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows whose words stand in a document of smaller doc_id too: doc_id, start, count.

    ``count`` windows from word ``start`` on. Intermediate tables lie below the
    session's checkpoint folder.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "repeats")
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def group(batches):
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            key, first, count = groups(words, hashes)
            text = np.searchsorted(words.first, first, "right") - 1
            span = span_hashes(hashes, first, first + count + WINDOW - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.view(np.int64)),
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array((first - words.first[text]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    pa.array(span.view(np.int64)),
                ],
                ["key", "doc_id", "start", "count", "span"],
            )

    grouped = texts.mapInArrow(group, "key long, doc_id long, start int, count int, span long")
    # Symbols that more than one document has.
    shared = grouped.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    grouped.join(shared, "key").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    spans = shared.groupBy("key", "span").agg(F.min("doc_id").alias("first_doc"))
    mixed = spans.groupBy("key").agg(F.count("*").alias("spans"))
    placed = shared.join(spans.join(mixed, "key"), ["key", "span"])
    whole = placed.where("doc_id > first_doc").select("doc_id", "start", "count")
    # First occurrences of a group may still hold windows of other groups with the same symbol.
    single = placed.where("doc_id = first_doc and spans > 1").groupBy("doc_id")
    single = single.agg(F.collect_list(F.struct("start", "count")).alias("groups"))

    def split(batches):
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            row, start, count = listed(batch.column("groups"))
            at = ragged(words.first[row] + start, count)
            text = np.repeat(row, count)
            found = span_hashes(words.hashes(), at, at + WINDOW)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.view(np.int64)),
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array((at - words.first[text]).astype(np.int32)),
                ],
                ["window", "doc_id", "start"],
            )

    texts.join(single, "doc_id").mapInArrow(split, "window long, doc_id long, start int").write.parquet(f"{folder}/windows")
    found = spark.read.parquet(f"{folder}/windows")
    firsts = found.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    later = found.join(firsts.where("first_doc < last_doc"), "window").where("doc_id > first_doc")
    return whole.unionAll(later.select("doc_id", "start", F.lit(1).alias("count")))


def listed(groups: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and count of all entries of a column of lists; null lists are empty."""
    if isinstance(groups, pa.ChunkedArray):
        groups = groups.combine_chunks()
    length = groups.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = groups.flatten()
    start, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return np.repeat(np.arange(len(groups)), length), start, count


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) the words of windows that occur earlier.

    Earlier is a smaller doc_id, or an earlier word of the same document. All
    columns are kept; ``text`` is what is left, and n_words and n_removed are
    added (or replaced). Windows are judged on the texts as given. A null text
    has no words and stays null. A document without doc_id loses only what it
    repeats of itself. Rows that repeat a doc_id are one document's versions:
    none of them is earlier than another.
    """
    docs = docs.drop("n_words", "n_removed", "_cuts")
    names = docs.columns
    cuts = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("_cuts"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches):
        for batch in small_batches(batches):
            texts = batch.column("text")
            left, n_words, n_removed = cut_texts(texts, *listed(batch.column("_cuts")))
            if texts.null_count:
                left = pa.array([t if v else None for t, v in zip(left.to_pylist(), texts.is_valid().to_pylist(), strict=True)], pa.string())
            columns = {name: left if name == "text" else batch.column(name) for name in names}
            columns |= {"n_words": pa.array(n_words), "n_removed": pa.array(n_removed)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.join(cuts, "doc_id", "left").mapInArrow(cut, schema)
