"""Finds test items of benchmarks in documents, with a budget of edits.

An item with at most k edits, cut into k + 1 pieces, has at least one piece
without an edit. So exact hits of pieces lead to all near occurrences, and
each is verified with the bit-parallel edit distance of Myers. Texts are
compared as words in lower case without punctuation; an edit replaces, adds or
drops a word.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import NOT_LETTER, small_batches, span_hashes, split_words

NOT_WORD = NOT_LETTER.copy()
NOT_WORD[48:58] = False

#: Most words of a piece that are looked up; shorter pieces are looked up whole.
PIECE = 4


def edit_budget(words: int, rate: float) -> int:
    """Edits allowed in an item: a share of its words, but never all of them."""
    return max(0, min(int(rate * words), words - 1))


def nearest(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the part ends.

    Myers' algorithm: one column of the distance matrix is two bit vectors of
    vertical differences, and a word of the text advances all rows at once.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    up, down, distance = full, 0, size
    best, end = size, 0
    for i, word in enumerate(text.tolist()):
        match = places.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (~(diagonal | up) & full), up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        match |= down
        up, down = right_down | (~(match | right_up) & full), right_up & match
        if distance < best:
            best, end = distance, i + 1
    return best, end


@dataclass
class Pieces:
    """The first words of all pieces of the items, by their number of words and hash."""

    items: list[np.ndarray]
    item_ids: list[object]
    budgets: list[int]
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def cut_items(item_ids: list, texts: pa.Array, rate: float) -> Pieces:
    """Cut each item into one piece more than its budget of edits."""
    words = split_words(texts, True, NOT_WORD)
    hashes = words.hashes()
    items = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    budgets = [edit_budget(len(item), rate) for item in items]
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for number, (item, budget) in enumerate(zip(items, budgets, strict=True)):
        if len(item):
            probe = min(PIECE, len(item) // (budget + 1))
            for start in np.linspace(0, len(item), budget + 2).astype(int)[:-1]:
                key = span_hashes(item, np.array([start]), np.array([start + probe]))[0]
                found[probe].append((int(key), number, int(start)))
    tables = {}
    for probe, rows in found.items():
        rows.sort()
        keys, numbers, starts = zip(*rows, strict=True)
        tables[probe] = np.array(keys, np.uint64), np.array(numbers), np.array(starts)
    return Pieces(items, item_ids, budgets, tables)


def find_items(texts: pa.Array, pieces: Pieces) -> list[tuple[int, int, int, int]]:
    """Occurrences within the budget: row, item number, distance, and the word of the text where it ends.

    One per text and item, the nearest and first.
    """
    words = split_words(texts, True, NOT_WORD)
    hashes, row = words.hashes(), words.text_of()
    near: dict[tuple[int, int], set[int]] = defaultdict(set)
    for probe, (keys, numbers, starts) in pieces.tables.items():
        at = np.arange(max(0, len(hashes) - probe + 1))
        at = at[row[at] == row[at + probe - 1]]
        seen = span_hashes(hashes, at, at + probe)
        maybe = np.zeros(1 << 20, bool)
        maybe[keys >> np.uint64(44)] = True
        some = maybe[seen >> np.uint64(44)]
        at, seen = at[some], seen[some]
        low, high = np.searchsorted(keys, seen, "left"), np.searchsorted(keys, seen, "right")
        for a, b, place in zip(low.tolist(), high.tolist(), at.tolist(), strict=True):
            for k in range(a, b):
                near[int(row[place]), int(numbers[k])].add(place - int(starts[k]))
    found = []
    for (text, number), begins in near.items():
        item, budget = pieces.items[number], pieces.budgets[number]
        first, last = int(words.first[text]), int(words.first[text + 1])
        best, done = (budget + 1, 0), -1
        for begin in sorted(begins):
            # Pieces of one occurrence begin within the budget of each other.
            if begin <= done:
                continue
            done = begin + budget
            low, high = max(first, begin - budget), min(last, done + len(item) + budget)
            distance, end = nearest(item, hashes[low:high])
            best = min(best, (distance, low + end - first))
        if best[0] <= budget:
            found.append((text, number, *best))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.2, block_chars: int = 20_000_000) -> DataFrame:
    """Occurrences of ``benchmark`` items (item_id, text) in ``docs`` (doc_id, text).

    One row per document and item that occurs with edits in at most ``rate`` of
    its words: doc_id, item_id, distance, end_word. Items are sent to the
    executors in blocks of about ``block_chars`` characters and each block is
    searched in all documents, so their number is not limited. Items or texts
    that are null or without a word match nothing; repeated rows of ``docs``
    are searched once each, repeated items give one row; empty tables give no
    rows; further columns are ignored.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    schema = f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, distance long, end_word long"

    def search(pieces: Pieces):
        def run(batches):
            for batch in small_batches(batches):
                found = find_items(batch.column("text"), pieces)
                doc_ids = batch.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.take(pa.array([f[0] for f in found], pa.int64())),
                        pa.array([pieces.item_ids[f[1]] for f in found], id_type),
                        pa.array([f[2] for f in found], pa.int64()),
                        pa.array([f[3] for f in found], pa.int64()),
                    ],
                    ["doc_id", "item_id", "distance", "end_word"],
                )

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        id_type = rows.schema.field("item_id").type
        parts.append(search(cut_items(rows.column("item_id").to_pylist(), rows.column("text"), rate)))
    return reduce(DataFrame.unionAll, parts)
