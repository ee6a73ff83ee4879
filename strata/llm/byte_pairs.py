"""Byte-level byte-pair encoding of whole corpora, each distinct word once, and decoding.

Texts are cut into words by the tokenizer's split pattern. The merges of a word
are a fold in Spark's own expressions: the positions where its bytes are cut
start at every byte, and each step drops the cut between the two neighbours of
lowest rank, until no neighbours have a rank. The ranks are a literal of the
expression. Decoding puts the bytes of the ids end to end.

A corpus has far more words than a worker can hold, so no task sees them all.
Texts are kept as numbers of the words of their batch, in files; the encoded
words return to their batch and take the place of the numbers there.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import file_system, new_folder
from strata.llm.words import ragged

_BUCKETS = 1 << 15
_PORTION = 1 << 18
#: Folding takes time with the square of a word's length; longer ones are merged with a heap.
LONGEST = 64
#: Characters of text whose words are numbered together. Fewer make more words travel, more take more memory.
BATCH_CHARS = 32 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_ids(word: str | Column, ranks: Mapping[bytes, int]) -> Column:
    """Token ids of a word whose characters U+0000 to U+00FF stand for its bytes.

    A word that is a token as a whole has that one id. An empty word has none.
    """
    # Spark searches a map from its start, so the ranks are spread over many small ones.
    tables: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        text = token.decode("latin-1")
        tables[crc32(text.encode()) % _BUCKETS][text] = rank

    def fold(table: Column, word: Column) -> Column:
        size = F.length(word)

        def rank(part: Column) -> Column:
            return F.element_at(F.get(table, (F.crc32(part.cast("binary")) % _BUCKETS).cast("int")), part)

        def merge(cuts: Column, _: Column) -> Column:
            def joined(cut: Column, i: Column) -> Column:
                start = F.get(cuts, i - 1)
                return F.shiftleft(rank(F.substr(word, start, F.get(cuts, i + 1) - start)).cast("long"), 32) + cut

            lowest = (F.array_min(F.transform(cuts, joined)) % (1 << 32)).cast("int")
            done = F.concat(F.array(F.lit(None).cast("int")), cuts)  # a null in front ends the search
            return F.when(F.get(cuts, F.lit(0)).isNull(), cuts).otherwise(F.coalesce(F.array_remove(cuts, lowest), done))

        def tokens(cuts: Column) -> Column:
            starts = F.slice(cuts, F.lit(1), F.size(cuts) - 1)
            return F.transform(starts, lambda start, i: rank(F.substr(word, start, F.get(cuts, i + 1) - start)))

        steps, cuts = F.array_repeat(F.lit(0), size - 1), F.sequence(F.lit(1), size + 1)
        merged = _let(F.aggregate(steps, cuts, merge, F.array_compact), tokens)
        return F.when(rank(word).isNotNull(), F.array(rank(word))).otherwise(merged)

    literal = F.from_json(F.lit(json.dumps(tables)), "array<map<string,int>>")
    word = F.col(word) if isinstance(word, str) else word
    # Bound as values, as what a fold refers to is computed again at each step.
    merged = _let(literal, lambda table: _let(word, lambda word: fold(table, word)))
    return F.when(F.length(word) == 0, F.array().cast("array<int>")).otherwise(merged)


class _Batch:
    """Numbers the words of texts; number 0 is the empty word, so no batch is without one."""

    def __init__(self) -> None:
        self.number = {"": 0}
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.codes = array("I")
        self.chars = 0

    def add(self, doc_id: int | None, text: str, split: regex.Pattern) -> None:
        number, before = self.number, len(self.codes)
        # Not all matches at once: as objects they take many times the size of a text.
        self.codes.extend(number.setdefault(m[0], len(number)) for m in split.finditer(text))
        self.doc_ids.append(doc_id)
        self.lengths.append(len(self.codes) - before)
        self.chars += len(text)

    def store(self, path: str, merge: tiktoken.Encoding, kind: str) -> pa.RecordBatch:
        """Write the numbers to a file and give the words, those too long to fold with their ids."""
        ends = np.cumsum([0, *self.lengths])
        codes = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(self.codes, np.uint32).view(np.int32)))
        table = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "codes": codes})
        files, inner = file_system(path)
        files.create_dir(inner.rpartition("/")[0], recursive=True)
        with files.open_output_stream(inner) as stream:
            pq.write_table(table, stream, compression="zstd", use_dictionary=False, use_byte_stream_split=["codes.list.element"])
        words = pa.array(self.number, pa.string())
        ids: list[bytes | None] = [None] * len(words)
        for i in np.flatnonzero(pc.greater(pc.binary_length(words), LONGEST)):
            ids[i] = np.array(merge.encode_ordinary(words[i].as_py()), kind).tobytes()
        return pa.RecordBatch.from_pydict({
            "number": pa.array(range(len(words)), pa.int32()), "word": words, "ids": pa.array(ids, pa.binary()),
        })


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int], pattern: str) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text): doc_id, n_tokens, ids (little-endian unsigned 32-bit).

    A null text counts as empty and has no ids. Repeated rows are encoded each;
    an empty table gives no rows; further columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "byte-pairs")
    width = 2 if max(ranks.values()) < 1 << 16 else 4

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, batch, count = regex.compile(pattern), _Batch(), 0
        task = TaskContext.get().taskAttemptId()  # so a task that runs again has files of its own
        merge = tiktoken.Encoding("word", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

        def end() -> pa.RecordBatch:
            name = task << 20 | count
            words = batch.store(f"{folder}/codes/{name}.parquet", merge, f">u{width}")
            return words.append_column("batch", pa.array([name] * len(words), pa.int64()))

        for rows in batches:
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text"), strict=True):
                batch.add(doc_id, text.as_py() or "", split)
                if batch.chars >= BATCH_CHARS:
                    yield end()
                    batch, count = _Batch(), count + 1
        if batch.doc_ids:
            yield end()

    # Stored, as every batch must meet the very numbers that its file was written with.
    numbered = docs.select("doc_id", "text").mapInArrow(number, "number int, word string, ids binary, batch long")
    numbered.write.option("compression", "zstd").parquet(f"{folder}/words")
    stored = spark.read.parquet(f"{folder}/words")

    same = Window.partitionBy("word").orderBy("batch")
    text = F.decode(F.col("word").cast("binary"), "ISO-8859-1")
    ids = F.transform(word_ids(text, ranks), lambda i: F.lpad(F.hex(i), 2 * width, "0"))
    packed = F.when(F.octet_length("word") > LONGEST, F.col("ids")).otherwise(F.unhex(F.array_join(ids, "")))
    # Only the first of equal words is encoded; the others take its ids.
    first = stored.withColumn("before", F.lag("batch").over(same))
    encoded = first.withColumn("ids", F.when(F.col("before").isNull(), packed))
    encoded = encoded.withColumn("ids", F.first("ids").over(same)).select("batch", "number", "ids")

    def fill(words: pa.Table) -> pa.Table:
        words = words.sort_by("number")
        parts = words.column("ids").to_pylist()
        files, inner = file_system(f"{folder}/codes/{words.column('batch')[0].as_py()}.parquet")
        with files.open_input_file(inner) as stored_codes:
            table = pq.read_table(stored_codes)
        codes = table.column("codes").combine_chunks()
        length = np.fromiter(map(len, parts), np.int64, len(parts)) // width
        joined = np.frombuffer(b"".join(parts), f">u{width}").astype("<u4")
        order = codes.values.to_numpy()
        first = np.cumsum(length) - length
        # In portions, as the positions take several times the memory of the ids.
        portions = [order[i : i + _PORTION] for i in range(0, len(order), _PORTION)]
        found = np.concatenate([joined[:0], *(joined[ragged(first[p], length[p])] for p in portions)])
        ends = np.append(0, np.cumsum(length[order]))[codes.offsets.to_numpy()]
        data = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(codes), [None, pa.py_buffer(ends * 4), pa.py_buffer(found)]
        )
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": np.diff(ends), "ids": data.cast(pa.binary())})

    return encoded.groupBy("batch").applyInArrow(fill, "doc_id long, n_tokens long, ids binary")


def decode_tokens(coded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """``coded`` (ids, ...) with the ``decoded`` bytes of its ids; null ids stay null."""
    names = coded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        for batch in batches:
            found = [
                None if ids is None else b"".join(map(pieces.__getitem__, memoryview(ids).cast("I")))
                for ids in batch.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*names, "decoded"])

    schema = T.StructType([*coded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return coded.mapInArrow(decode, schema)
