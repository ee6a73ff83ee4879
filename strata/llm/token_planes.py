"""Token ids of a corpus as compressed byte or bit planes.

A corpus is one long sequence of ids: the documents in ascending ``doc_id``
order, each closed by an end id. It is stored as one file per partition::

    block 0 | block 1 | ... | index | index length (8 bytes) | magic (8 bytes)

A block holds ``block_ids`` ids (the last one fewer). Its unsigned 32-bit ids
are transposed into planes (byte 0 of every id, then byte 1, ...; or bit 0 of
every id, ...) and each plane is compressed with zstandard by itself. High
planes of small ids are nearly constant and shrink to a few bytes. The index
is compressed JSON with the byte offset of every block and the size of every
plane, followed by the documents' ids and lengths, so a reader can start at
any block. The folder ``files`` beside them is a Parquet table of the files
that count, in order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import create_file, file_system
from strata.llm.tokens import BATCH_BYTES, token_encoder
from strata.llm.words import small_batches

MAGIC = b"IDPLANES"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """Transpose unsigned 32-bit ids into 4 byte planes or 32 bit planes."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if not bits:
        return [plane.tobytes() for plane in octets]
    return [np.packbits(octets[i // 8] >> (i % 8) & 1).tobytes() for i in range(32)]


def from_planes(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    octets = np.zeros((4, n), np.uint8)
    for i, plane in enumerate(planes):
        raw = np.frombuffer(plane, np.uint8)
        if bits:
            octets[i // 8] |= np.unpackbits(raw, count=n) << (i % 8)
        else:
            octets[i] = raw
    return np.ascontiguousarray(octets.T).view("<u4").ravel()


class PlaneWriter:
    """Writes one file; holds at most one block of ids besides the document index."""

    def __init__(self, stream, block_ids: int, bits: bool, level: int):
        self.stream, self.block_ids, self.bits = stream, block_ids, bits
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.rest = np.zeros(0, np.uint32)
        self.blocks: list[list[int]] = []
        self.documents: list[tuple[list, np.ndarray]] = []
        self.at = self.tokens = 0

    def add(self, doc_ids: list, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append whole documents: their ids end to end."""
        self.documents.append((doc_ids, lengths))
        self.tokens += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) - len(ids) % self.block_ids
        for i in range(0, whole, self.block_ids):
            self._block(ids[i : i + self.block_ids])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        planes = [self.compress(p) for p in to_planes(ids, self.bits)]
        self.blocks.append([self.at, len(ids), *map(len, planes)])
        for plane in planes:
            self.stream.write(plane)
            self.at += len(plane)

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        index = {
            "bits": self.bits,
            "blocks": self.blocks,
            "doc_ids": [d for ids, _ in self.documents for d in ids],
            "lengths": [int(n) for _, lengths in self.documents for n in lengths],
        }
        packed = self.compress(json.dumps(index).encode())
        self.stream.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
        self.stream.close()


class PlaneReader:
    """Reads one file; ``blocks`` of the index gives random access by block number."""

    def __init__(self, path: str):
        files, inner = file_system(path)
        self.file = files.open_input_file(inner)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"not a file of token planes: {path}")
        length = int.from_bytes(tail[:8], "little")
        self.decompress = zstandard.ZstdDecompressor().decompress
        self.index = json.loads(self.decompress(self.file.read_at(length, size - 16 - length)))

    def block(self, number: int) -> np.ndarray:
        """The ids of one block."""
        at, n, *sizes = self.index["blocks"][number]
        raw = self.file.read_at(sum(sizes), at)
        ends = np.cumsum([0, *sizes]).tolist()
        return from_planes([self.decompress(raw[a:b]) for a, b in pairwise(ends)], n, self.index["bits"])

    def documents(self) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Groups of whole documents: their doc_ids, lengths, and ids end to end."""
        lengths = np.array(self.index["lengths"], np.int64)
        ends = np.cumsum(lengths)
        done, given, held = 0, 0, []
        for number in range(len(self.index["blocks"])):
            held.append(self.block(number))
            have = given + sum(map(len, held))
            upto = int(np.searchsorted(ends, have, "right"))
            if upto > done:
                ids = np.concatenate(held)
                size = int(ends[upto - 1]) - given
                yield self.index["doc_ids"][done:upto], lengths[done:upto], ids[:size]
                done, given, held = upto, given + size, [ids[size:]]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    block_ids: int = 1 << 16,
    bits: bool = False,
    level: int = 3,
) -> None:
    """Encode ``docs`` (doc_id, text) and store the ids below ``folder``.

    Texts are ranged by doc_id first and encoded where they are written, so
    ids never cross the network. A null text is an empty document (its end id
    only); a null doc_id sorts first; rows that repeat a doc_id stay separate
    documents, ordered by text. An empty table gives no files. Further columns
    are ignored.
    """

    def write(batches):
        writer = None
        for batch in small_batches(batches, BATCH_BYTES):
            if batch.num_rows == 0:
                continue
            if writer is None:
                part = TaskContext.get().partitionId()
                path, stream = create_file(folder, f"part-{part:06d}", ".planes")
                writer = PlaneWriter(stream, block_ids, bits, level)
            ids, at = token_encoder(tokenizer, end_id).encode(batch.column("text"))
            writer.add(batch.column("doc_id").to_pylist(), np.diff(at), ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [path], "tokens": [writer.tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, file string, tokens long").write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a stored corpus: doc_id, start, n_tokens, ids.

    ``start`` counts all ids before the document in the whole corpus; ``ids``
    are its little-endian unsigned 32-bit ids, the end id included.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for doc_ids, lengths, ids in PlaneReader(row["file"]).documents():
                    ends = np.cumsum(lengths)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids, pa.int64()),
                            pa.array(start + ends - lengths),
                            pa.array(lengths),
                            binary_ids(ids, np.append(0, ends)),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    start += int(ends[-1])

    spread = files.repartitionByRange(max(1, files.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def binary_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Cut ids at ``bounds`` into little-endian binary values, without a copy per value."""
    offsets = (bounds * 4).astype(np.int32)
    data = np.ascontiguousarray(ids, "<u4")
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
