"""Packing documents into training sequences of fixed length, one pass, little padding.

Each task packs the documents it reads with the sum-of-squares rule of online
bin packing: a level array counts the open sequences at every fill level, and
a piece goes where the sum of the squared counts grows least. This keeps the
fill levels spread out, so that a partner of the right size is usually open.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.token_planes import binary_ids
from strata.llm.tokens import BATCH_BYTES, token_encoder
from strata.llm.words import small_batches


class LevelPacker:
    """Places pieces of at most ``capacity`` ids into sequences, online."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        #: Open sequences at each fill level; empty and full ones are not counted.
        self.level = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)
        self.sequences = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of this size, and the piece's offset there."""
        last = self.capacity - size
        # Growth of the sum of squares if the piece moves a sequence from level h to h + size.
        growth = 2 * (self.level[size:] - self.level[: last + 1]) + 2
        growth[self.level[: last + 1] == 0] = np.iinfo(np.int64).max
        growth[last] -= last > 0 and self.level[last] > 0  # a full sequence leaves the array
        growth[0] = 2 * self.level[size] + 1 if size < self.capacity else 0
        # Among equals the fullest sequence.
        at = last - int(np.argmin(growth[::-1]))
        if at:
            self.level[at] -= 1
            sequence = self.open[at].pop()
        else:
            sequence, self.sequences = self.sequences, self.sequences + 1
        if at + size < self.capacity:
            self.level[at + size] += 1
            self.open[at + size].append(sequence)
        return sequence, at


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    One row per piece: doc_id, start (ids of the document before the piece),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset within the sequence. A document is its ids and an end id; a longer
    one fills whole sequences and its remainder is packed with the others.
    Every id lies in exactly one piece. A null text is an empty document;
    repeated rows are packed once each; an empty table gives no rows; further
    columns are ignored. Nothing is shuffled: sequence ids carry the number of
    the input partition in their upper bits.
    """

    def pack(batches):
        packer = LevelPacker(capacity)
        base = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, BATCH_BYTES):
            if batch.num_rows == 0:
                continue
            ids, at = token_encoder(tokenizer, end_id).encode(batch.column("text"))
            total = np.diff(at)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, total[row] - start)
            placed = np.array([packer.place(n) for n in length.tolist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(start),
                    pa.array(length),
                    binary_ids(ids, np.append(0, np.cumsum(length))),
                    pa.array(total[row]),
                    pa.array(base + placed[:, 0]),
                    pa.array(placed[:, 1]),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
