"""Words of many texts at once, as numpy arrays over an Arrow batch.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return. All of these are single bytes in UTF-8, so words are
found on the bytes of a whole Arrow batch without a Python step per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier of the polynomial hashes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# A fixed random 64-bit number for each byte value.
BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, 9, 10, 11, 12, 13]] = True

# Everything but letters: ASCII letters, and all bytes of characters beyond ASCII, make up words.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more for the end).

    Null texts have no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def small_batches(batches: Iterable[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches with a ``text`` column into ones of about ``size`` bytes of text, or a single text.

    The numpy arrays made from a batch take several times its size.
    """
    for batch in batches:
        at = text_bytes(batch.column("text"))[1]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def slices(texts: pa.Array, size: int = 2 << 20) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts of a batch in parts of about ``size`` bytes, with the row of each.

    Only a text that is longer than that is cut, after a character that is no letter.
    """
    data, at = text_bytes(texts)
    if len(data) <= 2 * size:
        yield texts, np.arange(len(texts))
        return
    for row, (start, end) in enumerate(pairwise(at.tolist())):
        while end - start > size:
            breaks = np.flatnonzero(NOT_LETTER[data[start : start + size]])
            # Within one endless word, before the first byte of a character.
            cut = start + (int(breaks[-1]) + 1 if len(breaks) else size)
            while data[cut] & 0xC0 == 0x80:
                cut -= 1
            yield pa.array([data[start:cut].tobytes().decode()]), np.array([row])
            start = cut
        yield pa.array([data[start:end].tobytes().decode()]), np.array([row])


@dataclass
class Words:
    """Words of a batch of texts: byte positions, and the number of the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """For each word the row number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(BYTE_CODES[self.data], self.start, self.end)


def split_words(texts: pa.Array, lower_ascii: bool = False, separator: np.ndarray = SEPARATOR) -> Words:
    """Find the words of all texts of a batch; optionally with A-Z turned into a-z.

    ``separator`` tells for each byte value whether it stands between words.
    """
    data, at = text_bytes(texts)
    if lower_ascii:
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    inside = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for each pair of bounds.

    The hash of a span is a polynomial in the codes, read off one running sum;
    equal spans have equal hashes wherever they stand.
    """
    n = len(codes)
    if n == 0 or len(start) == 0:
        return np.zeros(len(start), np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, n), out=sums[1:])
    found = (sums[end] - sums[start]) * powers(_INVERSE, n)[start]
    return mix(found + (end - start).astype(np.uint64))


_POWERS: dict[int, np.ndarray] = {}
#: Longer tables are made anew for a very long text and freed with it.
_KEPT_POWERS = 1 << 21


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(10, (n - 1).bit_length())
        have = np.ones(1, np.uint64)
        while len(have) < size:
            have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
        if size <= _KEPT_POWERS:
            _POWERS[base] = have
    return have[:n]


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` for ``length[i]`` steps, for every i, end to end."""
    total = int(length.sum())
    before = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - before, length)
