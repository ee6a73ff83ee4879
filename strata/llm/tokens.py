"""Token ids of many texts at once, with a stored tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.words import SEPARATOR, ragged, text_bytes

# White space beyond ASCII, which a tokenizer may join with a space before it.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

_PORTION = 8192
#: Bytes of text to encode at a time; the arrays made on the way take many times as much.
BATCH_BYTES = 4 << 20


class TokenEncoder:
    """Encodes Arrow batches of texts, each distinct piece of text only once.

    Texts are cut before the white space character that stands before a word
    and at the start of longer white space. Byte-pair tokenizers with a
    GPT-style split pattern never merge across those places, so the ids of the
    pieces, put end to end, are the ids of the text. Texts with wide white
    space, where that need not hold, are encoded whole. ``keep`` bounds the
    pieces remembered between batches.
    """

    def __init__(self, path: str, end_id: int, keep: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.end = array("I", [end_id]).tobytes()
        self.keep = keep
        self.known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        # In portions: an encoding takes many times the memory of its ids.
        found = []
        for i in range(0, len(pieces), _PORTION):
            encoded = self.tokenizer.encode_batch_fast(pieces[i : i + _PORTION], add_special_tokens=False)
            found.extend(array("I", e.ids).tobytes() for e in encoded)
        return found

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        known = self.known
        found = list(map(known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, self._encode([pieces[i] for i in missing]), strict=True):
            found[i] = ids
            if len(known) < self.keep:
                known[pieces[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch, an end id after each text, and where each text's ids start.

        A null text counts as empty and has only its end id.
        """
        data, at = text_bytes(texts)
        n = len(at) - 1
        blank = SEPARATOR[data]
        after, before = np.ones(len(data), bool), np.ones(len(data), bool)
        after[:-1] = blank[1:]
        before[1:] = blank[:-1]
        after[at[1:][at[1:] > 0] - 1] = True  # what follows a text is another one
        cut = blank & (~after | ~before)
        cut[at[:-1][at[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        ids = [*self._lookup(coded.dictionary.to_pylist()), self.end]
        first = np.searchsorted(starts, at)
        # The pieces of each text, then the end id.
        order = np.insert(coded.indices.to_numpy(), first[1:], len(ids) - 1)
        text_first = first + np.arange(n + 1)
        whole = [i for i, t in enumerate(texts.to_pylist()) if t and not t.isascii() and _WIDE_SPACE.search(t)]
        if whole:
            keep = np.ones(len(order), bool)
            replaced = self._encode([texts[i].as_py() for i in whole])
            for i, text_ids in zip(whole, replaced, strict=True):
                order[text_first[i]] = len(ids)
                keep[text_first[i] + 1 : text_first[i + 1] - 1] = False
                ids.append(text_ids)
            text_first = np.concatenate([[0], np.cumsum(keep)])[text_first]
            order = order[keep]
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        joined = np.frombuffer(b"".join(ids), np.uint32)
        out = joined[ragged((np.cumsum(length) - length)[order], length[order])]
        return out, np.concatenate([[0], np.cumsum(length[order])])[text_first]


@lru_cache(maxsize=2)
def token_encoder(path: str, end_id: int) -> TokenEncoder:
    """One encoder per worker process, so that later tasks reuse what earlier ones encoded."""
    return TokenEncoder(path, end_id)
