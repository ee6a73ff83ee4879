"""Toxicity scores that see through leetspeak, spacing and repetition.

Disguised words are treated as the output of a noisy channel. A character
trigram model, counted over the whole corpus, and a lattice of possible
originals for every written character are decoded with Viterbi; the restored
words are then scored like all others, by how surely labelled documents that
have a word or word beginning are toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import BYTE_CODES, NOT_LETTER, Words, small_batches, span_hashes, split_words

# What a written character may stand for, besides itself.
LEET = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
# Characters that may stand between the letters of one word.
BETWEEN = " ._*-"

# Characters of the model: a-z are 0 to 25, any other letter, and the gap between words.
OTHER, GAP, SIZE = 26, 27, 28
_SYMBOL = np.full(256, GAP)
_SYMBOL[97:123] = range(26)
_SYMBOL[65:91] = range(26)
_SYMBOL[192:] = OTHER  # the first byte of a longer character; the others are dropped

_LEET_BYTE = np.isin(np.arange(256), [ord(c) for c in LEET])
_BETWEEN_BYTE = np.isin(np.arange(256), [ord(c) for c in BETWEEN[1:]])
# More of the same character than any plain word has.
RUN = re.compile(r"(.)\1{2,}", re.DOTALL)
# Letters and digits that can stand alone for a letter: the first byte of each.
_ALONE_BYTE = np.isin(np.arange(256), [*range(97, 123), *range(192, 256), *(ord(c) for c in LEET if c.isdigit())])
# Most letters of a word that is put together over a likely word boundary.
LONGEST = 40
# Word beginnings that count as features, in bytes.
BEGINNINGS = (4, 5, 6, 7, 8, 9)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each character after two others, from all texts of ``docs``."""

    def count(batches):
        total = np.zeros(SIZE**3, np.int64)
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            symbols = _SYMBOL[words.data[(words.data < 128) | (words.data >= 192)]]
            symbols = np.concatenate([[GAP, GAP], symbols, [GAP, GAP]])
            symbols = symbols[np.append(True, (symbols[1:] != GAP) | (symbols[:-1] != GAP))]
            symbols = np.concatenate([[GAP], symbols])
            total += np.bincount(symbols[:-2] * SIZE**2 + symbols[1:-1] * SIZE + symbols[2:], minlength=SIZE**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    counts = np.full(SIZE**3, 0.1)
    # At most SIZE ** 3 rows, whatever the size of the corpus.
    for gram, n in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] += n
    counts = counts.reshape(SIZE, SIZE, SIZE)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Decoder:
    """Restores disguised words under a character model."""

    def __init__(self, model: np.ndarray, swap: float = -1.0, drop: float = -0.5, cut: float = -5.0):
        self.model, self.swap, self.drop, self.cut = model.tolist(), swap, drop, cut
        self.known: dict[str, str] = {}

    def restore(self, written: str) -> str:
        """The plain spelling as a single word."""
        return self.decode(RUN.sub(r"\1\1", written)).replace(" ", "")

    def words(self, written: str) -> str:
        """All words that ``written`` may hide, remembering up to 65,536 answers.

        Longer runs of a character are cut to two first.
        """
        written = RUN.sub(r"\1\1", written)
        found = self.known.get(written)
        if found is None:
            found = " ".join(self.possible_words(self.decode(written).split(" ")))
            if len(self.known) < 1 << 16:
                self.known[written] = found
        return found

    def possible_words(self, parts: list[str]) -> list[str]:
        """Words made of neighbouring ``parts``, whose separators may stand within or between words.

        A word may begin or end where that is not much less likely than going
        on. Words that run over such a place have up to ``LONGEST`` letters.
        """
        plain = "".join(parts)
        codes = [GAP, GAP, *(ord(c) - 97 if "a" <= c <= "z" else OTHER for c in plain), GAP]
        model, cuts, at = self.model, [0], 0
        for part in parts[:-1]:
            at += len(part)
            a, b, c, d = codes[at : at + 4]
            between = model[a][b][GAP] + model[b][GAP][c] + model[GAP][c][d]
            if between - model[a][b][c] - model[b][c][d] >= self.cut:
                cuts.append(at)
        cuts.append(len(plain))
        found = []
        for i, begin in enumerate(cuts[:-1]):
            for j in range(i + 1, len(cuts)):
                if j > i + 1 and cuts[j] - begin > LONGEST:
                    break
                found.append(plain[begin : cuts[j]])
        return found

    def decode(self, written: str) -> str:
        """The likeliest plain letters (Viterbi over the last two characters), with spaces for separators."""
        # Texts are chains of (text before, character), so that long ones are not copied at every step.
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(GAP, GAP): (0.0, None)}
        before = ""
        for char in written:
            options = [(c, self.swap) for c in LEET.get(char, "")]
            if char.isalpha():
                options.append((char, 0.0))
            step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, text) in best.items():
                if not char.isalnum():  # the next character may begin a word
                    value, state = (score, (a, b)) if b == GAP else (score + self.model[a][b][GAP], (b, GAP))
                    if value > step.get(state, (-np.inf, None))[0]:
                        step[state] = value, text if not text or text[1] == " " else (text, " ")
                if not options or char == before:  # a separator or a repetition may go
                    gone = score + (self.drop if options else 0.0)
                    if gone > step.get((a, b), (-np.inf, None))[0]:
                        step[a, b] = gone, text if options or not text or text[1] == " " else (text, " ")
                for c, cost in options:
                    symbol = ord(c) - 97 if "a" <= c <= "z" else OTHER
                    value = score + cost + self.model[a][b][symbol]
                    if value > step.get((b, symbol), (-np.inf, None))[0]:
                        step[b, symbol] = value, (text, c)
            best, before = step, char
        ends = ((score + (self.model[a][b][GAP] if b != GAP else 0.0), text) for (a, b), (score, text) in best.items())
        _, text = max(ends, key=lambda x: x[0])
        plain = []
        while text:
            text, c = text
            plain.append(c)
        return "".join(reversed(plain)).rstrip()


def disguised(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Stretches of the texts that may hide a word.

    The different ones in lower case; then for each place where one stands, its
    number and the row.
    """
    words = split_words(texts, lower_ascii=True)
    data, n = words.data, len(words.data)
    if n < 3:
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter, leet, between = ~NOT_LETTER[data], _LEET_BYTE[data], _BETWEEN_BYTE[data]
    written = letter | leet
    mark = np.zeros(n, bool)
    mark[1:] |= written[1:] & written[:-1] & (leet[1:] | leet[:-1])  # 1diot, idio7
    mark[1:] |= letter[1:] & (data[1:] == data[:-1])  # idioot
    mark[3:] |= (data[3:] == data[1:-2]) & (data[2:-1] == data[:-3]) & (data[:-3] >= 192)  # the same beyond ASCII
    mark[1:-1] |= written[:-2] & between[1:-1] & (written | between)[2:]  # i.d.i.o.t
    at = np.searchsorted(words.start, np.flatnonzero(mark), "right") - 1
    at = np.unique(at[(at >= 0)])
    first, last = at, at
    # Three or more words of one letter in a row, with or without punctuation: i d i o t!
    row = words.text_of()
    before = np.append(0, np.cumsum(_ALONE_BYTE[data]))
    single = before[words.end] - before[words.start] == 1
    single |= (words.end - words.start == 1) & leet[words.start]
    joined = single[1:] & single[:-1] & (row[1:] == row[:-1])
    edges = np.diff(np.concatenate([[0], joined.astype(np.int8), [0]]))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = end - begin >= 2
    first, last = np.concatenate([first, begin[long]]), np.concatenate([last, end[long]])
    raw = data.tobytes()
    start, end = words.start[first], words.end[last]
    _, some, which = np.unique(span_hashes(BYTE_CODES[data], start, end), return_index=True, return_inverse=True)
    found = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[some], end[some], strict=True)]
    return found, which, row[first]


def features(texts: pa.Array, decoder: Decoder) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, written or restored, and the row of each."""
    hidden, which, rows = disguised(texts)
    plain = pa.array([decoder.words(w) for w in hidden], pa.string()).take(pa.array(which))
    parts = []
    for words, row_of in ((split_words(texts, True, NOT_LETTER), None), (split_words(plain, True, NOT_LETTER), rows)):
        row = words.text_of() if row_of is None else row_of[words.text_of()]
        parts += word_features(words, row)
    return np.concatenate([h for h, _ in parts]), np.concatenate([r for _, r in parts])


def word_features(words: Words, row: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    codes, length = BYTE_CODES[words.data], words.end - words.start
    found = [(span_hashes(codes, words.start, words.end), row)]
    for size in BEGINNINGS:
        long = np.flatnonzero(length > size)
        start = words.start[long]
        found.append((span_hashes(codes, start, start + size) ^ np.uint64(size), row[long]))
    return found


def once_per_text(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs without repetitions."""
    order = np.lexsort((rows, hashes))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
    return hashes[new], rows[new]


@dataclass
class Evidence:
    """Features in ascending order, and the weight of each for a document being toxic."""

    hashes: np.ndarray
    weight: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.hashes >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are known, as positions there and here."""
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[some]), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == hashes[some] if len(self.hashes) else np.zeros(0, bool)
        return some[known], at[known]


def learn_evidence(
    docs: DataFrame, labels: DataFrame, decoder: Decoder, rows: int = 20_000, share: float = 0.005, z: float = 2.5
) -> Evidence:
    """Learn from up to ``rows`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); rows with nulls are skipped. A
    feature counts if at least five toxic documents, and a ``share`` of them,
    have it. Its weight rises with the log odds of the lower bound (``z``
    deviations) of the share of toxic documents among those that have it.
    """
    chosen = labels.dropna(subset=["doc_id", "toxic"]).dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "toxic")
    # At most ``rows`` pairs of numbers are sent to the executors.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count_toxic(batches):
        for batch in small_batches(batches):
            hashes, _ = once_per_text(*features(batch.column("text"), decoder))
            found, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["feature", "n"])

    n_toxic = chosen.where("toxic = 1").count()
    least = max(5, share * n_toxic)
    toxic = sample.where("toxic = 1").mapInArrow(count_toxic, "feature long, n long").groupBy("feature")
    # A document has a bounded number of features on average, so at most that number / share remain.
    found = toxic.agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
    hashes = found.column("feature").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    known = Evidence(hashes[order], found.column("n").to_numpy()[order].astype(float))

    def count_clean(batches):
        total = np.zeros(len(known.hashes), np.int64)
        for batch in small_batches(batches):
            hashes, rows = features(batch.column("text"), decoder)
            at, which = known.find(hashes)
            which, _ = once_per_text(which, rows[at])
            total += np.bincount(which, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["feature", "n"])

    clean = np.zeros(len(known.hashes))
    counted = sample.where("toxic = 0").mapInArrow(count_clean, "feature long, n long").groupBy("feature").agg(F.sum("n"))
    for feature, n in counted.collect():
        clean[feature] = n
    n = known.weight + clean
    p = known.weight / np.maximum(n, 1)
    low = (p + z * z / (2 * n) - z * np.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) if len(n) else p
    keep = low > 0.3
    return Evidence(known.hashes[keep], np.log(low[keep] / (1 - low[keep])) + 1)


def score_toxicity(docs: DataFrame, decoder: Decoder, evidence: Evidence, even: float = 5.0) -> DataFrame:
    """Score ``docs`` (doc_id, text) between 0 and 1: doc_id, score.

    The score grows with the summed weight of the evidence in the text and is
    0.5 where that is ``even``; without evidence, as in null or empty texts, it
    is 0. Repeated rows are scored alike; an empty table gives no rows; further
    columns are ignored.
    """

    def score(batches):
        for batch in small_batches(batches):
            hashes, rows = features(batch.column("text"), decoder)
            at, which = evidence.find(hashes)
            which, row = once_per_text(which, rows[at])
            total = np.bincount(row, evidence.weight[which], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total / (total + even))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
