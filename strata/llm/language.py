"""Languages of words and documents from a linear-chain conditional random field.

Every word has a score for each language, summed from the weights of its
features: the word itself, its beginnings and endings, and the n-grams inside.
Learned transitions tie neighbours together, and forward-backward gives each
word's probabilities within its text, so that texts that switch between
languages are labelled word by word. A document's language is the one with
most of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import BYTE_CODES, NOT_LETTER, Words, ragged, slices, small_batches, span_hashes, split_words

FEATURES = 1 << 18
UNKNOWN = "und"


def word_features(words: Words, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of ``some`` words, and the position in ``some`` that each belongs to."""
    codes = BYTE_CODES[words.data]
    start, end = words.start[some], words.end[some]
    length, index = end - start, np.arange(len(some))
    spans = [(start, end, index, 0)]
    for size in (1, 2, 3, 4):
        at = np.flatnonzero(length >= size)
        spans.append((start[at], start[at] + size, at, size))
        spans.append((end[at] - size, end[at], at, 10 + size))
    for size in (2, 3):
        number = np.maximum(0, length - size + 1)
        at = ragged(start, number)
        spans.append((at, at + size, np.repeat(index, number), 20 + size))
    found = [(span_hashes(codes, a, b) + np.uint64(kind * 0x9E3779B9)) % np.uint64(FEATURES) for a, b, _, kind in spans]
    return np.concatenate(found).astype(np.int64), np.concatenate([i for _, _, i, _ in spans])


def chain(emission: np.ndarray, step: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Forward messages along many texts end to end; ``fresh`` marks the first word of each.

    The words are laid out in rows that are advanced together, twice. First
    each row finds what it passes on for every state before it, which then
    gives the state that each row begins with; with those the messages follow.
    """
    n, k = emission.shape
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    padded = np.ones((rows * width, k), emission.dtype)
    padded[:n] = emission
    new = np.zeros(rows * width, bool)
    new[:n] = fresh
    padded, new = padded.reshape(rows, width, k), new.reshape(rows, width)

    def advance(state: np.ndarray, i: int) -> np.ndarray:
        moved = state @ step
        if new[:, i].any():
            moved = np.where(new[:, i, None, None], state.sum(2, keepdims=True), moved)
        moved *= padded[:, i, None, :]
        return moved / moved.sum((1, 2), keepdims=True)

    state = np.broadcast_to(np.eye(k, dtype=emission.dtype), (rows, k, k))
    for i in range(width):
        state = advance(state, i)
    entry = np.full((rows, 1, k), 1 / k, emission.dtype)
    for r in range(1, rows):
        passed = entry[r - 1] @ state[r - 1]
        entry[r] = passed / passed.sum()
    found = np.empty_like(padded)
    for i in range(width):
        entry = advance(entry, i)
        found[:, i] = entry[:, 0]
    return found.reshape(-1, k)[:n]


def messages(scores: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages of every word, and its probability of each language."""
    emission = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64) + 1e-12
    fresh, last = np.zeros(len(scores), bool), np.zeros(len(scores), bool)
    fresh[first[:-1][np.diff(first) > 0]] = True
    last[first[1:][np.diff(first) > 0] - 1] = True
    forward = chain(emission, step, fresh)
    backward = chain(emission[::-1], step.T, last[::-1])[::-1]
    found = forward * backward
    found /= emission
    found /= found.sum(1, keepdims=True)
    return forward, backward, found


def marginals(scores: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for every word, and the expected transitions within texts."""
    forward, backward, found = messages(scores, step, first)
    inner = np.ones(len(scores), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    pairs = np.flatnonzero(inner)
    joint = forward[pairs - 1][:, :, None] * step * backward[pairs][:, None, :]
    joint /= joint.sum((1, 2), keepdims=True)
    return found, joint.sum(0)


@dataclass
class LanguageModel:
    """Weights of the features and transitions between the languages."""

    languages: list[str]
    weights: np.ndarray
    step: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Score of every word for every language; equal words are scored once."""
        _, some, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        feature, word = word_features(words, some)
        columns = [np.bincount(word, self.weights[feature, i], len(some)) for i in range(len(self.languages))]
        return np.stack(columns, 1)[which]

    def label(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of the texts (runs of letters) and each one's language probabilities."""
        words = split_words(texts, True, NOT_LETTER)
        if len(words) == 0:
            return words, np.zeros((0, len(self.languages)))
        return words, messages(self.scores(words), self.step, words.first)[2]


def fit_languages(texts: list[str], langs: list[str], steps: int = 15, stretch: int = 30, rate: float = 0.3) -> LanguageModel:
    """Maximise the likelihood of words labelled with their text's language.

    Stretches of about ``stretch`` words are shuffled into texts that switch
    between languages, which is what the transitions are learned from.
    """
    languages = sorted(set(langs))
    words = split_words(pa.array(texts, pa.string()), True, NOT_LETTER)
    label = np.array([languages.index(x) for x in langs])[words.text_of()]
    cuts = np.arange(0, len(words), stretch)
    order = np.random.default_rng(2).permutation(len(cuts))
    size = np.minimum(stretch, len(words) - cuts)
    order = ragged(cuts[order], size[order])
    words = Words(words.data, words.start[order], words.end[order], np.append(np.arange(0, len(order), 10 * stretch), len(order)))
    label, k = label[order], len(languages)
    truth = np.eye(k)[label]
    _, some, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    feature, word = word_features(words, some)
    inner = np.ones(len(words), bool)
    inner[words.first[:-1]] = False
    pairs = np.flatnonzero(inner)
    seen = np.bincount(label[pairs - 1] * k + label[pairs], minlength=k * k).reshape(k, k)
    weights, squares = np.zeros((FEATURES, k)), np.full((FEATURES, k), 1e-6)
    step, step_squares = np.zeros((k, k)), np.full((k, k), 1e-6)
    for _ in range(steps):
        scores = np.stack([np.bincount(word, weights[feature, i], len(some)) for i in range(k)], 1)[which]
        found, expected = marginals(scores, np.exp(step), words.first)
        miss = truth - found
        for i in range(k):
            by_word = np.bincount(which, miss[:, i], len(some))
            slope = np.bincount(feature, by_word[word], FEATURES) / len(words) - 1e-6 * weights[:, i]
            squares[:, i] += slope**2
            weights[:, i] += rate * slope / np.sqrt(squares[:, i])
        slope = (seen - expected) / len(words) - 1e-4 * step
        step_squares += slope**2
        step += rate * slope / np.sqrt(step_squares)
    return LanguageModel(languages, weights.astype(np.float32), np.exp(step))


def learn_languages(docs: DataFrame, rows: int = 100, longest: int = 20_000) -> LanguageModel | None:
    """Fit on up to ``rows`` of ``docs`` (doc_id, text, lang) per language, drawn by a hash.

    So rare languages are learned as well. Rows with nulls, without a letter or
    of more than ``longest`` characters are not drawn. None if nothing is left.
    """
    able = docs.select("doc_id", "text", "lang").dropna().where(F.length("text") <= longest).where(F.col("text").rlike(r"\p{L}"))
    able = able.withColumn("drawn", F.xxhash64("doc_id", "text"))
    sizes = able.groupBy("lang").agg(F.approx_count_distinct("drawn").alias("size"))
    # Of a large language only about four times the rows, those of the lowest hashes, are ranked.
    share = F.col("drawn") / 2.0**64 + 0.5
    few = able.join(F.broadcast(sizes), "lang").where(share * F.col("size") <= 4 * rows + 100)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "doc_id", "text"))
    sample = few.withColumn("rank", rank).where(F.col("rank") <= rows).orderBy("drawn", "doc_id", "text").select("text", "lang").collect()
    return fit_languages([r.text for r in sample], [r.lang for r in sample]) if sample else None


def label_documents(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of ``docs`` (doc_id, text): doc_id, lang_pred, score, mixed.

    ``score`` is the share of the text's words in that language and ``mixed``
    that of the next one. Texts that are null or have no letter are ``und``
    with score 0, as are all texts without a model. Ties go to the first
    language by name. Repeated rows agree; an empty table gives no rows;
    further columns are ignored. A text of over 2 MB is labelled in parts of
    that size, whose neighbouring words do not see each other.
    """

    def label(batches):
        for batch in small_batches(batches):
            share, size = np.zeros((batch.num_rows, len(model.languages))), np.zeros(batch.num_rows)
            for texts, rows in slices(batch.column("text")):
                words, found = model.label(texts)
                text = rows[words.text_of()]
                size += np.bincount(text, minlength=batch.num_rows)
                share += np.stack([np.bincount(text, found[:, i], batch.num_rows) for i in range(found.shape[1])], 1)
            share /= np.maximum(1, size)[:, None]
            ranked = np.sort(np.append(share, np.zeros((len(share), 1)), 1), 1)
            names = pa.array(model.languages).take(pa.array(share.argmax(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names, pa.array(np.minimum(ranked[:, -1], 1)), pa.array(ranked[:, -2]), batch.column("lettered")],
                ["doc_id", "lang_pred", "score", "mixed", "lettered"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("mixed"))
    labelled = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        label, "doc_id long, lang_pred string, score double, mixed double, lettered boolean"
    )
    return labelled.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        *(F.when(F.col("lettered"), F.col(c)).otherwise(0.0).alias(c) for c in ("score", "mixed")),
    )
