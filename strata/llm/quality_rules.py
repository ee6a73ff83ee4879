"""Quality rules for documents as one Spark projection.

Counts of words, symbols, lines and repetitions are built-in expressions; a
table of thresholds over their ratios becomes one boolean column. No Python
runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "the of and to in a is that it for was on are with as be at from by this "
    "der die das und in zu den ist nicht von mit sich des auf für als "
    "de la que el en y los del se las por un con no una su para "
    "le les et des du est dans au pour sur par une qui pas ne"
).split()

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """Keep documents whose ratio of two counts lies within these bounds."""

    over: str
    under: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        ratio = F.col(self.over) / F.greatest(F.col(self.under), F.lit(1))
        low = [] if self.low is None else [ratio >= self.low]
        high = [] if self.high is None else [ratio <= self.high]
        return reduce(and_, low + high, F.lit(True))


RULES = (
    Rule("word_chars", "n_words", low=2.0, high=16.0),  # mean word length
    Rule("n_symbols", "n_words", high=0.3),
    Rule("n_stop_words", "n_words", low=0.02),
    Rule("n_dup_lines", "n_lines", high=0.4),
    Rule("n_repeat_words", "n_words", high=0.5),
)


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts behind the rules, beside all columns of ``docs``.

    Adds n_words, word_chars, n_symbols, n_stop_words, n_lines (those with a
    word), n_dup_lines (equal to an earlier line) and n_repeat_words (words in
    3-word windows that the text has more than once). A null text counts as
    empty. Columns of these names are replaced.
    """
    stop = sorted({w for s in STOP_WORDS for w in (s, s.capitalize())})
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    counted = docs.withColumns({
        "_words": words,
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != ""),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(stop))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # A hash of each 3-word window.
        "_windows": F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)),
        ),
    })
    # Window hashes whose low bits give way to the position: sorting brings equal windows together.
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("_windows")))) - 1

    def same(x: Column, y: Column) -> Column:
        def window(key: Column) -> Column:
            return F.get("_windows", key.bitwiseAND(F.col("_place")).cast("int"))

        return F.coalesce(x.bitwiseXOR(y).between(0, F.col("_place")) & (window(x) == window(y)), F.lit(False))

    counted = (
        counted.withColumn("_place", place)
        .withColumn("_keys", F.sort_array(F.transform(
            "_windows", lambda h, i: h.bitwiseAND(F.bitwise_not(F.col("_place"))).bitwiseOR(i.cast("long")),
        )))
        .withColumn("_found", F.sort_array(F.transform(
            F.filter("_keys", lambda k, j: same(k, F.get("_keys", j + 1)) | same(k, F.get("_keys", j - 1))),
            lambda k: k.bitwiseAND(F.col("_place")).cast("int"),
        )))
        .withColumn("n_repeat_words", F.aggregate(
            F.transform("_found", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("_found", j + 1), p + 3) - p)),
            F.lit(0).cast("long"), lambda total, n: total + n,
        ))
    )
    # Passing through a generator keeps filters on the counts from computing them again.
    return counted.select(*(c for c in docs.columns if c not in COUNTS), F.inline(F.array(F.struct(*COUNTS))))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 50) -> DataFrame:
    """``text_counts`` with ``base_failed`` and ``kept``.

    The base rule rejects documents of fewer than ``least_words`` words or with
    more than half of their words in repeated windows; ``kept`` also needs all
    of ``rules``. Every row is judged by itself, so repeated rows agree and an
    empty table gives no rows.
    """
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passed = reduce(and_, (rule.passes() for rule in rules), ~F.col("base_failed"))
    return text_counts(docs).withColumn("base_failed", base).withColumn("kept", passed)
