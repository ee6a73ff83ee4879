"""Groups the spelling variants of a corpus's words around their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one
into the other. All beginnings of words are the nodes of a trie, all endings
those of a reversed one, and each node has a number. A word that skips a
character is the pair of the nodes before and after it. Words that share such a
pair differ in that character alone, and a word that has the pair without a
skip is the one left when the character is deleted. So near words meet in an
equi-join of integer pairs, and never more of them than there are letters.

All tables here grow with the vocabulary and pack well in files, so they look
small enough to send to every task when they are not. Joins are therefore merge
joins by name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import new_folder

#: Runs of letters of the languages of western Europe, after A-Z became a-z.
LETTERS = "[a-zÀ-ÿ]+"
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Distinct words that a task counts before it passes them on.
_HELD = 500_000


def count_words(docs: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``fewest`` times or more in ``docs`` (text): word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, found = re.compile(LETTERS), Counter()

        def part() -> pa.RecordBatch:
            long = {w: n for w, n in found.items() if len(w) >= shortest}
            return pa.RecordBatch.from_pydict({"word": pa.array(long, pa.string()), "n": pa.array(long.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    found.update(m[0] for m in run.finditer(text.as_py().translate(_LOWER)))
                if len(found) > _HELD:
                    yield part()
                    found.clear()
        yield part()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _number_nodes(words: DataFrame, folder: str) -> DataFrame:
    """For each word the numbers of its beginnings and endings, by length and by start: id, before, after.

    Nodes that only one word passes through have no number, as nothing can meet there.
    """
    size, one = F.length("word"), F.lit(1)
    before = F.transform(F.sequence(one, size), lambda i: F.struct(F.lit(False).alias("end"), i.alias("at"), F.substr("word", one, i).alias("part")))
    after = F.transform(
        F.sequence(F.lit(0), size - 1), lambda i: F.struct(F.lit(True).alias("end"), i.alias("at"), F.substr("word", i + 1).alias("part"))
    )
    parts = words.select("id", F.inline(F.concat(before, after)))
    nodes = parts.groupBy("end", "part").agg(F.count(one).alias("words")).where("words > 1")
    # Stored, as the numbers depend on how the nodes are dealt out.
    nodes.select("end", "part", (F.monotonically_increasing_id() + 1).alias("node")).write.parquet(f"{folder}/nodes")
    joined = parts.join(words.sparkSession.read.parquet(f"{folder}/nodes").hint("merge"), ["end", "part"])
    entry = F.struct("at", "node")
    return joined.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.when(~F.col("end"), entry))).alias("before"),
        F.map_from_entries(F.collect_list(F.when(F.col("end"), entry))).alias("after"),
    )


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Near words of ``words`` (id, word, n): id, n_near, and ``best`` (less its n, id), the most frequent one.

    Ties go to the lowest id. Words without near ones are left out.
    """
    size = F.length("word")

    def pair(i: Column, skip: int) -> Column:
        letter, last = F.substr("word", i + 1, F.lit(1)), F.substr("word", i, F.lit(1))
        return F.struct(
            F.when(i == 0, F.lit(0).cast("long")).otherwise(F.col("before")[i]).alias("prefix"),
            F.when(i + skip == size, F.lit(0).cast("long")).otherwise(F.col("after")[i + skip]).alias("suffix"),
            F.lit(bool(skip)).alias("skip"),
            # Of equal letters in a row only the first counts as deleted, as all leave the same word.
            (F.lit(not skip) | (i == 0) | (letter != last)).alias("counts"),
        )

    skips = F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(i, 1))
    wholes = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, 0))
    pairs = words.join(_number_nodes(words, folder).hint("merge"), "id").select("id", "n", F.inline(F.concat(skips, wholes)))
    met = F.count(F.lit(1)).over(Window.partitionBy("prefix", "suffix"))
    pairs = pairs.where("prefix IS NOT NULL AND suffix IS NOT NULL").withColumn("met", met).where("met > 1")
    groups = pairs.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("id", "n", "skip", "counts")).alias("members"))

    def others(x: Column) -> Column:
        def near(y: Column) -> Column:
            replaced = x["skip"] & y["skip"] & (x["id"] != y["id"])
            return replaced | ((x["skip"] != y["skip"]) & x["counts"] & y["counts"])

        found = F.transform(F.filter("members", near), lambda y: F.struct((-y["n"]).alias("less_n"), y["id"].alias("id")))
        return F.struct(x["id"].alias("id"), F.size(found).alias("near"), F.array_min(found).alias("best"))

    found = groups.select(F.inline(F.transform("members", others))).where("near > 0")
    return found.groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame, longest: int, folder: str) -> DataFrame:
    """Follow ``forms`` (id, form) to their ends, in chains of up to ``longest`` steps: id, root.

    Each round doubles the steps that are taken at once.
    """
    spark = forms.sparkSession
    forms.select("id", F.col("form").alias("root")).write.parquet(f"{folder}/roots-0")
    found = spark.read.parquet(f"{folder}/roots-0")
    for round_ in range(1, math.ceil(math.log2(max(1, longest))) + 1):
        further = found.select(F.col("id").alias("root"), F.col("root").alias("next"))
        found = found.join(further.hint("merge"), "root", "left").select("id", F.coalesce("next", "root").alias("root"))
        found.write.parquet(f"{folder}/roots-{round_}")
        found = spark.read.parquet(f"{folder}/roots-{round_}")
    return found


def group_spellings(docs: DataFrame, shortest: int = 5, fewest: int = 3, ratio: int = 2) -> DataFrame:
    """Spelling variants in ``docs`` (text): word, form, root, n, n_near, form_n.

    Words are runs of letters in lower case (A-Z only), of ``shortest`` letters
    and ``fewest`` occurrences or more. A word's ``form`` is its most frequent
    near word (ties: the first in code-point order) if that occurs at least
    ``ratio`` times as often, else null; ``root`` is where the forms lead,
    the word itself if it has none. Null texts have no words, repeated rows
    count each, and an empty table gives no rows. Further columns are ignored.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "spelling")
    count_words(docs, shortest, fewest).write.parquet(f"{folder}/counts")
    # Numbered in code-point order, so that ties between words can be settled by number.
    ordered = spark.read.parquet(f"{folder}/counts").repartitionByRange("word").sortWithinPartitions("word")
    ordered.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best_n = -F.col("best.less_n")
    near = words.join(near_words(words, folder).hint("merge"), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(best_n >= ratio * F.col("n"), F.col("best.id")).alias("form_id"),
    )
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    # Every step multiplies the count, so chains are short.
    most = near.agg(F.max("n")).first()[0] or 1
    roots = _roots(near.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("form")), int(math.log(most, ratio)) + 1, folder)
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    ends = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")).hint("merge"), "root").select("id", "root_word")
    return near.join(forms.hint("merge"), "form_id", "left").join(ends.hint("merge"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
