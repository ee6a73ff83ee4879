"""Raw documents to packed training sequences, stage by stage.

Each stage reads what its predecessor stored: quality rules, near-duplicate
removal, removal of repeated passages, benchmark decontamination, packing.

In every stage a null text counts as empty, rows with equal or null doc_id are
judged together (one that stays keeps the others), a table without rows stays
empty, and further columns pass unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_leaks
from strata.llm.jobs import table, tokenizer_file
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality_rules import judge
from strata.llm.repeats import cut_repeats
from strata.llm.storage import new_folder, ship_package


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return judge(rows).where("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ship_package(spark)
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go."""
    ship_package(spark)
    others = F.struct(*[c for c in docs.columns if c != "text"])
    left = cut_repeats(docs.select("doc_id", "text", others.alias("row"))).where("n_words > n_removed")
    now = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[(now[c] if c in now else F.col("row")[c]).alias(c) for c in docs.columns])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 2,048 ids."""
    ship_package(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each result before the next stage reads it."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
