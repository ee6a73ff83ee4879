"""Ready-made jobs over a folder of Parquet tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_pairs import decode_tokens, encode_texts, read_ranks
from strata.llm.decontamination import find_leaks
from strata.llm.language import label_documents, learn_languages
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality_rules import SPACE, judge
from strata.llm.repeats import cut_repeats
from strata.llm.storage import new_folder, ship_package
from strata.llm.token_planes import read_tokens, write_tokens
from strata.llm.toxicity import Decoder, character_model, held_out, learn_evidence, score_toxicity
from strata.llm.web_archive import payload_chunks, read_archives, write_archives
from strata.llm.web_text import extract_text


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, for jobs whose tasks need this package."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the whole corpus as planes of token ids, read it back, and sum up each document."""
    folder = new_folder(spark, "token-planes")
    write_tokens(table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    stored = read_tokens(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: How the byte-level tokenizers cut a text into words before they merge.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a multilingual byte-level vocabulary, decode it again, and sum up both."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = decode_tokens(encode_texts(table(spark, data_dir, "documents"), ranks, WORD_PATTERN), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of at most 2,048 token ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC records, read the archives back, and give one row per record."""
    folder = new_folder(spark, "web-archives")
    write_archives(payload_chunks(table(spark, data_dir, "pages")), folder)
    records = read_archives(spark, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    texts = extract_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from four fifths of the labels and score every document."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    decoder = Decoder(character_model(docs))
    evidence = learn_evidence(docs, labels.where(~held_out(F.col("doc_id"))), decoder)
    return score_toxicity(docs, decoder, evidence).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that occur earlier, and sum up what each document keeps."""
    left = cut_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    kept = F.sha2(F.regexp_replace(text, SPACE, " ").cast("binary"), 256)
    return left.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from four fifths of the documents and predict them for all."""
    docs = table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return label_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "mixed"
    )
