"""Every stage of the pipeline on odd rows, and the ready-made jobs on small tables."""

import random
import zlib

import corpus_pipeline
import numpy as np
import pytest
from strata.llm import jobs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string, row int, none int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents of which some are junk, copies, quote a passage, or hold a benchmark item."""
    draw = random.Random(8)
    vocabulary = ["the", "of", "and", "to", "in", *("".join(draw.choices("abdeginorst", k=draw.randint(2, 9))) for _ in range(3000))]

    def words(n):
        return " ".join(draw.choices(vocabulary, [400] * 5 + [1] * 3000, k=n))

    item, passage = words(30), words(60)
    texts = {i: f"{words(80)}.\n{words(80)}." for i in range(40)}
    texts |= {100: texts[0], 101: f"{texts[1]} more", 102: f"{words(90)} {item} {words(90)}", 103: "junk", 104: None, 105: ""}
    texts |= {i: f"{words(90)} {passage} {words(90)}" for i in (110, 111)}
    rows = [(i, t, "en", None, len(t or ""), "own", "own", 7, None) for i, t in texts.items()]
    rows += [rows[3], (None, texts[4] + words(99), None, "x", 1, None, None, None, None)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "u", "<p>one</p>"), (2, "u", "<article><p>" + "two words " * 40 + "</p></article>"), (3, None, None)]
    pages.append((4, "u", pages[1][2]))
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return str(path)


def test_stages_keep_columns_and_act_on_their_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        rows = docs.collect()
        assert {r.n_words for r in rows} <= {"own", None} and {r.row for r in rows} <= {7, None}
        ids.append({r.doc_id for r in rows})
    good, single, cut, clean = ids
    assert not good & {103, 104, 105} and {0, 100, 102, 110, None} <= good
    assert good - single == {100, 101}
    assert cut == single
    texts = {r.doc_id: len(r.text.split()) for r in rows}
    assert texts[110] == 240 and texts[111] == 180
    assert cut - clean == {102}


def test_stages_of_no_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).isEmpty() for _, stage in corpus_pipeline.STAGES)


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert len({p.doc_id for p in pieces}) == 43  # 40 texts, both with the passage, and the one without an id
    assert {p.length for p in pieces} and all(p.offset + p.length <= 2048 for p in pieces)


def test_jobs_sum_up_what_their_operators_return(spark, folder):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id IS NOT NULL").collect()}
    tokens = jobs.token_files(spark, folder).where("doc_id = 105").first()
    assert (tokens.n_tokens, tokens.ids_crc32) == (1, zlib.crc32(np.array([2], "<u4").tobytes()))
    pieces = jobs.packed_sequences(spark, folder).where("doc_id = 104").first()
    assert (pieces.length, pieces.doc_tokens, pieces.ids_crc32) == (1, 1, zlib.crc32(np.array([1], "<u4").tobytes()))
    assert {r.page_id: (r.n_chars, len(r.text)) for r in jobs.page_texts(spark, folder).collect()}[2] == (399, 399)
    assert {r.page_id: r.refers_to for r in jobs.web_archives(spark, folder).collect()} == {1: None, 2: None, 3: None, 4: 2}
    languages = jobs.document_languages(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in languages if r.doc_id is not None)
    assert {r.lang_pred for r in languages if r.doc_id in (104, 105)} == {"und"}
    passages = {r.doc_id: r for r in jobs.repeated_passages(spark, folder).collect()}
    assert passages[111].n_removed == 60 and passages[100].n_removed == len(docs[100].text.split())
    assert {r.doc_id for r in jobs.benchmark_leaks(spark, folder).collect()} == {102}
    assert jobs.byte_pair_tokens(spark, folder).count() == jobs.quality_verdicts(spark, folder).count() == len(docs) + 2
