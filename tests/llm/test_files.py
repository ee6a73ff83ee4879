"""Operators that write files: exact round trips, packing, and page texts."""

import hashlib
import os
import random
import time
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from strata.llm.packing import LevelPacker, pack_documents
from strata.llm.storage import new_folder
from strata.llm.token_planes import from_planes, read_tokens, to_planes, write_tokens
from strata.llm.tokens import TokenEncoder
from strata.llm.web_archive import payload_chunks, read_archives, write_archives
from strata.llm.web_text import extract_text, main_text
from tokenizers import Tokenizer

ODD = ["a\n\n b  c", " \n", "x   y", "it's 'll  \t\tq\r\n\r\nw ", "<|endoftext|> a", "Σς ẞ  ", "trail   "]


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for n in (0, 1, 7, 8, 1001):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert (from_planes(to_planes(ids, bits), n, bits) == ids).all()


def expected_ids(rows, path, end_id):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in rows}


def test_token_files_round_trip(spark, corpus, prose, tokenizers_dir):
    rows = [*prose, *enumerate(ODD, start=500)]
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    expected, folder = expected_ids(rows, path, 2), new_folder(spark, "test")
    write_tokens(corpus(rows), folder, path, end_id=2, block_ids=1000)
    found = {r.doc_id: r for r in read_tokens(spark, folder).collect()}
    start = 0
    for doc_id in sorted(expected):
        ids = np.frombuffer(bytes(found[doc_id].ids), "<u4").tolist()
        assert (found[doc_id].start, found[doc_id].n_tokens, ids) == (start, len(ids), expected[doc_id])
        start += len(ids)


def test_a_batch_of_texts_is_encoded_like_each_alone(tokenizers_dir):
    draw = random.Random(6)
    texts = ["".join(draw.choices("ab's  \n\t\r1é.\u2003", k=draw.randint(0, 12))) + draw.choice(["", " ", "\n\n", " \t "]) for _ in range(4000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizers_dir, name)
        ids, at = TokenEncoder(path, 9).encode(pa.array(texts))
        expected = expected_ids(enumerate(texts), path, 9)
        assert [ids[a:b].tolist() for a, b in pairwise(at)] == [expected[i] for i in range(len(texts))]


def test_token_files_of_no_rows(spark, corpus, tokenizers_dir):
    folder = new_folder(spark, "test")
    write_tokens(corpus([]), folder, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), end_id=2)
    assert read_tokens(spark, folder).count() == 0


def test_packing_keeps_every_id_once(corpus, prose, tokenizers_dir):
    rows = [*prose, *enumerate(ODD, start=500)]
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    pieces = pack_documents(corpus(rows), path, end_id=1, capacity=256).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append((p.start, np.frombuffer(bytes(p.ids), "<u4").tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in documents.items()} == expected_ids(rows, path, 1)
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256


def test_packer_follows_the_sum_of_squares():
    packer, draw, used = LevelPacker(50), np.random.default_rng(1), 0
    for size in draw.integers(1, 51, 3000).tolist():
        level = packer.level.copy()
        options = {}
        for at in range(51 - size):
            if at == 0 or level[at]:
                after = level.copy()
                after[at] -= at > 0
                after[at + size] += at + size < 50
                options[at] = int((after**2).sum())
        _, at = packer.place(size)
        assert options[at] == min(options.values())
        used += size
    assert used / (50 * packer.sequences) > 0.97


def test_archives_round_trip(spark, corpus):
    long, short = "<p>" + "héllo " * 3000 + "</p>", "<p>tiny</p>"
    rows = [(5, "http://a/5", long), (3, "http://a/3 x\r\n", long), (9, None, long), (1, "u", short), (2, "u", short), (4, "u", None), (6, "u", ""), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_folder(spark, "test")
    write_archives(payload_chunks(pages, chunk_bytes=1000), folder)
    chunks = read_archives(spark, folder, chunk_bytes=700).collect()
    for page_id, _, html in rows:
        own = sorted((c for c in chunks if c.page_id == page_id), key=lambda c: c.chunk)
        payload, last = (html or "").encode(), own[-1]
        assert [c.is_last for c in own] == [False] * (len(own) - 1) + [True]
        assert (last.payload_bytes, last.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if page_id in (5, 9):
            assert (last.record_type, last.refers_to) == ("revisit", 3)
        else:
            assert (last.record_type, last.refers_to) == ("response", None)
            assert b"".join(bytes(c.data) for c in own) == payload
    assert read_archives(spark, folder, payloads=False).count() == len(rows)


def test_main_text_leaves_out_the_rest():
    """An invented page with everything that is not its article."""
    body = "Long first paragraph of the article with many words in it. " * 4
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><div id=content><h2>Title &amp; more</h2><p>{body}<p>Short.
    <script>var x = "</p>";</script><p>Last   <b>bold</b>&nbsp;line<br>goes on</div>
    <div class="sidebar"><p>{body}</p></div><section id="comments"><p>{body}</p></section>
    <form><p>Name</p></form><footer>&copy; 2020</footer>"""
    assert main_text(page) == "\n".join(["Title & more", body.strip(), "Short.", "Last bold line goes on"])
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""
    assert main_text("just text") == "just text"


@pytest.mark.parametrize(
    "page",
    [
        "<main><article><h1>Title</h1><div>{0}</div></article></main>",
        "<article><p>Title</p><ul><li>{0}</li></ul><p>The end.</p></article>",
        "<body><div><a href='/'>Home</a></div><div>Log</div><div><h1>Title</h1><div>{0}</div></div></body>",
        "<div><p>Title</p><section>{0}</section><p>The end.</p></div>",
    ],
)
def test_main_text_keeps_what_surrounds_its_largest_part(page):
    body = "<p>" + "Many words of a long and quiet paragraph stand here. " * 8 + "</p>"
    lines = main_text(page.format(body * 4)).split("\n")
    assert lines[0] == "Title" and len(lines) == 5 + ("The end." in page)
    assert "The end." not in page or lines[-1] == "The end."


def test_extract_text_keeps_rows(spark, corpus):
    pages = spark.createDataFrame([(1, "u", "<p>x</p>"), (1, "u", None)], "page_id long, url string, html string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "x"]
    assert extract_text(pages.limit(0)).count() == 0


ARTICLE = "<h1>Title</h1>" + "".join(f"<p>{'words of an article ' * 12}{i}.</p>" for i in range(6))
AROUND = '<div class="sidebar"><a href="x">A link</a></div><div id="comments"><div class="comment"><p>' + "A reader said so. " * 30 + "</p></div></div>"


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div class="post comments-open"', 'form action="x"', "div"])
def test_an_article_survives_its_wrapper(wrapper):
    page = f"<html><body><nav>Menu</nav><{wrapper}>{ARTICLE}{AROUND}</{wrapper.split()[0]}><footer>End</footer></body></html>"
    lines = main_text(page).split("\n")
    assert lines == ["Title", *(f"{'words of an article ' * 12}{i}." for i in range(6))]


def test_a_page_of_a_form_alone_has_no_article():
    assert main_text("<body><form><h2>Log in</h2><p>Name and password</p></form></body>") == ""


@pytest.mark.parametrize("part", ["<div>", "<b>", '<div class="ad">', "<p><b>", "</i>", "<b></i>"])
def test_unclosed_tags_take_time_in_proportion(part):
    def seconds(n):
        start = time.thread_time()
        main_text(part * n + "text")
        return time.thread_time() - start

    assert seconds(80_000) < 10 * seconds(20_000) + 0.5
