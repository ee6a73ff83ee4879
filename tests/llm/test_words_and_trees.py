"""Spelling variants, byte-pair tokens and the Merkle manifest, against plain versions of each."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from strata.llm.byte_pairs import decode_tokens, encode_texts, read_ranks
from strata.llm.jobs import WORD_PATTERN
from strata.llm.manifest import build_manifest, fold, leaf_of, siblings
from strata.llm.spelling import group_spellings


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_of(nodes):
    """Root of ``nodes`` and, for each, its siblings from the leaf up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        nodes, below = [digest("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_has_the_roots_and_siblings_of_a_plain_tree(spark, levels):
    draw = random.Random(levels)
    sizes = {None: 4, "": 1, "a": 27, "b": 28, "é": 3, "z": 100}
    rows = [(draw.choice([None, 1, 2, 7, 70]), s, None, draw.randint(0, 9), draw.choice([None, "", "a\nb", "é"]), "x", 5)
            for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, leaf string, position int")
    altered = leaf_of(["doc_id", "source", "lang", "n_chars", F.replace("text", F.lit("\n"), F.lit(""))])
    found = build_manifest(docs.repartition(5), {"altered": altered}, levels=levels)
    found = found.select("*", siblings("witness").alias("proof"), fold("leaf", "witness").alias("folded"),
                         fold("altered", "witness").alias("forged")).collect()

    def plain_leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    leaves = {s: sorted(((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[1] == s)) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf for *_, leaf in leaves[s]]) for s in order}
    root, above = tree_of([trees[s][0] for s in order])
    expected = Counter(
        (s, leaf, trees[s][0], root, "".join(path + above[i]))
        for i, s in enumerate(order) for (*_, leaf), path in zip(leaves[s], trees[s][1], strict=True)
    )
    assert Counter((r.source, r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == root and (r.forged == root) == (r.altered == r.leaf) for r in found)


def test_manifest_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert build_manifest(docs).count() == 0


def test_byte_pairs_equal_the_tokenizer_and_decode_to_the_text(corpus, prose, tokenizers_dir):
    ranks = read_ranks(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    signs = "abe t'sld12 \n\t éßж漢🙂._-\x00\x1c\x85 "
    rows = [*prose, *((1000 + i, "".join(draw.choices(signs, k=draw.randint(0, 60)))) for i in range(300))]
    rows += [(2000, "ab" * 3000 + " " * 2000 + "?!" * 1000), (2000, "again"), (2000, "again"), (None, "no id")]
    found = decode_tokens(encode_texts(corpus(rows), ranks, WORD_PATTERN), ranks).collect()
    expected = Counter((i, tuple(plain.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(bytes(r.ids), "<u4").tolist()), bytes(r.decoded)) for r in found) == expected
    assert all(r.n_tokens * 4 == len(r.ids) for r in found)
    assert encode_texts(corpus([]), ranks, WORD_PATTERN).count() == 0


def near_to(word, words):
    letters = {c for w in words for c in w}
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i + k :] for i in range(len(word) + 1) for c in letters for k in (0, 1)}
    return {w for w in (cut | put) - {word} if w in words}


def test_spellings_equal_a_search_of_all_edits(corpus):
    draw = random.Random(5)
    words = ["".join(draw.choices("abß", k=draw.randint(4, 7))) for _ in range(150)] + ["committee", "Committee", "comittee", "commmittee"]
    weights = [draw.choice([1, 2, 5, 20, 60]) for _ in words]
    texts = [" ".join(draw.choices(words, weights, k=draw.randint(0, 90))) for _ in range(80)] + [None, "", "...", "a" * 3000]
    n = Counter(w for t in texts if t for w in re.findall("[a-zß]+", t.lower()))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: near_to(w, n) for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {tuple(r) for r in group_spellings(corpus(list(enumerate(texts)))).collect()}
    assert found == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert any(root(w) != form[w] for w in n if form[w])
    assert group_spellings(corpus([(1, None)])).count() == 0


def test_spelling_sends_no_table_to_all_tasks(spark):
    words = ["letter", "lettre", "leter", "letters", "number", "numbr", "numbers"]
    docs = spark.createDataFrame([(w,) for n, w in enumerate(words, 3) for _ in range(n * n)], "text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    try:
        found = {r.word: (r.form, r.root, r.n) for r in group_spellings(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found["leter"] == (None, "leter", 25) and found["numbr"] == (None, "numbr", 64) and len(found) == len(words)
