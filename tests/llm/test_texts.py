"""Operators on texts against brute-force versions."""

import collections
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from strata.llm import decontamination, language, near_duplicates, repeats, toxicity
from strata.llm.quality_rules import judge
from strata.llm.words import small_batches, split_words


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_split_words_matches_a_regular_expression(prose):
    texts = [t for _, t in prose]
    words = split_words(pa.array(texts))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    assert found == [w for t in texts for w in words_of(t)]
    assert np.diff(words.first).tolist() == [len(words_of(t)) for t in texts]


def test_small_batches_keep_every_row(prose):
    batch = pa.RecordBatch.from_pydict({"text": [t for _, t in prose]})
    parts = list(small_batches([batch], 500))
    assert len(parts) > 10
    assert [t for p in parts for t in p.column("text").to_pylist()] == [t for _, t in prose]


def test_quality_counts(corpus, prose):
    def expected(text):
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        return (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words),
        )

    rows = [*prose, (900, "x#y <b> $$ & ok\n\nsame line\nsame line\n" * 3)]
    for r in judge(corpus(rows)).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == expected(dict(rows)[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)
    assert judge(corpus([])).count() == 0


def test_filter_on_the_verdict_runs(corpus, prose):
    kept = judge(corpus(prose)).where("kept")
    assert kept.count() == sum(r.kept for r in judge(corpus(prose)).collect())


def test_repeats_match_brute_force(corpus, prose):
    seen, expected = set(), {}
    for doc_id, text in sorted(prose, key=lambda r: r[0]):
        words, gone = words_of(text), set()
        for i in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[i : i + repeats.WINDOW])
            if window in seen:
                gone.update(range(i, i + repeats.WINDOW))
            seen.add(window)
        expected[doc_id] = len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]
    found = repeats.cut_repeats(corpus(prose)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in found} == expected
    assert found[0].key == "x"
    assert any(n for _, n, _ in expected.values())


def test_repeats_of_rows_without_id_and_of_no_rows(corpus):
    text = " ".join(f"w{i}" for i in range(30))
    found = repeats.cut_repeats(corpus([(None, text), (1, text), (2, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (2, 30), (2, 30)]
    assert repeats.cut_repeats(corpus([])).count() == 0


def test_near_duplicates_match_brute_force(corpus, prose):
    sets = {}
    for doc_id, text in prose:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[parent[i]] == parent[i] for i in parent):
            break
    found = near_duplicates.near_duplicates(corpus([*prose, (None, "one")])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), parent[i]) for i in sets
    }
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(set(parent.values())) < len(parent) - 15
    assert near_duplicates.near_duplicates(corpus([])).count() == 0


def test_sketches_are_mergeable_and_estimate_similarity():
    draw = np.random.default_rng(1)
    base = np.sort(draw.integers(0, 1 << 50, 3000, dtype=np.uint64))
    a, b = base[:2000], base[1000:]
    one, two, union = (near_duplicates.sketches(x, np.array([len(x)])) for x in (a, b, base))
    assert (np.maximum(one, two) == union).all()
    sizes = np.array([2000.0]), np.array([2000.0])
    assert near_duplicates.may_be_similar(one, one, *sizes, 0.75)[0]
    assert not near_duplicates.may_be_similar(one, two, *sizes, 0.75)[0]


def test_edit_distance_to_any_part():
    draw = np.random.default_rng(1)
    for _ in range(200):
        a, b = draw.integers(0, 4, draw.integers(1, 80)), draw.integers(0, 4, draw.integers(0, 90))
        row = np.arange(len(a) + 1)
        least = len(a)
        for word in b:
            new = [0]
            for i, x in enumerate(a):
                new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (x != word)))
            row = new
            least = min(least, row[-1])
        assert decontamination.nearest(a, b)[0] == least


def test_leaks_with_edits_are_found(spark, corpus):
    item = "When Does the 7th river, after long rain, leave its bed and reach the old mill below the hill again?"
    edited = item.upper().replace(" LONG", "").replace("OLD", "ancient")
    pad = " ".join(f"filler{i}" for i in range(40))
    rows = [
        (1, f"{pad} {item} {pad}"), (2, f"{pad} {edited} {pad}"), (3, f"{pad} the old mill below the hill {pad}"),
        (4, None), (5, ""), (6, item), (None, item),
    ]
    items = spark.createDataFrame([(10, item), (10, item), (11, None), (12, "..."), (13, "tiny item")], "item_id long, text string")
    found = decontamination.find_leaks(corpus(rows), items).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.distance) for r in found) == [(0, 10, 0), (1, 10, 0), (2, 10, 2), (6, 10, 0)]
    in_blocks = decontamination.find_leaks(corpus(rows), items, block_chars=20)
    assert sorted(map(str, in_blocks.collect())) == sorted(map(str, found))
    assert decontamination.find_leaks(corpus(rows), items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [5, 6, 7, 10, 11, 15, 20])
def test_a_fifth_of_the_words_may_be_edited(size):
    words = [f"{chr(97 + i)}word" for i in range(size)]
    pieces = decontamination.cut_items([1], pa.array([" ".join(words)]), 0.2)
    for places in itertools.combinations(range(size), size // 5):
        edited = " ".join("changed" if i in places else w for i, w in enumerate(words))
        found = decontamination.find_items(pa.array([f"before it {edited} after it"]), pieces)
        assert [f[:3] for f in found] == [(0, 0, size // 5)], edited


def test_chain_probabilities_match_enumeration():
    draw = np.random.default_rng(0)
    for n, k in ((1, 2), (2, 3), (5, 3), (7, 3)):
        scores, step = draw.normal(size=(n, k)), np.exp(draw.normal(size=(k, k)))
        first = np.array([0, n // 2, n // 2, n])
        total = np.zeros((n, k))
        for path in itertools.product(range(k), repeat=n):
            weight = np.exp(sum(scores[i, path[i]] for i in range(n)))
            weight *= np.prod([step[path[i - 1], path[i]] for i in range(1, n) if i != n // 2])
            total[range(n), path] += weight
        found, _ = language.marginals(scores, step, first)
        assert np.allclose(found, total / total.sum(1, keepdims=True), atol=1e-6)


def test_languages_of_words_and_documents(corpus):
    """Two made-up languages that differ in their endings."""
    draw = np.random.default_rng(4)
    stems = ["".join(draw.choice(list("bdfglmnprst"), 3)) for _ in range(60)]

    def text(ending, n):
        return " ".join(stems[i] + ending for i in draw.integers(0, len(stems), n))

    model = language.fit_languages([text(e, 60) for e in ("ung", "zione") * 20], ["aa", "bb"] * 20)
    switched = text("ung", 25) + " " + text("zione", 15)
    _, found = model.label(pa.array([switched]))
    assert (found.argmax(1) == [0] * 25 + [1] * 15).mean() > 0.95
    rows = [(1, text("ung", 9)), (2, switched), (3, None), (4, "12 ... 3"), (5, text("zione", 3))]
    labelled = {r.doc_id: r for r in language.label_documents(corpus(rows), model).collect()}
    assert [labelled[i].lang_pred for i in range(1, 6)] == ["aa", "aa", "und", "und", "bb"]
    assert labelled[3].score == 0 and 0.5 < labelled[2].score < 0.75
    assert {r.lang_pred for r in language.label_documents(corpus(rows), None).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    """Made-up languages: eight with three documents each, beside one with 3,000."""
    rare = {"bb": "azzo", "cc": "ung", "dd": "ikka", "ee": "eaux", "ff": "owsk", "gg": "uju", "hh": "ythe", "ii": "orro"}
    rows = [(i, f"der hund und die katze {i}", "aa") for i in range(3000)]
    rows += [(3000 + i, " ".join(stem + end for stem in ("gat", "mel", "pin", "tor")), x) for x, end in rare.items() for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert model.languages == ["aa", *rare]
    found = language.label_documents(docs.where("lang != 'aa'").withColumn("doc_id", F.ascii("lang").cast("long")), model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == sorted((ord(x[0]), x) for x in rare for _ in range(3))
    assert language.learn_languages(docs.limit(0)) is None


@pytest.fixture(scope="module")
def insults(spark, corpus):
    """Made-up documents, a third of them with one of two invented insults."""
    draw = np.random.default_rng(6)
    plain = ["".join(draw.choice(list("aeioulmnrst"), 6)) for _ in range(300)]
    rows = []
    for i in range(240):
        words = list(draw.choice(plain, 40))
        if i % 3 == 0:
            words[5] = "grobnik" if i % 2 else "zumpel"
        rows.append((i, " ".join(words)))
    docs = corpus(rows)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1)], "doc_id long, toxic int")
    decoder = toxicity.Decoder(toxicity.character_model(docs))
    return rows, docs, decoder, toxicity.learn_evidence(docs, labels, decoder)


def test_toxicity_of_unseen_and_disguised_texts(corpus, insults):
    rows, docs, decoder, evidence = insults
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, decoder, evidence).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 240))
    hidden = ["gr0bn1k", "z u m p e l", "g.r.o.b.n.i.k", "zuuumpel"]
    assert [decoder.restore(w) for w in hidden] == ["grobnik", "zumpel", "grobnik", "zumpel"]
    clean = rows[1][1]
    disguised = corpus([(i, f"{clean} {w} {clean}") for i, w in enumerate(hidden)] + [(8, None), (9, ""), (10, clean)])
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(disguised, decoder, evidence).collect()}
    assert all(found[i] >= 0.5 for i in range(4)) and all(found[i] < 0.5 for i in (8, 9, 10))


def test_every_disguise_reaches_the_decoder(corpus, insults):
    """Made-up disguises: one at the end, a doubled letter, and long ones."""
    rows, _, decoder, evidence = insults
    long = "z" + "u" * 60 + "mpel"
    dotted = "......".join("zumpel") + "." * 30
    hidden = ["zumpe1", "zuumpel", "grobnnik", long, dotted, "9.r.0.b.n.1.k"]
    clean = rows[1][1]
    docs = corpus([(i, f"{clean} {w} {clean}") for i, w in enumerate(hidden)])
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, decoder, evidence).collect()}
    assert {w: found[i] >= 0.5 for i, w in enumerate(hidden)} == dict.fromkeys(hidden, True)


def test_spaced_words_are_told_apart(corpus, insults):
    """Made-up insults, spaced out after a short word or after each other."""
    rows, _, decoder, evidence = insults
    clean = rows[1][1]
    word = clean.split()[0]
    hidden = ["a z u m p e l", "z u m p e l  g r o b n i k", " ".join(word + "grobnik"), "5 z u m p e l!", "a.z.u.m.p.e.l"]
    docs = corpus([(i, f"{clean} {w} {clean}") for i, w in enumerate(hidden)])
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, decoder, evidence).collect()}
    assert {w: found[i] >= 0.5 for i, w in enumerate(hidden)} == dict.fromkeys(hidden, True)


def test_words_within_spaced_letters(corpus):
    """Made-up sentences around one insult."""
    docs = corpus([(i, "what a day, you said. only an idiot or a fool would ask you a thing like that in class") for i in range(20)])
    decoder = toxicity.Decoder(toxicity.character_model(docs))
    for written in ("a i d i o t", "y o u i d i o t", "i d i o t f o o l", "i i d i o t!", "y.o.u.i.d.1.0.t"):
        assert "idiot" in decoder.words(written).split(), written
    assert "ass" not in decoder.words("c l a s s").split()
