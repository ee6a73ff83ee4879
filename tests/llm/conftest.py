import os
import random

import pytest
from strata.llm.storage import ship_package


@pytest.fixture(scope="session")
def corpus(spark):
    """Turns (doc_id, text) rows into documents with further columns, some of clashing names."""
    ship_package(spark)

    def make(rows):
        full = [(i, t, "x", 1, "y", 2) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, key string, n_words int, a string, start int").repartition(3)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up texts: random words from a small vocabulary, with copies, edits, runs and odd rows."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abdeginorstué", k=draw.randint(1, 8))) for _ in range(3000)]

    def words(n):
        return draw.choices(vocabulary, k=n)

    shared = words(45)
    texts = [" ".join(words(draw.randint(5, 160))) for _ in range(60)]
    for i in range(25):
        copy = texts[i].split()
        if i % 3:
            copy[draw.randrange(len(copy))] = "changed"
        texts.append("\n".join([" ".join(copy[:50]), " ".join(copy[50:])]) if i % 2 else " ".join(copy))
    texts += [" ".join(words(30) + shared + words(draw.randint(0, 40))) for _ in range(12)]
    texts += [None, "", " \n\t", "one", "One", "a b c d", "na " * 70, "so na " * 40 + "na " * 30, " ".join(shared + shared), " ".join(words(20000))]
    return list(enumerate(texts, start=-3))


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
