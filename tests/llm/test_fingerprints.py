"""Fingerprints against the exact similarity of word counts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tabula.llm.fingerprints import SAMPLES, fingerprint_documents, likeness, sample_texts


def similarity(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_generalised_jaccard(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    pairs = []
    for i in range(200):
        own = [rng.choices(words, k=30) for _ in range(3)]
        # Words repeat up to 40 times, so that weights and not only words decide.
        pairs.append((i, " ".join(own[0] * rng.randint(1, 40) + own[1]), " ".join(own[0] * rng.randint(1, 40) + own[2])))
    sides = spark.createDataFrame([(2 * i + k, x[k]) for i, *x in pairs for k in (0, 1)], "doc_id long, text string")
    found = fingerprint_documents(sides)
    both = found.alias("a").join(found.alias("b"), F.expr("a.doc_id + 1 = b.doc_id and a.doc_id % 2 = 0"))
    got = {r[0] // 2: r[1] for r in both.select("a.doc_id", likeness("a.fingerprint", "b.fingerprint")).collect()}
    off = [got[i] - similarity(a, b) for i, a, b in pairs]
    assert len(off) == 200 and abs(sum(off)) / 200 < 0.02
    assert max(map(abs, off)) < 5 * (0.25 / SAMPLES) ** 0.5


def test_every_row_comes_back_and_equal_texts_agree(spark):
    texts = ["a b b", "b  a\tb", "a b", "a b b", None, "", " \n", "word " * 50_000, "a b b", "é ü"]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 1, None]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint string")
    rows = [tuple(r) for r in fingerprint_documents(docs).collect()]
    assert Counter(r[0] for r in rows) == Counter(ids)
    by_id = {i: f for i, _, f in rows}
    assert by_id[1] == by_id[2] == by_id[4] and by_id[5] == by_id[6] == by_id[7]
    assert len({by_id[i] for i in (1, 3, 5, 8, None)}) == 5 and {len(f) for f in by_id.values()} == {4 * SAMPLES}
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_words_are_counted_inside_their_text(spark):
    """A table of the words of all texts would fill a task's memory. Rows with equal keys are one text."""
    rows = [(1, "a b"), (1, "b c\tc"), (2, "c b a c b"), (3, "a b"), (None, None), (None, "a"), (4, " a"), (4, ""), (5, ""), (6, None)]
    found = sample_texts(spark.createDataFrame(rows, "id long, text string"), "id")
    assert not re.search(r"keys=\[[^]]*__word", found._jdf.queryExecution().executedPlan().toString())
    by_id = dict(map(tuple, found.collect()))
    assert len(by_id) == 7 and by_id[1] == by_id[2] and by_id[None] == by_id[4] and by_id[5] == by_id[6]
    assert len(set(by_id.values())) == 4
