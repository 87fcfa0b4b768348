"""The stages from documents to packed sequences, on made-up rows whose ids repeat or are missing."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage leaves: names of texts, and at last the ids of packed pieces."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    text = {name: " ".join(rng.choices(words, k=60)) for name in [*range(30), "twice", "clean", "nameless"]}
    text["junk"] = "%%% $$$ @@@ ### " * 20  # deliberately senseless
    ids = [*((i, i) for i in range(30)), (50, "twice"), (50, "twice"), (60, "clean"), (60, "junk"), (None, "nameless")]
    docs = spark.createDataFrame([(i, text[name], "en", "a") for i, name in ids], SCHEMA).repartition(3)
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    names, left = {t: name for name, t in text.items()}, {}
    for stage, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(step(spark, docs, folder))
        left[stage] = [names[r["text"]] for r in docs.collect()]
    left["pack"] = [r["doc_id"] for r in corpus_pipeline.pack(spark, docs, folder).collect()]
    return left


def test_decisions_affect_only_their_own_row(stages):
    assert stages["quality"].count("twice") == 2 and "clean" in stages["quality"] and "junk" not in stages["quality"]
    for stage in ("exact_duplicates", "near_duplicates"):
        assert sorted(map(str, stages[stage])) == sorted(map(str, [*range(30), "twice", "clean", "nameless"]))


def test_documents_without_an_id_reach_the_sequences(stages):
    assert "nameless" in stages["mix"] and None in stages["pack"]
    assert len(stages["pack"]) == len(stages["mix"])
