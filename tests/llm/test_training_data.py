"""Operators on small made-up rows, against plain Python."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabula.llm import embedding_dedup, quality, shingle_join
from tabula.llm.exact_dedup import QuotientFilter, exact_duplicates
from tabula.llm.language import learn_profiles, predict_language
from tabula.llm.licences import evaluate, parse_expression, scan_text
from tabula.llm.mixing import mix_sources, source_targets
from tabula.llm.packing import pack_documents, pack_lengths
from tabula.llm.personal_data import find_personal_data, learn_model, pattern_spans, sample_lines
from tabula.llm.placement import even_tree, place_documents, with_region
from tabula.llm.quality import judge_quality
from tabula.llm.shingle_join import near_duplicates
from tabula.llm.tokens import WordEncoder
from tabula.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, size string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def sentence(rng, words, count):
    return " ".join(rng.choices(words, k=count))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a long original with near copies, equal texts, blanks, nulls and a very long word."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    base = sentence(rng, words, 80).split()
    rows = [(i, sentence(rng, words, 30), "en", "a", None) for i in range(20)]
    rows += [(20 + i, " ".join([*base[: 70 + i], *rng.choices(words, k=2)]), "en", "b", "x") for i in range(8)]
    rows += [(40, "Same  text\n", "en", None, None), (41, "Same text", None, "a", None), (42, "Sametext", "en", "a", None)]
    rows += [(50, None, None, None, None), (51, "", "en", "a", None), (52, " \t\n", "en", "b", None), (53, "z" * 50_000, "en", "b", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_duplicates(docs):
    found = {r["doc_id"]: r for r in exact_duplicates(docs).collect()}
    assert {found[i]["keep_id"] for i in (40, 41, 42)} == {40}
    assert {found[i]["keep_id"] for i in (50, 51, 52)} == {52} and found[50]["group_size"] == 3
    assert sum(r["kept"] for r in found.values()) == len(found) - 4


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 50, 200).astype(np.uint64) << np.uint64(58) for _ in range(3)]
    merged = QuotientFilter(4)
    for part in parts:
        merged.add(part)
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints == values).all() and (merged.counts == counts).all()
    assert sum(len(r) for _, r, _ in merged.runs()) == len(values)


def linked_by_all_pairs(docs):
    """Set size and component of every document, from comparing each with each."""
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").lower())
        sets[row["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if 100 * len(a & b) >= 75 * len(a | b) > 0]
    component, before = {i: i for i in sets}, None
    while component != before:
        before = dict(component)
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return {i: (len(s), component[i]) for i, s in sets.items()}


def near_duplicates_by_id(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}


def test_near_duplicates_match_all_pairs(docs):
    assert near_duplicates_by_id(docs) == linked_by_all_pairs(docs)


def test_long_lists_of_near_duplicates_match_all_pairs(spark, monkeypatch):
    """Many texts share parts of one original; small limits send them through every kind of tile."""
    monkeypatch.setattr(shingle_join, "SHORT_LIST", 3)
    monkeypatch.setattr(shingle_join, "TILE_DOCS", 8)
    hubs = []
    monkeypatch.setattr(shingle_join, "_hub_tiles", lambda rows, build=shingle_join._hub_tiles: hubs.append(build(rows)) or hubs[0])
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    base = rng.choices(words, k=120)
    tails = [rng.choices(words, k=60) for _ in range(4)]
    rows = []
    for i in range(90):
        keep = 120 - rng.randrange(4) if i % 3 else rng.randrange(60, 110)
        rows.append((i, " ".join([*base[:keep], *rng.choice(tails)[: 120 - keep]]), "en", "a", None))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = linked_by_all_pairs(docs)
    assert near_duplicates_by_id(docs) == expected and len({c for _, c in expected.values()}) > 1
    assert hubs[0].count()


def test_near_duplicates_keep_texts_of_a_repeated_id_apart(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    one, other = rng.choices(words, k=60), rng.choices(words, k=80)
    texts = [(5, one), (5, other), (5, other), (3, [*one, "end"]), (9, [*other, "end"])]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "a", None) for i, t in texts], SCHEMA)
    found = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert found == [(3, 57, 3), (5, 56, 3), (5, 76, 5), (9, 77, 5)]


def test_quality_keeps_what_resembles_trusted_text(spark, docs):
    junk = spark.createDataFrame([(90, "%%% $$$ @@@ ### " * 20, "en", "a", None)], SCHEMA)
    trusted = docs.where("doc_id < 28").select("doc_id")
    found = {r["doc_id"]: r["kept"] for r in judge_quality(docs.union(junk), trusted).collect()}
    assert all(found[i] for i in range(28)) and not found[90] and not found[50]
    assert all(r["kept"] for r in judge_quality(docs, trusted.limit(0)).collect())
    twice = spark.createDataFrame([(90, "Same text", "de", "a", None), (None, "Same text", "de", "a", None)], SCHEMA)
    repeated = judge_quality(docs.union(junk).union(twice), trusted.union(trusted)).where("doc_id = 90 or doc_id is null").collect()
    assert sorted(r["lang"] for r in repeated) == ["de", "en"]


def test_quality_reads_its_blocks_of_documents_in_place(spark, docs, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(quality, "materialize", noted)
    assert judge_quality(docs, docs.select("doc_id")).count() == docs.count()
    assert any("places#" in plan for plan in plans)
    shuffled = re.compile(r"Exchange[^\n]*\n([^\n]*(Filter|Project|ColumnarToRow)[^\n]*\n)*[^\n]*Scan[^\n]*places#")
    assert not any(shuffled.search(plan) for plan in plans)


def test_quality_rejects_words_in_senseless_order(spark):
    """Made-up text in which each word has three possible successors, and the same words shuffled."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(200)]
    after = {w: rng.choices(words, k=3) for w in words}
    rows = []
    for i in range(80):
        text = [rng.choice(words)]
        while len(text) < 120:
            text.append(rng.choice(after[text[-1]]))
        rows.append((i, " ".join(text), "en", "a", None))
        if i >= 60:
            rows.append((100 + i, " ".join(rng.sample(text, len(text))), "en", "a", None))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r["doc_id"]: r["kept"] for r in judge_quality(docs, docs.where("doc_id < 60").select("doc_id")).collect()}
    assert len(found) == 100 and all(kept == (i < 100) for i, kept in found.items())


def test_language_profiles(spark):
    rows = [(1, "the house and the garden are there", "en"), (2, "das haus und der garten sind dort", "de"), (3, None, "en"), (4, "123", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in predict_language(docs, learn_profiles(docs)).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_rare_languages_have_profiles(spark):
    rows = [("the house and the garden", "en")] * 2000 + [("das haus und der garten", "de")] * 2
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"), most=20)
    assert set(profiles) == {"en", "de"} and len(profiles["de"]) > 20


def test_mixing_meets_targets_and_repeats_small_sources(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 500), (None, 500)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in source_targets(sources).collect()}
    assert targets["a"] == 30 and abs(targets["b"] - 2 * targets[None]) < 1e-6 and abs(sum(targets.values()) - 1010) < 1e-6
    docs = spark.createDataFrame([(i, "w " * 5, "ab"[i % 2]) for i in range(400)] + [(900, None, None)], "doc_id long, text string, source string")
    taken = collections.Counter()
    for row in mix_sources(docs).collect():
        taken[row["source"]] += row["taken"]
        assert row["copies"] <= 3
    assert abs(taken["a"] - 2000 * 5 / 7) <= 5 and abs(taken["b"] - 2000 * 2 / 7) <= 5 and taken[None] == 0


def test_placement_moves_documents_only_into_the_new_shard(docs):
    tree = even_tree(2, 2, 2)
    rows = place_documents(docs, tree, with_region(tree, 8)).collect()
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_packing_fills_sequences():
    sizes = np.random.default_rng(2).integers(1, 101, 3000)
    sequence, offset = pack_lengths(np.sort(sizes)[::-1], 100)
    assert np.bincount(sequence, np.sort(sizes)[::-1]).max() <= 100
    assert sequence.max() + 1 <= 1.05 * sizes.sum() / 100


def test_pieces_cover_each_document(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = collections.defaultdict(int)
    for row in pack_documents(docs, TOKENIZER, 64).collect():
        assert row["offset"] + row["length"] <= 64
        pieces[row["doc_id"]] += row["length"]
    assert pieces == {r["doc_id"]: len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}


def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    texts = ["It's  <|endoftext|>x  É é ΑΣ ²³\x1c don't x", "", None, "\n a\tb_c 12.5%"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids, counts = WordEncoder(TOKENIZER).encode(pa.array(texts))
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]


def test_licence_expressions_and_notices():
    assert parse_expression("(MIT OR GPL-2.0) AND Apache-2.0") == ["MIT", "GPL-2.0", "or", "Apache-2.0", "and"]
    assert evaluate(parse_expression("MIT AND (")) == evaluate(["MIT"])
    words, places, first, last, base, labels, score = scan_text("See the MIT-License; SPDX-License-Identifier: GPL-2.0 OR MIT")
    assert (words, places, first, last, base, labels) == (12, 1, 2, 2, "mit", "gpl,mit") and 0 < score <= 1
    assert scan_text(None) == (0, 0, None, None, "", "", 0.0)


def test_personal_data_spans(spark):
    # Made up for the test: no real person, address or card.
    text = "mail jo.doe@mail.example.com or call +1 (555) 010-0199, host 10.0.0.300, 10.0.0.3, card 4111 1111 1111 1111"
    kinds = [kind for kind, _, _ in pattern_spans(text)]
    assert kinds == ["email", "phone", "ip", "card"]
    assert pattern_spans("1" * 100_000 + "a" * 100_000 + "@") == []
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_personal_data(rows, learn_model([text] * 5)).collect()}
    assert found[1]["n_card"] == 1 and found[2]["spans"] == ""
    assert set(found[1]["spans"].split(",")) >= {f"{k}:{a}:{b}" for k, a, b in pattern_spans(text)}


def test_national_numbers_in_five_groups_are_found(spark):
    # Made up for the test: no real person or number.
    rng = random.Random(2)
    learn = [f"ring +33 {rng.randrange(1, 6)} {rng.randrange(10, 99)} {rng.randrange(10, 99)} {rng.randrange(10, 99)} {rng.randrange(10, 99)} today" for _ in range(20)]
    learn += [f"call +1 555 010 0{rng.randrange(100, 999)} now" for _ in range(20)] + [f"we sold {rng.randrange(100, 9999)} of them" for _ in range(40)]
    rows = spark.createDataFrame([(1, "ring 01 23 45 67 89 today"), (2, "we sold 1234 of them")], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(rows, learn_model(learn)).collect()}
    assert found == {1: "phone:5:19", 2: ""}


def test_lines_to_learn_from_do_not_depend_on_row_order(spark):
    # Made up for the test: no real person or number.
    rows = [(i, f"we sold {1000 + i} of them") for i in range(3000)] + [(5000 + i, f"call +1 555 010 {1000 + i} now") for i in range(10)]
    first, last = (sample_lines(spark.createDataFrame(x, "doc_id long, text string")) for x in (rows, rows[::-1]))
    assert first == last and len(first) <= 410 and sum("call" in line for line in first) == 10


def expected_groups(ids, links):
    """Smallest id reachable from each row by links."""
    first = np.array(ids)
    while True:
        reached = np.where(links, first[None, :], first[:, None]).min(axis=1)
        if (reached == first).all():
            return first.tolist()
        first = reached


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_BYTES", 2048)  # 32 vectors: many cells and tiles
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8))
    vectors = [centres[i % 40] + rng.normal(scale=0.12, size=8) for i in range(900)]
    vectors += [centres[0] + rng.normal(scale=0.05, size=8) for i in range(200)]
    vectors += [vectors[0], vectors[0] * 4, vectors[1] * -1]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [], [1.0, 2.0]]
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], "x") for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")
    found = {r["vec_id"]: r for r in embedding_dedup.embedding_duplicates(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    ids = range(len(vectors))
    assert [found[i]["n_links"] for i in ids] == links.sum(1).tolist()
    assert [found[i]["component_id"] for i in ids] == expected_groups(ids, links)
    assert all(found[i]["kept"] == (found[i]["component_id"] == i) for i in ids)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(vectors), len(rows)))


def test_far_cells_are_not_compared():
    rng = np.random.default_rng(6)
    groups = rng.normal(size=(50, 32))
    x = embedding_dedup._unit(np.repeat(groups, 40, axis=0) + rng.normal(scale=0.1, size=(2000, 32)))
    centres = embedding_dedup._centres(x, 50)
    cosines = x @ centres.T
    own, angle = cosines.argmax(axis=1), embedding_dedup._angles(cosines.max(axis=1))
    near = embedding_dedup._near_cells(centres, {int(u): angle[own == u].max() for u in set(own.tolist())}, 0.95)
    compared = {(u, v) for u, cells in near for v in cells}
    i, j = np.nonzero(x @ x.T >= 0.95)
    assert all((min(a, b), max(a, b)) in compared for a, b in zip(own[i].tolist(), own[j].tolist()))
    size = np.bincount(own)
    assert sum(size[u] * size[v] for u, v in compared) < 0.5 * len(x) ** 2 / 2


def test_vectors_that_share_an_id_keep_their_own_links(spark):
    rows = [(7, [1.0, 0.0]), (7, [0.0, 1.0]), (3, [0.0, 2.0]), (9, [0.0, 3.0])]
    found = embedding_dedup.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(tuple(r) for r in found) == [(3, 2, 3, True), (7, 0, 7, True), (7, 2, 3, False), (9, 2, 3, False)]
    assert embedding_dedup.embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
