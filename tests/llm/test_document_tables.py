"""The operators over whole tables with odd rows, against plain Python.

All texts, names, addresses and numbers here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import pytest

from tabula.llm import exact_dedup, language, licences, mixing, packing, personal_data, placement, shingle_join

SCHEMA = (
    "doc_id long, text string, lang string, source string, size string, length string, spans string, key string, id string, "
    "shard string, kept string, score string, n_words string, target string, copies string, word string, block string"
)
EXTRA = ["extra"] * 13
BLANKS = "[\x20\x09-\x0d]"


def text_of(rng):
    words = ["the", "river", "runs", "Élan", "und", "der", "Fluss", "MIT license", "Apache License", "cc-by", "GNU general\npublic license", "mit",
             "a.b@mail.example.org", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (0)20 7946 0018", "+1 5", "\U0001f600"]
    return rng.choice(["", " ", "\n"]) + rng.choice([" ", "  "]).join(rng.choices(words, k=rng.randint(1, 25)))


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Nulls, empty, equal and very long texts, repeated rows, a large source, and columns named like the operators' own."""
    rng = random.Random(8)
    texts = [None, "", " \t", "123 !", *(text_of(rng) for _ in range(60))]
    texts += [t.replace(" ", "  ") for t in texts[4:20]] + ["word " * 40_000, "x" * 100_000]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "Z", None]), *EXTRA) for i, t in enumerate(texts)]
    rows += rows[2:8]
    folder = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("none"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def collected(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_tables_without_rows(spark, no_rows):
    for query in (
        language.predict_language_query,
        shingle_join.near_duplicates_query,
        personal_data.find_personal_data_query,
        packing.pack_documents_query,
        placement.place_documents_query,
        mixing.mix_sources_query,
        exact_dedup.exact_duplicates_query,
        licences.scan_licences_query,
    ):
        assert query(spark, no_rows).count() == 0


def test_languages(spark, table):
    folder, rows = table
    found = language.predict_language_query(spark, folder).select("doc_id", "held_out", "lang_pred", "score").collect()
    text = {r[0]: r[1] for r in rows}
    assert collections.Counter(r["doc_id"] for r in found) == collections.Counter(r[0] for r in rows)
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text[r["doc_id"]] or "")) and r["lang_pred"] in ("und", "en", "de")


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_patterns_of_personal_data(spark, table):
    folder, rows = table

    def base(text):
        digits = lambda m: re.sub("[^0-9]", "", m)
        kinds = [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
        ]
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
        return [s[2] for s in sorted(spans)]

    want = collections.Counter((r[0], hashlib.sha256(",".join(base(r[1])).encode()).hexdigest()) for r in rows)
    found = personal_data.find_personal_data_query(spark, folder)
    assert collected(found, "doc_id", "base_sha256") == want
    text = {r[0]: r[1] for r in rows}
    assert all(set(base(text[r["doc_id"]])) <= set(r["spans"].split(",")) for r in found.collect())


def test_pieces_and_their_places(spark, table):
    from tokenizers import Tokenizer

    folder, rows = table
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want[doc_id, piece, start, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))] += 1
    found = packing.pack_documents_query(spark, folder).collect()
    assert collections.Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == want
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_shards(spark, table):
    folder, rows = table
    placed = placement.place_documents_query(spark, folder).collect()
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    assert collections.Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == collections.Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in data)
    slots, shard = collections.defaultdict(list), {}
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        assert r["law"] == "key" and shard.setdefault(r["doc_id"], r["shard"]) == r["shard"] and 0 <= r["shard"] < 16
        assert r["grown_shard"] in (r["shard"], 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix(spark, table, tmp_path):
    folder, rows = table
    rows = [r for r in rows if len(r[1] or "") < 10_000]  # one text longer than all others together leaves no mix near its targets
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    size = [len(re.findall("[^\x20\x09-\x0d]+", r[1] or "")) for r in rows]
    total = collections.Counter()
    for r, n in zip(rows, size):
        total[r[3]] += n
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(size)
    while True:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * total[s]}
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 3 * total[s]
            left -= target[s]
        free -= full
    found = mixing.mix_sources_query(spark, str(tmp_path)).collect()
    assert collections.Counter((r["doc_id"], r["size"], r["source_size"]) for r in found) == collections.Counter((r[0], n, total[r[3]]) for r, n in zip(rows, size))
    source, taken = {r[0]: r[3] for r in rows}, collections.Counter()
    for r in found:
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 3 * r["size"] and r["target"] == pytest.approx(target[source[r["doc_id"]]])
    assert all(abs(taken[s] - target[s]) <= max(size) for s in order), (taken, target)


def test_equal_texts(spark, table):
    folder, rows = table
    plain = [re.sub(BLANKS, "", r[1] or "") for r in rows]
    groups = collections.defaultdict(list)
    for r, p in zip(rows, plain):
        groups[p].append((-len(r[1] or ""), r[0]))
    want = collections.Counter((r[0], min(groups[p])[1], len(groups[p]), hashlib.sha256(p.encode()).hexdigest()) for r, p in zip(rows, plain))
    found = exact_dedup.exact_duplicates_query(spark, folder)
    assert collected(found, "doc_id", "keep_id", "group_size", "text_sha256") == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found.collect())  # rows that repeat an id share its decision


def test_licence_phrases(spark, table):
    folder, rows = table
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def base(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(lower))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))

    found = licences.scan_licences_query(spark, folder)
    assert collected(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == collections.Counter((r[0], *base(r[1])) for r in rows)
    assert all(set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} and 0 <= r["score"] <= 1 for r in found.collect())
