"""Links between the tokens of two tokenizers, against a plain count of every pair."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from tabula.llm.alignment import align_tokens, byte_tokenizer, piece_tokenizer

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    "The quick brown fox; the lazy dog.", "The quick brown fox; the lazy dog.", None, "", " ", "x", "naïve Übergröße für 東京 🙂",
    "<|endoftext|> and </s> are plain text", "aaaa" * 700, " " * 6000 + "end", "tokenisation misalignment antidisestablishmentarianism",
    "1234567 89 0.5\n\n\tif (x) {\r\n", "the the the The THE tHe",
]


def groups_of(text, first, second):
    """Lists of the ids of both sides between the offsets where both end a token."""
    (a_bytes, _), (b_bytes, b_encode) = first, second
    plain = Tokenizer.from_file(FIRST)
    plain.encode_special_tokens = True
    a, b = plain.encode(" " + text, add_special_tokens=False).ids, b_encode([" " + text])[0]
    ends = [list(accumulate(len(tokens[i]) for i in ids)) for ids, tokens in ((a, a_bytes), (b, b_bytes))]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    found, before = [], 0
    for cut in cuts:
        found.append(tuple([i for i, end in zip(ids, e) if before < end <= cut] for ids, e in zip((a, b), ends)))
        before = cut
    return found


@pytest.fixture(scope="module")
def tokenizers():
    return byte_tokenizer(FIRST), piece_tokenizer(SECOND)


def test_links_and_their_counts_equal_a_plain_count(spark, tokenizers):
    rows = [(i if i != 5 else None, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    got = {r["doc_id"]: r for r in align_tokens(docs, lambda: byte_tokenizer(FIRST), lambda: piece_tokenizer(SECOND)).collect()}
    groups = {i: groups_of(text, *tokenizers) if text else [] for i, text, _ in rows}
    links = {i: Counter((a, b) for x, y in some for a in x for b in y) for i, some in groups.items()}
    docs_with = Counter(pair for some in links.values() for pair in some)
    best = defaultdict(int)
    for (a, _), n in docs_with.items():
        best[a] = max(best[a], n)
    assert len(got) == len(TEXTS)
    for i, some in groups.items():
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in some)
        assert got[i].asDict() == {
            "doc_id": i,
            "n_a": sum(len(x) for x, _ in some),
            "n_b": sum(len(y) for _, y in some),
            "n_groups": len(some),
            "n_links": sum(links[i].values()),
            "n_best": sum(n for (a, b), n in links[i].items() if docs_with[a, b] == best[a]),
            "count_sum": sum(n * docs_with[pair] for pair, n in links[i].items()),
            "groups_sha256": hashlib.sha256(shown.encode()).hexdigest() if some else "",
        }


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, lambda: byte_tokenizer(FIRST), lambda: piece_tokenizer(SECOND)).count() == 0
