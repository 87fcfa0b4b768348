"""Which tokens of one tokenizer stand where another one's do, counted over all documents.

Both tokenizers encode the same bytes. Offsets where a token of each ends cut a text into
groups, and the tokens of a group are linked. Most groups hold one token of each with the
same bytes: these pairs are known beforehand (token id to token id), so their documents are
counted in vectors as long as the vocabulary. Only other pairs are shuffled to be counted.

Documents are encoded once and kept in blocks. A block asks for the counts of its distinct
pairs once, however many of its documents hold them.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.batches import slices
from tabula.llm.tokens import _byte_letters
from tabula.session import materialize

BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
LONG_BLANK = 5_000
# Where a byte-level tokenizer of this kind may cut a text before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
Encoder = tuple[list[bytes], Callable[[list[str]], list[list[int]]]]


def byte_tokenizer(path: str) -> Encoder:
    """Every id's bytes, and the encoding of texts, of a byte-level tokenizer whose ids follow its merges."""
    import regex
    import tiktoken
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    spec = json.loads(plain.to_str())
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    byte_of = {letter: byte for byte, letter in _byte_letters().items()}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    blank = regex.compile(rf"\s{{{LONG_BLANK}}}").search
    tokens = [b""] * plain.get_vocab_size()
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        tokens[i] = token

    def encode(texts: list[str]) -> list[list[int]]:
        # The fast encoder runs out of stack on a very long run of blanks.
        return [plain.encode(x, add_special_tokens=False).ids if blank(x) else fast.encode_ordinary(x) for x in texts]

    return tokens, encode


def piece_tokenizer(path: str) -> Encoder:
    """Every id's bytes, and the encoding of texts that start with a space, of a tokenizer that adds this space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return tokens, lambda texts: model.encode([x[1:] for x in texts], num_threads=1)


def _runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


class Aligner:
    """Groups and links of the tokens of two tokenizers."""

    def __init__(self, first: Encoder, second: Encoder) -> None:
        (self.a_bytes, self.a_encode), (self.b_bytes, self.b_encode) = first, second
        self.a_size, self.b_size = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        by_bytes = {token: i for i, token in enumerate(self.b_bytes)}
        self.same = np.array([by_bytes.get(token, -1) for token in self.a_bytes])
        names = [list(map(str, range(len(x)))) for x in (self.a_bytes, self.b_bytes)]
        ends = ((names[0], ","), (names[0], "|"), (names[1], ","), (names[1], ";"))
        self.names = np.array([name + end for some, end in ends for name in some], object)
        self.offsets = np.array([0, len(names[0]), 2 * len(names[0]), 2 * len(names[0]) + len(names[1])])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of a text by both, or none if either loses or changes a byte."""
        if not text:
            return [], []
        text = " " + text
        a, b, data = self.a_encode([text])[0], self.b_encode([text])[0], text.encode()
        for ids, tokens in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join([tokens[i] for i in ids]) != data:
                return [], []
        return a, b

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray | list]:
        """Per text: numbers of tokens, groups and links, and a digest of the groups. Per link of a text: its
        ``key`` (first id times the second vocabulary plus second id), the place of the text, and how often it occurs."""
        encoded = [self.encode(x) for x in texts]
        n_a, n_b = (np.array([len(x[k]) for x in encoded], np.int64) for k in (0, 1))
        a, b = (np.fromiter((i for x in encoded for i in x[k]), np.int64, n.sum()) for k, n in ((0, n_a), (1, n_b)))
        ends_a, ends_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        edges = [np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b)]
        first_group = np.concatenate([group_a, [len(cuts)]])[edges[0]]
        links = np.concatenate([[0], np.cumsum(in_a * in_b)])[first_group]
        text_of = np.repeat(np.arange(len(texts)), np.diff(first_group))
        digests = self._digests(a, b, group_a, group_b, in_a, in_b, edges)

        start_a, start_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        one = (in_a == 1) & (in_b == 1)
        one[one] = self.same[a[start_a[one]]] == b[start_b[one]]
        exact = a[start_a[one]]
        pairs, owner = self._pairs(a, b, start_a[~one], in_a[~one], start_b[~one], in_b[~one], text_of[~one])
        keys = np.concatenate([exact * len(self.b_bytes) + self.same[exact], pairs])
        owner = np.concatenate([text_of[one], owner])
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])) if len(keys) else order
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(first_group), "n_links": np.diff(links), "groups_sha256": digests,
            "key": keys[new], "text": owner[new], "times": np.diff(np.concatenate([new, [len(keys)]])),
        }

    def _pairs(self, a, b, start_a, in_a, start_b, in_b, text_of) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all pairs of tokens within each group, and their texts."""
        each = in_a * in_b
        group, at = np.repeat(np.arange(len(each)), each), _runs(each)
        left, right = a[start_a[group] + at // in_b[group]], b[start_b[group] + at % in_b[group]]
        return left * len(self.b_bytes) + right, text_of[group]

    def _digests(self, a, b, group_a, group_b, in_a, in_b, edges) -> list[str]:
        """Per text the SHA-256 of its groups: ids joined by commas, the two sides by a bar, groups by semicolons."""
        last_a, last_b = np.cumsum(in_a)[group_a] == np.arange(len(a)) + 1, np.cumsum(in_b)[group_b] == np.arange(len(b)) + 1
        both = np.empty(len(a) + len(b), np.int64)
        both[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + self.offsets[last_a.astype(int)]
        both[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + self.offsets[2 + last_b.astype(int)]
        names, edges = self.names[both].tolist(), (edges[0] + edges[1]).tolist()
        return [
            hashlib.sha256("".join(names[i:j])[:-1].encode()).hexdigest() if i < j else "" for i, j in zip(edges[:-1], edges[1:])
        ]


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


PER_TEXT = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS = (
    "block long, texts array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>, "
    "exact binary, pairs array<struct<pair: long, docs: long>>, lengths binary, places binary, times binary"
)


def _encode_blocks(first: Callable[[], Encoder], second: Callable[[], Encoder]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents as blocks: what is known of each, documents per exact pair and per other pair, and each document's links as places among both."""
    texts_type = pa.list_(pa.struct([("doc_id", pa.int64()), *((x, pa.int64()) for x in PER_TEXT), ("groups_sha256", pa.string())]))
    pairs_type = pa.list_(pa.struct([("pair", pa.int64()), ("docs", pa.int64())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first(), second())
        size, many = len(aligner.a_bytes), len(aligner.b_bytes)
        number, held, waiting = TaskContext.get().partitionId() << 33, 0, []

        def flush() -> pa.RecordBatch:
            texts = [x for some, *_ in waiting for x in some]
            lengths, keys, times = (np.concatenate([x[k] for x in waiting]) for k in (1, 2, 3))
            left, right = np.divmod(keys, many)
            exact = aligner.same[left] == right
            pairs, place, docs = np.unique(keys[~exact], return_inverse=True, return_counts=True)
            places = left.copy()
            places[~exact] = size + place
            waiting.clear()
            return pa.RecordBatch.from_pydict(
                {
                    "block": [number],
                    "texts": pa.array([texts], texts_type),
                    "exact": [_pack(np.bincount(left[exact], minlength=size).astype(np.uint32))],
                    "pairs": pa.array([[{"pair": p, "docs": n} for p, n in zip(pairs.tolist(), docs.tolist())]], pairs_type),
                    "lengths": [_pack(lengths.astype(np.uint32))],
                    "places": [_pack(places.astype(np.uint32))],
                    "times": [_pack(times.astype(np.uint32))],
                }
            )

        for batch in slices(batches, size=SLICE_BYTES):
            found = aligner.align(batch["text"].to_pylist())
            columns = batch["doc_id"].to_pylist(), *(found[x].tolist() for x in PER_TEXT), found["groups_sha256"]
            texts = [dict(zip(("doc_id", *PER_TEXT, "groups_sha256"), x)) for x in zip(*columns)]
            waiting.append((texts, np.bincount(found["text"], minlength=len(texts)), found["key"], found["times"]))
            held += batch.nbytes
            if held >= BLOCK_BYTES:
                yield flush()
                number, held = number + 1, 0
        if waiting:
            yield flush()

    return encode


def align_tokens(docs: DataFrame, first: Callable[[], Encoder], second: Callable[[], Encoder]) -> DataFrame:
    """How the tokens of each text by two tokenizers stand to each other, and how usual its links are.

    ``first`` and ``second`` return a tokenizer (:func:`byte_tokenizer`, :func:`piece_tokenizer`);
    both encode the text after a space. A row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that share a group),
    ``n_best`` (links that no other link of their first id beats in number of documents, over all
    documents), ``count_sum`` (documents that hold the same link, summed over links) and
    ``groups_sha256``. Texts that are null or empty, or that a tokenizer can't give back byte
    by byte, have no tokens: zeros and an empty digest. Rows that repeat count each; null ids stay.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = materialize(rows.mapInArrow(_encode_blocks(first, second), BLOCKS))

    def add_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_unpack(x, np.uint32).astype(np.int64) for batch in batches for x in batch["exact"].to_pylist()), np.zeros(1, np.int64))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "docs": total[used]})

    # One row per token id at most: these tables are bounded by the vocabulary.
    exact = blocks.select("exact").mapInArrow(add_exact, "id long, docs long").groupBy("id").agg(F.sum("docs").alias("docs")).collect()
    many = len(second()[0])
    asked = blocks.select(F.col("block").alias("asker"), F.inline("pairs"))
    totals = materialize(asked.groupBy("pair").agg(F.sum("docs").alias("total")))
    highest = totals.groupBy(F.expr(f"pair div {many}").alias("id")).agg(F.max("total").alias("docs")).collect()
    known = np.zeros(len(first()[0]), np.int64)
    known[[r["id"] for r in exact]] = [r["docs"] for r in exact]
    best = known.copy()
    np.maximum.at(best, np.array([r["id"] for r in highest], np.int64), np.array([r["docs"] for r in highest], np.int64))

    def weigh(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        pairs, total = np.asarray(answers["pair"]), np.asarray(answers["total"])
        order = np.argsort(pairs)
        docs = np.concatenate([known, total[order]])
        top = docs == np.concatenate([best, best[pairs[order] // many]])
        found = []
        for block in blocks.to_pylist():
            lengths, places, times = (_unpack(block[x], np.uint32).astype(np.int64) for x in ("lengths", "places", "times"))
            edges = np.concatenate([[0], np.cumsum(lengths)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[places] * times)])[edges]).tolist() for x in (top, docs)]
            found += [text | {"n_best": n, "count_sum": c} for text, n, c in zip(block["texts"], *sums)]
        return pa.Table.from_pylist(found, RESULT)

    answers = asked.select("asker", "pair").join(totals, "pair")
    kept = blocks.select("block", "texts", "lengths", "places", "times")
    return kept.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


RESULT = pa.schema([*((x, pa.int64()) for x in ("doc_id", *PER_TEXT, "n_best", "count_sum")), ("groups_sha256", pa.string())])


def align_tokens_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`align_tokens` over the documents table, for a byte-level and a piece vocabulary in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    first, second = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), lambda: byte_tokenizer(first), lambda: piece_tokenizer(second))
