"""Quality filter: documents that a language model of trusted text finds too surprising are rejected.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing over the bytes
of single words, from the blank before a word to the blank after it. All trusted documents
are counted. Counts, context totals and lower orders are tables that Spark joins by n-gram.
For scoring, documents are indexed in blocks: a block asks for the n-grams of its distinct
words once, however often they occur in it, and the model's answers meet the block again. Blocks
are written once, in buckets, and read in place; what they ask and are told moves in rounds,
so that the disk holds the shuffles of one round beside them.

Well-spelt words can still stand in a senseless order. So words and pairs of neighbours are
counted too, and a document is judged by how much likelier its words are on their own than
after the word before them. Trusted documents are judged without their own counts, as new
text would be.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.batches import mix, slices, utf8, word_hashes, words
from tabula.session import materialize, materialize_buckets

ORDER = 5
BLOCK_BYTES = 6 << 20
BATCH_ROWS = 1 << 16
ROUNDS = 4  # word pairs are counted by ranges of keys, and blocks are judged, in so many rounds
CONTEXT = 8  # added to the length tag of a key that stands for a context
NEW_WORDS = 0.75  # a word seen n times has had about n ** NEW_WORDS different words after it
_TAG = 56
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(8)], np.uint64)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed planes: all lowest bytes first, then the next ones."""
    return zstandard.ZstdCompressor(1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpack(packed: bytes, kind: type = np.uint32) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks: ids, languages, words per document, and each word as its place among the block's distinct words."""
    waiting: list[tuple] = []

    def flush() -> pa.RecordBatch:
        ids, langs, counts, hashes, data, first, end = zip(*waiting)
        shift = np.cumsum([0, *map(len, data)])
        first = np.concatenate([x + s for x, s in zip(first, shift)])
        end = np.concatenate([x + s for x, s in zip(end, shift)])
        text = np.concatenate(data).tobytes()
        _, at, place, times = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        at = at[order]
        distinct = b" ".join([text[a:b] for a, b in zip(first[at].tolist(), end[at].tolist())])
        waiting.clear()
        return pa.RecordBatch.from_pydict(
            {
                "block": [uuid.uuid4().int >> 65],
                "ids": [np.concatenate(ids).tobytes()],
                "langs": pa.array([sum(langs, [])], pa.list_(pa.string())),
                "counts": [np.concatenate(counts).astype(np.int32).tobytes()],
                "places": [_pack(rank[place])],
                "words": [zstandard.ZstdCompressor(1).compress(distinct)],
            }
        )

    for batch in slices(batches):
        data, starts = utf8(batch["text"])
        first, end, own = words(data, starts)
        known = np.asarray(batch["doc_id"]), batch["lang"].to_pylist()
        waiting.append((*known, np.diff(own), word_hashes(data, first, end), data, first, end))
        if sum(len(x[4]) for x in waiting) >= BLOCK_BYTES:
            yield flush()
    if waiting:
        yield flush()


class Spelling:
    """The n-grams inside a block's distinct words."""

    def __init__(self, packed: bytes) -> None:
        text = b" " + zstandard.ZstdDecompressor().decompress(packed) + b" "
        self.data = np.frombuffer(text, np.uint8)
        blank = self.data == 0x20
        self.ends = np.flatnonzero(blank)[1:]
        before = np.maximum.accumulate(np.where(blank, np.arange(len(text)), 0))[:-1]
        self.length = np.arange(1, len(text)) - before + 1  # bytes from the blank before the word to each byte
        self.eight = np.ndarray((len(text),), "<u8", np.frombuffer(text + bytes(8), np.uint8), strides=(1,))
        self.word = np.cumsum(blank[:-1]) - 1

    def keys(self, k: int, context: bool = False, among: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Places (bytes after the first one) that have a k-gram ending there, and its key, or its context's."""
        at = np.flatnonzero((self.length >= k) & among)
        width = k - context
        return at, (self.eight[at + 2 - k] & _MASKS[width]) | np.uint64((width + CONTEXT * context) << _TAG)

    def scores(self, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Log probability of every word, from the model's sorted keys."""

        def find(wanted: np.ndarray) -> np.ndarray:
            if not len(keys):
                return np.full(len(wanted), np.nan)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, values[at], np.nan)

        # From the longest n-gram down: most places know theirs, only the others need shorter ones.
        chance, unknown = np.ones(len(self.length)), np.ones(len(self.length), bool)
        for k in range(ORDER, 0, -1):
            at, own = self.keys(k, among=unknown)
            own = find(own)
            seen = ~np.isnan(own)
            chance[at[seen]] *= own[seen]
            unknown[at[seen]] = False
            at, rest = self.keys(k, True, unknown)
            rest = find(rest)
            chance[at] *= np.where(np.isnan(rest), 1, rest)
        chance[unknown] /= 256
        return np.bincount(self.word, np.log(chance), len(self.ends))


class Neighbours:
    """A block's words and pairs of neighbouring words, with a key for each and one (zero) for all words together."""

    def __init__(self, packed: bytes, places: np.ndarray, counts: np.ndarray) -> None:
        data = np.frombuffer(b" " + zstandard.ZstdDecompressor().decompress(packed) + b" ", np.uint8)
        blanks = np.flatnonzero(data == 0x20)
        hashes = word_hashes(data, blanks[:-1] + 1, blanks[1:])
        self.places = places.astype(np.int64)
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.second = np.flatnonzero(self.doc[1:] == self.doc[:-1]) + 1  # words that have one before them
        self.words = hashes >> np.uint64(8)
        self.pairs = mix((hashes * np.uint64(3))[self.places[self.second - 1]] + hashes[self.places[self.second]]) >> np.uint64(8)

    def times(self, good: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys from ``low`` to below ``high``, and how often the chosen documents hold what each stands for."""
        use = good[self.doc]
        word, pair = ((x >= np.uint64(low)) & (x < np.uint64(high)) for x in (self.words, self.pairs))
        pairs, place = np.unique(self.pairs[pair], return_inverse=True)
        words = np.bincount(self.places[use], minlength=len(self.words))[word]
        times = np.concatenate([words, np.bincount(place[use[self.second[pair]]], minlength=len(pairs))])
        keys = np.concatenate([self.words[word], pairs])
        if low == 0:
            keys, times = np.append(keys, np.uint64(0)), np.append(times, use.sum())
        order = np.argsort(keys)
        return keys[order], times[order].astype(np.uint64)

    def disorder(self, total: np.ndarray, good: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """For each document, how many times likelier its words are on their own than after the word before, as a
        geometric mean. ``total`` has the counts of all sorted keys, ``spelt`` each word's log probability by its spelling."""
        pairs, pair = np.unique(self.pairs, return_inverse=True)
        known = np.empty(len(total))
        known[np.argsort(np.concatenate([np.zeros(1, np.uint64), self.words, pairs]))] = total
        n_words = len(self.words)
        own = good[self.doc]

        def others(seen: np.ndarray, doc: np.ndarray, item: np.ndarray, own: np.ndarray) -> np.ndarray:
            seen = seen[item].copy()
            _, place, times = np.unique(doc[own] * (len(total) + 1) + item[own], return_inverse=True, return_counts=True)
            seen[own] -= times[place]
            return seen

        words = others(known[1 : n_words + 1], self.doc, self.places, own)
        pairs = others(known[n_words + 1 :], self.doc[self.second], pair, own[self.second])
        everything = known[0] - np.where(good, np.bincount(self.doc, minlength=len(good)), 0)[self.doc]
        new = np.maximum(everything, 1) ** NEW_WORDS
        alone = ((words + new * np.exp(spelt[self.places])) / (everything + new))[self.second]
        before = words[self.second - 1]
        new = np.maximum(before, 1) ** NEW_WORDS
        gain = np.log((pairs / np.maximum(alone, 1e-300) + new) / (before + new))
        doc = self.doc[self.second]
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.exp(-np.bincount(doc, gain, len(good)) / np.bincount(doc, minlength=len(good)))


def _count_ngrams(blocks: pa.Table, trusted: pa.Table) -> pa.Table:
    """How often the block's trusted documents hold each n-gram that has no longer one: full ones and those that start a word."""
    found = []
    for block in blocks.to_pylist():
        counts = np.frombuffer(block["counts"], np.int32)
        good = np.isin(np.frombuffer(block["ids"], np.int64), np.asarray(trusted["doc_id"]))
        spelling = Spelling(block["words"])
        times = np.bincount(_unpack(block["places"])[np.repeat(good, counts)], minlength=len(spelling.ends))
        for k in range(1, ORDER + 1):
            at, keys = spelling.keys(k)
            use = (times[spelling.word[at]] > 0) & ((k == ORDER) | (spelling.length[at] == k))
            keys, place = np.unique(keys[use], return_inverse=True)
            found.append((keys, np.bincount(place, times[spelling.word[at[use]]], len(keys)).astype(np.int64)))
    keys, times = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return pa.table({"gram": keys.view(np.int64), "times": times})


def _key(bits: Column, length: int) -> Column:
    return bits.bitwiseAND(F.lit((1 << 8 * length) - 1)).bitwiseOR(F.lit(length << _TAG))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The smoothed model as ``gram`` and ``value``: probabilities of n-grams, and of contexts the share left to shorter ones.

    ``counts`` holds ``gram`` and ``times`` of the longest n-grams and of shorter ones that
    start a word. Shorter n-grams elsewhere count the different bytes seen before them.
    """
    length = F.shiftright("gram", _TAG)
    levels = {ORDER: counts.where(length == ORDER)}
    for k in range(ORDER - 1, 0, -1):
        shorter = levels[k + 1].groupBy(_key(F.shiftright("gram", 8), k).alias("gram")).agg(F.count(F.lit(1)).alias("times"))
        levels[k] = materialize(shorter.union(counts.where(length == k)).groupBy("gram").agg(F.sum("times").alias("times")))
    lower, model = None, None
    for k in range(1, ORDER + 1):
        seen = [F.count_if(F.col("times") == i).alias(f"n{i}") for i in range(1, 5)]
        n1, n2, n3, n4 = (max(x, 1) for x in levels[k].agg(*seen).first())
        y = n1 / (n1 + 2 * n2)
        off = [min(max(i - (i + 1) * y * b / a, 0.05), 0.95 * i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        times = F.col("times")
        taken = F.when(times == 1, off[0]).when(times == 2, off[1]).otherwise(off[2])
        grams = levels[k].select("gram", "times", taken.alias("off"), _key(F.col("gram"), k - 1).alias("context"))
        contexts = grams.groupBy("context").agg(F.sum("times").alias("total"), F.sum("off").alias("rest"))
        grams = grams.join(contexts, "context").withColumn("rest", F.col("rest") / F.col("total"))
        below = F.lit(1 / 256)
        if lower is not None:
            grams = grams.withColumn("shorter", _key(F.shiftright("gram", 8), k - 1)).join(
                lower.select(F.col("gram").alias("shorter"), F.col("value").alias("below")), "shorter"
            )
            below = F.col("below")
        lower = materialize(grams.select("gram", ((times - F.col("off")) / F.col("total") + F.col("rest") * below).alias("value")))
        left = contexts.select((F.col("context") + F.lit(CONTEXT << _TAG)).alias("gram"), (F.col("rest") / F.col("total")).alias("value"))
        model = lower.union(left) if model is None else model.union(lower).union(left)
    return model


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, packed in zip(batch["block"].to_pylist(), batch["words"].to_pylist()):
            spelling = Spelling(packed)
            keys = np.concatenate([np.unique(spelling.keys(k, c)[1]) for k in range(1, ORDER + 1) for c in (False, True)])
            for start in range(0, len(keys), BATCH_ROWS):
                some = keys[start : start + BATCH_ROWS].view(np.int64)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block] * len(some)), "gram": some})


def _count_neighbours(first: int, end: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Every block's keys in the ranges from ``first`` to before ``end`` of ``parts``, with their counts in its trusted
    documents; the very first range also says which those are."""
    edges = [(k << _TAG) // parts for k in range(first, end + 1)]

    def count(blocks: pa.Table, trusted: pa.Table) -> pa.Table:
        rows = []
        for block in blocks.to_pylist():
            good = np.isin(np.frombuffer(block["ids"], np.int64), np.asarray(trusted["doc_id"]))
            found = Neighbours(block["words"], _unpack(block["places"]), np.frombuffer(block["counts"], np.int32))
            keys, times = found.times(good, edges[0], edges[-1])
            cuts = np.searchsorted(keys, np.array(edges, np.uint64))
            for part, a, b in zip(range(first, end), cuts[:-1], cuts[1:]):
                steps = np.diff(keys[a:b], prepend=np.uint64(0))
                rows.append((block["block"], part, _pack(steps), _pack(times[a:b]), b"" if part else np.packbits(good).tobytes()))
        names = ("block", "part", "keys", "times", "trusted")
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)

    return count


def _add_up(table: pa.Table) -> pa.Table:
    """The sum over all blocks for each key of a block, in the block's order."""
    keys = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
    times = np.concatenate([_unpack(x, np.uint64) for x in table["times"].to_pylist()])
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, times, len(found)).astype(np.uint64)[place]
    edges = np.cumsum([0, *map(len, keys)])
    packed = [_pack(total[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return table.select(["block", "part", "trusted"]).append_column("times", pa.array(packed, pa.binary()))


def _score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    neighbours = answers.filter(pc.is_valid(answers["part"])).sort_by("part")
    answers = answers.filter(pc.is_null(answers["part"]))
    keys, values = np.asarray(answers["gram"]).view(np.uint64), np.asarray(answers["value"])
    order = np.argsort(keys)
    found, langs = [], []
    for block in blocks.to_pylist():
        counts = np.frombuffer(block["counts"], np.int32)
        spelling, places = Spelling(block["words"]), _unpack(block["places"])
        per_word = spelling.scores(keys[order], values[order])
        letters = np.bincount(spelling.word, minlength=len(per_word))
        edges = np.concatenate([[0], np.cumsum(counts)])
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[places])])[edges]) for x in (per_word, letters)]
        with np.errstate(invalid="ignore", divide="ignore"):
            perplexity = np.exp(-sums[0] / sums[1])
        total = np.concatenate([_unpack(x, np.uint64) for x in neighbours["times"].to_pylist()])
        good = np.unpackbits(np.frombuffer(neighbours["trusted"][0].as_py(), np.uint8), count=len(counts)).astype(bool)
        disorder = Neighbours(block["words"], places, counts).disorder(total, good, per_word)
        found.append((np.frombuffer(block["ids"], np.int64), perplexity, disorder))
        langs += block["langs"]
    ids, *marks = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    perplexity, disorder = (pa.array(x, pa.float64(), from_pandas=True) for x in marks)
    return pa.table({"doc_id": ids, "lang": pa.array(langs, pa.string()), "perplexity": perplexity, "disorder": disorder})


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, margin: float = 2.0) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` (per byte), ``limit``, ``disorder``, ``disorder_limit`` and ``kept`` of every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``trusted`` has the ``doc_id`` of the
    documents to learn from. A document is kept if its perplexity and its disorder (how many
    times likelier its words are on their own than in their order) are each at most ``margin``
    times the ``quantile`` of the trusted documents in its language, or in all languages
    where it has none. Texts of a single word have no disorder. Texts that are null or have no words have no perplexity and are
    rejected, unless nothing is trusted: then everything is kept. Rows without an id are
    left out; rows that repeat an id are judged each by its own text.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    trusted = trusted.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    blocks = materialize_buckets(
        rows.mapInArrow(_blocks, "block long, ids binary, langs array<string>, counts binary, places binary, words binary"), "block"
    )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch["block"].to_pylist(), batch["ids"].to_pylist()):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block] * len(ids)), "doc_id": ids})

    learn = blocks.select("block", "ids").mapInArrow(members, "block long, doc_id long").join(trusted, "doc_id").select("block", "doc_id")
    learn = materialize(learn)
    counts = (
        blocks.groupBy("block").cogroup(learn.groupBy("block")).applyInArrow(_count_ngrams, "gram long, times long")
        .groupBy("gram").agg(F.sum("times").alias("times"))
    )
    model = materialize(kneser_ney(materialize(counts)))
    # As many ranges as shuffle partitions: a block sends as many rows as any shuffle cuts a task's output into.
    ranges = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = min(ROUNDS, ranges)
    edges = [ranges * k // rounds for k in range(rounds + 1)]
    neighbours = reduce(DataFrame.union, [
        materialize(
            blocks.groupBy("block").cogroup(learn.groupBy("block"))
            .applyInArrow(_count_neighbours(first, end, ranges), "block long, part int, keys binary, times binary, trusted binary")
            .groupBy("part").applyInArrow(_add_up, "block long, part int, trusted binary, times binary")
        )
        for first, end in zip(edges[:-1], edges[1:])
    ])

    def score(some: Column) -> DataFrame:
        chosen = blocks.where(some)
        answers = chosen.select("block", "words").mapInArrow(_wanted, "block long, gram long").join(model, "gram")
        answers = answers.unionByName(neighbours.where(some), allowMissingColumns=True)
        return materialize(
            chosen.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_score, "doc_id long, lang string, perplexity double, disorder double")
        )

    scored = reduce(DataFrame.union, [score(F.pmod(F.xxhash64("block"), F.lit(rounds)) == k) for k in range(rounds)])

    def limits(own: str) -> list[Column]:
        return [(F.expr(f"percentile_approx({x}, {quantile}, 10000)") * margin).alias(f"{own}_{x}") for x in ("perplexity", "disorder")]

    good = scored.join(trusted, "doc_id", "left_semi")
    lang = F.col("lang").eqNullSafe(F.col("other"))
    return (
        scored.join(F.broadcast(good.agg(*limits("all"))))
        .join(good.groupBy(F.col("lang").alias("other")).agg(*limits("own")), lang, "left")
        .withColumn("limit", F.coalesce("own_perplexity", "all_perplexity"))
        .withColumn("disorder_limit", F.coalesce("own_disorder", "all_disorder"))
        .select(
            "doc_id", "lang", "perplexity", "limit", "disorder", "disorder_limit",
            (
                F.coalesce(F.col("perplexity") <= F.col("limit"), F.col("limit").isNull())
                & F.coalesce(F.col("disorder") <= F.col("disorder_limit"), F.lit(True))
            ).alias("kept"),
        )
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that people marked as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def judge_quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`judge_quality` over the documents table, with a model of all documents labelled as good."""
    return judge_quality(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    )
