"""Near duplicates: an exact Jaccard self-join of the documents' word shingles, partitioned vertically.

The n-grams of the whole collection have one order: rare before frequent, equal
frequencies by hash. The hash range is cut into fragments, and a fragment sees only its
own n-grams of every document, so neither a long document nor a large group has to fit in
one task.

1. Each fragment counts in how many documents its n-grams occur. N-grams of a single
   document can't be shared, so a document with too many of them has no partner and leaves.
2. Documents that are left are compared if they share one of their first n-grams in the
   order; similar documents always do. First each is paired with the smallest document
   that has the same n-gram, which joins most near copies through few pairs; then come
   all those that are not yet connected. Where most documents of an n-gram are connected,
   the others meet that component once, however many n-grams they share with it.
3. Segments of the hash range count the overlap of each pair separately; the sum decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.batches import lower_ascii, mix, slices, text_bytes, utf8, word_hashes, words
from tabula.llm.components import connected_components
from tabula.session import materialize

FRAGMENT_BYTES = 8 << 20
FLUSH_NGRAMS = 1 << 20
SEGMENTS = 4
FREQUENT_SAMPLE = 10_000
FREQUENT_SHARE = 0.01
SHORT_LIST = 32
TILE_DOCS = 512
TILE_COLUMNS = 8192
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_MISSING = mix(np.arange(101, 165, dtype=np.uint64))


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct word n-grams as sorted 64-bit hashes, and the size of each set.

    Words are runs of bytes other than blanks, A-Z in lower case. A text with fewer than
    ``width`` words has its whole sequence as its one n-gram; without words it has none.
    """
    data, starts = utf8(texts)
    data = lower_ascii(data)
    first, end, own = words(data, starts)
    hashes = word_hashes(data, first, end)
    n, counts = len(hashes), np.diff(own)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        grams += padded[k : k + n] * _FACTORS[k]
    short = (counts > 0) & (counts < width)
    at, have = own[:-1][short], counts[short]
    for k in range(width):
        grams[at] += np.where(k < have, np.uint64(0), _MISSING[k] - padded[at + k] * _FACTORS[k])
    valid = np.arange(n) + width <= np.repeat(own[1:], counts)
    valid[at] = True
    grams = mix(grams[valid])
    edges = np.concatenate([[0], np.cumsum(np.where(short, 1, np.maximum(counts - width + 1, 0)))])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[edges[:-1][edges[:-1] < edges[1:]]] = True
    return grams[new], np.diff(np.concatenate([[0], np.cumsum(new)])[edges])


def _packed(ids: np.ndarray) -> bytes:
    """Document ids, which come in runs, as compressed differences."""
    return zstandard.ZstdCompressor(1).compress(np.diff(ids, prepend=0).tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.int64)) if packed else np.zeros(0, np.int64)


def _rows(keys: np.ndarray, groups: int, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """One dict of binary columns per key that occurs."""
    order = np.argsort(keys.astype(np.uint16 if groups <= 1 << 16 else np.int64), kind="stable")
    used, at = np.unique(keys[order], return_index=True)
    columns = {name: values[order] for name, values in columns.items()}
    for key, a, b in zip(used.tolist(), at, [*at[1:], len(keys)]):
        yield {"part": key} | {name: _packed(x[a:b]) if name == "docs" else x[a:b].tobytes() for name, x in columns.items()}


def _joined(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table[name].to_pylist() if x), dtype)


def _frequent(docs: DataFrame, width: int) -> np.ndarray:
    """N-grams of at least a hundredth of a sample of documents. They are placed last in the order
    and routed by document, so that no fragment gathers them; which ones are found never changes a result."""
    rows = docs.count()
    sample = docs.sample(min(1.0, FREQUENT_SAMPLE / max(rows, 1)), seed=7)
    least = max(10, int(FREQUENT_SHARE * min(rows, FREQUENT_SAMPLE)))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"gram": shingle_sets(batch["text"], width)[0].view(np.int64)})

    counts = sample.mapInArrow(grams, "gram long").groupBy("gram").count()
    return np.sort(np.array([r[0] for r in counts.where(F.col("count") >= least).select("gram").collect()], np.int64).view(np.uint64))


PARTS = "part long, grams binary, docs binary, frequency binary, sized binary, sizes binary"


def _shared_ngrams(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """A row per document (``part`` -1) with its set size ``n`` and, if it can have a partner, its first
    n-grams of the global order; for those also a row per segment with all shared n-grams."""
    parts = 1 + text_bytes(docs) // FRAGMENT_BYTES
    frequent = _frequent(docs, width)
    nothing = dict.fromkeys(("grams", "docs", "frequency", "sized", "sizes"), b"")
    schema = pa.schema([("part", pa.int64()), *((name, pa.binary()) for name in nothing)])

    def owner(ids: np.ndarray) -> np.ndarray:
        return (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            ids, sizes, grams = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            owners = np.repeat(ids, sizes)
            at = np.minimum(np.searchsorted(frequent, grams), max(len(frequent) - 1, 0))
            common = frequent[at] == grams if len(frequent) else np.zeros(len(grams), bool)
            rare, theirs = grams[~common], owners[~common]
            fragment = ((rare >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            found = [*_rows(fragment, parts, {"grams": rare, "docs": theirs})]
            found += _rows(parts + owner(owners[common]), 2 * parts, {"grams": grams[common], "docs": owners[common]})
            found += _rows(parts + owner(ids), 2 * parts, {"sized": ids, "sizes": sizes})
            yield pa.RecordBatch.from_pylist([nothing | x for x in found], schema)

        for batch in slices(batches):
            grams, sizes = shingle_sets(batch["text"], width)
            waiting.append((np.asarray(batch["doc_id"]), sizes, grams))
            if sum(len(x[2]) for x in waiting) >= FLUSH_NGRAMS:
                yield from flush()
        if waiting:
            yield from flush()

    def count(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() >= parts:
            return table
        grams = _joined(table, "grams", np.uint64)
        ids = np.concatenate([_unpacked(x) for x in table["docs"].to_pylist()])
        order = np.argsort(grams)
        grams, ids = grams[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        frequency = np.diff(np.concatenate([first, [len(grams)]]))
        frequency = np.repeat(frequency, frequency).astype(np.uint32)
        shared = frequency > 1
        grams, ids, frequency = grams[shared], ids[shared], frequency[shared]
        rows = _rows(parts + owner(ids), 2 * parts, {"grams": grams, "docs": ids, "frequency": frequency})
        return pa.Table.from_pylist([nothing | x for x in rows], schema)

    out = pa.schema(
        [("doc_id", pa.int64()), ("n", pa.int64()), ("part", pa.int32()), ("alike", pa.list_(pa.int64())), ("grams", pa.list_(pa.int64()))]
    )

    def gather(table: pa.Table) -> pa.Table:
        ids, at = np.unique(_joined(table, "sized", np.int64), return_index=True)
        sizes = _joined(table, "sizes", np.int64)[at]
        grams, owners, frequency = [], [], []
        for row in table.to_pylist():
            grams.append(np.frombuffer(row["grams"], np.uint64))
            owners.append(_unpacked(row["docs"]))
            known = np.frombuffer(row["frequency"], np.uint32)
            frequency.append(known if len(known) else np.full(len(grams[-1]), 2**32 - 1, np.uint32))
        grams, owners, frequency = np.concatenate(grams), np.searchsorted(ids, np.concatenate(owners)), np.concatenate(frequency)
        order = np.lexsort((grams, frequency, owners))
        grams, owners = grams[order], owners[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
        grams, owners = grams[new], owners[new]
        edges = np.searchsorted(owners, np.arange(len(ids) + 1))
        shared = np.diff(edges)
        may = (shared * 100 >= sizes * percent) & (sizes > 0)
        leading = sizes - (sizes * percent + 99) // 100 + 1 - (sizes - shared)
        rows = []
        for doc, n, some, lead, whole, a, b in zip(
            ids.tolist(), sizes.tolist(), may.tolist(), leading.tolist(), (shared == sizes).tolist(), edges[:-1].tolist(), edges[1:].tolist()
        ):
            if not some:
                rows.append((doc, n, -1, None, None))
                continue
            own = grams[a:b]
            key = [int(own.sum().view(np.int64)), int(mix(own).sum().view(np.int64))] if whole else [doc]
            rows.append((doc, n, -1, key, own[:lead].view(np.int64)))
            segment = own >> np.uint64(62)
            rows += [(doc, n, k, None, x.view(np.int64)) for k in range(SEGMENTS) if len(x := own[segment == k])]
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * 5, out)], schema=out)

    return (
        docs.mapInArrow(cut, PARTS)
        .groupBy("part")
        .applyInArrow(count, PARTS)
        .groupBy("part")
        .applyInArrow(gather, "doc_id long, n long, part int, alike array<long>, grams array<long>")
    )


def _similar(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b, sizes na and nb) that are similar enough; every segment counts its part of the overlap."""
    left = segments.select(F.col("doc_id").alias("a"), "part", F.col("grams").alias("x"))
    right = segments.select(F.col("doc_id").alias("b"), "part", F.col("grams").alias("y"))
    both = F.sum(F.size(F.array_intersect("x", "y")))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "part"])
        .groupBy("a", "b", "na", "nb")
        .agg(both.alias("both"))
        .where(F.expr(f"both * 100 >= {percent} * (na + nb - both)"))
        .select("a", "b")
    )


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of the documents x and y whose set sizes allow the similarity."""
    return (
        rows.where(f"x.doc_id != y.doc_id and least(x.n, y.n) * 100 >= greatest(x.n, y.n) * {percent}")
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb"))
        .distinct()
    )


def _list_tiles(rows: DataFrame) -> DataFrame:
    """Each list dealt into blocks, with a tile for every pair of its blocks."""
    blocks = F.ceil(F.col("length") / TILE_DOCS).cast("int")
    return (
        rows.select("gram", "x.doc_id", "x.n", F.pmod(F.xxhash64("x.doc_id"), blocks).alias("i"), blocks.alias("blocks"))
        .withColumn("j", F.explode(F.expr("sequence(0, blocks - 1)")))
        .where("i != j or blocks = 1")
        .select("gram", F.lit(None).cast("long").alias("hub"), "doc_id", "n", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
    )


def _hub_tiles(rows: DataFrame) -> DataFrame:
    """The documents of each hub, and those that share a list with it, dealt into blocks, with a tile for every block of one and the other."""
    docs = rows.select("hub", "x.doc_id", "x.n", F.expr("x.component = hub").alias("inside")).distinct()
    blocks = docs.groupBy("hub").agg(
        F.ceil(F.count_if("inside") / TILE_DOCS).cast("int").alias("inner"), F.ceil(F.count_if(~F.col("inside")) / TILE_DOCS).cast("int").alias("outer")
    )
    return (
        docs.join(blocks, "hub")
        .withColumn("own", F.expr("pmod(xxhash64(doc_id), if(inside, inner, outer))"))
        .withColumn("other", F.explode(F.expr("sequence(0, if(inside, outer, inner) - 1)")))
        .select(F.lit(None).cast("long").alias("gram"), "hub", "doc_id", "n", F.expr("if(inside, own, other)").alias("i"), F.expr("if(inside, other, own)").alias("j"))
    )


def _similar_in_tiles(tiles: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Connections (a, b) among the documents of each tile.

    A tile is compared as one matrix product per segment. Only a spanning star of what is
    connected leaves the task, never all pairs.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, at, owner = np.unique(np.asarray(table["doc_id"]), return_index=True, return_inverse=True)
        sizes = np.asarray(table["n"])[at]
        both = np.zeros((len(ids), len(ids)), np.float32)
        parts, grams = np.asarray(table["part"]), table["grams"].combine_chunks()
        for part in np.unique(parts):
            rows = np.flatnonzero(parts == part)
            taken = grams.take(pa.array(rows))
            _, column, times = np.unique(np.asarray(taken.flatten()), return_inverse=True, return_counts=True)
            row = np.repeat(owner[rows], np.diff(np.asarray(taken.offsets)))
            shared = times[column] > 1
            column, row = (np.cumsum(times > 1) - 1)[column[shared]], row[shared]
            order = np.argsort(column)
            column, row = column[order], row[order]
            for start in range(0, int(column[-1]) + 1 if len(column) else 0, TILE_COLUMNS):
                a, b = np.searchsorted(column, [start, start + TILE_COLUMNS])
                has = np.zeros((len(ids), int(column[b - 1]) - start + 1), np.float32)
                has[row[a:b], column[a:b] - start] = 1
                both += has @ has.T
        linked = both * 100 >= percent * (sizes[:, None] + sizes[None, :] - both)
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label[None, :], len(ids)).min(axis=1)
        found = label != np.arange(len(ids))
        return pa.table({"a": ids[label[found]], "b": ids[found]})

    return tiles.join(segments, "doc_id").groupBy("gram", "hub", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` / 100 of their word n-grams.

    Returns ``doc_id``, ``n_shingles`` (size of the document's set) and ``component_id``
    (smallest id reachable through similar documents, its own included). Texts that are
    null or have no words have no n-grams and are similar to nothing. Rows without an id
    are left out, and rows that repeat an id and its text count as one document. An id with
    several texts has a row for each. Columns other than the two named are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    if rows.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _groups(rows, width, percent)
    keyed = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    found = _groups(keyed.select(F.col("key").alias("doc_id"), "text"), width, percent).withColumnRenamed("doc_id", "key")
    found = materialize(found.join(keyed.select("key", "doc_id").distinct(), "key"))
    smallest = found.groupBy("component_id").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "component_id").select("doc_id", "n_shingles", F.col("smallest").alias("component_id"))


def _groups(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` of ``doc_id`` and ``text``, where an id has only one text."""
    found = materialize(_shared_ngrams(rows, width, percent))
    heads, segments = found.where("part = -1"), found.where("part >= 0").select("doc_id", "part", "grams")
    alike = heads.where("alike is not null").groupBy("n", "alike").agg(F.min("doc_id").alias("first"))
    alike = heads.select("doc_id", "n", "alike").join(alike, ["n", "alike"]).select("doc_id", "first")
    alike = materialize(alike)
    leading = heads.join(alike.where("doc_id = first").select("doc_id"), "doc_id").select(
        F.explode("grams").alias("gram"), "doc_id", "n"
    )
    leading = materialize(leading)

    smallest = leading.groupBy("gram").agg(F.min(F.struct("n", "doc_id")).alias("y"), F.count(F.lit(1)).alias("length"))
    star = leading.join(smallest.where("length > 1"), "gram").select(F.struct("n", "doc_id").alias("x"), "y")
    links = materialize(_similar(_pairs(star, percent), segments, percent))
    groups = connected_components(links, "a", "b")

    grown = leading.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "gram", F.struct("n", "doc_id", F.coalesce("component", "doc_id").alias("component")).alias("x")
    )
    lists = grown.groupBy("gram").agg(
        F.min("x.component").alias("low"), F.max("x.component").alias("high"), F.count(F.lit(1)).alias("length")
    )
    grown = materialize(grown.join(lists.where("low < high").select("gram", "length"), "gram"))
    size = F.count(F.lit(1))
    hubs = grown.where(F.col("length") > SHORT_LIST).groupBy("gram", "length", F.col("x.component").alias("hub")).agg(size.alias("members"))
    grown = materialize(grown.drop("length").join(hubs.where("members * 2 > length").select("gram", "hub"), "gram", "left"))
    others = grown.where("hub is null or x.component != hub").select("gram", "x")
    others = materialize(others.join(others.groupBy("gram").agg(size.alias("length")), "gram"))
    short = others.where(F.col("length") <= SHORT_LIST)
    short = short.join(short.select("gram", F.col("x").alias("y")), "gram").where("x.component < y.component")
    close = _similar(_pairs(short, percent), segments, percent)
    tiles = _list_tiles(others.where(F.col("length") > SHORT_LIST)).union(_hub_tiles(grown.where("hub is not null")))
    links = links.union(materialize(close.union(_similar_in_tiles(tiles, segments, percent))))
    groups = connected_components(links, "a", "b")
    return (
        heads.select("doc_id", F.col("n").alias("n_shingles"))
        .join(alike, "doc_id", "left")
        .withColumn("node", F.coalesce("first", "doc_id"))
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`near_duplicates` over the documents table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
