"""Near duplicates among embeddings: every pair with a cosine of at least a threshold.

Vectors are dealt to cells around centres fitted on a bounded sample. Two cells are compared
only if their centres, less the widest angle of a vector in either, are within the threshold's
angle, which loses no pair. Cells are cut into blocks of bounded size, and two blocks are
compared as a tile. There the vectors are turned so that their leading dimensions carry most
of the variance: these are compared first, with the lengths of what is left bounding the rest,
and only pairs that can still reach the threshold are finished in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.components import connected_components
from tabula.session import materialize

SAMPLE = 5_000
BLOCK_BYTES = 4 << 20  # vectors of one side of a tile
MOST_CENTRES = 1_024
STRIP = 512
LEADING = 12
FINISH = 1 << 16
ROUNDING = 1e-9


def _sample(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Unit vectors from a bounded sample, per vector length. What is fitted on them decides only how fast the result is found."""
    sample = vectors.sample(min(1.0, SAMPLE / max(count, 1)), seed=3).select("vector").limit(2 * SAMPLE).collect()
    by_length: dict[int, list] = {}
    for row in sample:
        by_length.setdefault(len(row[0]), []).append(row[0])
    return {n: _unit(np.array(x)) for n, x in by_length.items() if len(x) > 1}


def _axes(x: np.ndarray) -> np.ndarray:
    """Principal axes, the one with the most variance first."""
    return np.linalg.eigh(np.cov(x, rowvar=False).reshape(x.shape[1], -1))[1][:, ::-1]


def _centres(x: np.ndarray, many: int) -> np.ndarray:
    """Up to ``many`` directions that the vectors gather around."""
    centres = x[np.random.default_rng(4).permutation(len(x))[:many]]
    for _ in range(5):
        own = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        sums = sums[np.abs(sums).max(axis=1) > ROUNDING]
        centres = _unit(sums) if len(sums) else centres
    return centres


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _near_cells(centres: np.ndarray, radii: dict[int, float], threshold: float) -> list[tuple[int, list[int]]]:
    """For each cell in use, the cells from itself on that can hold a vector linked to one of its own."""
    used = np.array(sorted(radii))
    radius = np.array([radii[u] for u in used])
    reach = np.arccos(threshold) + 1e-6
    near = _angles(centres[used] @ centres[used].T) <= radius[:, None] + radius + reach
    np.fill_diagonal(near, True)
    return [(int(u), used[k:][near[k, k:]].tolist()) for k, u in enumerate(used)]


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _linked(x: np.ndarray, y: np.ndarray, axes: np.ndarray | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of x and y whose cosine reaches the threshold, for a strip of x at a time."""
    x, y = _unit(x), _unit(y)
    a, b = (x, y) if axes is None else (x @ axes, y @ axes)
    rest = [np.sqrt((z[:, LEADING:] ** 2).sum(axis=1)) for z in (a, b)]
    for top in range(0, len(x), STRIP):
        strip = slice(top, top + STRIP)
        i, j = np.nonzero(a[strip, :LEADING] @ b[:, :LEADING].T + np.outer(rest[0][strip], rest[1]) >= threshold - ROUNDING)
        i += top
        keep = [np.einsum("ij,ij->i", x[i[k : k + FINISH]], y[j[k : k + FINISH]]) >= threshold for k in range(0, len(i), FINISH)]
        keep = np.concatenate(keep) if keep else np.zeros(0, bool)
        yield i[keep], j[keep]


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest number that links lead to, for each of ``size`` numbers."""
    root, before = np.arange(size), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
    return root


def embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at or above the threshold), ``component_id`` (smallest id
    reachable by links, its own included) and ``kept`` (the id is its component's) per vector.

    Null or zero vectors and those that hold nulls, NaN or infinity link with nothing, nor do
    vectors of different lengths. Equal vectors are compared once and count as often as they
    occur. Rows that repeat an id are vectors of their own. Only the two named columns are read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    sound = F.expr(
        "vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0) "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) != double('infinity'))"
    )
    sound = F.coalesce(sound, F.lit(False))
    distinct = rows.where(sound).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("times"))
    distinct = materialize(distinct.withColumn("key", F.monotonically_increasing_id()))
    count = distinct.count()
    sample = _sample(distinct, count)
    axes = {n: _axes(x) for n, x in sample.items()}
    centres = {n: _centres(x, min(MOST_CENTRES, -(-count * 8 * n // BLOCK_BYTES))) for n, x in sample.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(np.asarray(batch["vector"].offsets))
            for n in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == n))
                own = np.asarray(part["vector"].flatten()).reshape(-1, n)
                cosines = _unit(own) @ centres[n].T if n in centres else np.ones((len(own), 1))
                yield pa.RecordBatch.from_pydict(
                    {"key": part["key"], "times": part["times"], "n": np.full(len(own), n), "u": cosines.argmax(axis=1)}
                    | {"angle": _angles(cosines.max(axis=1)), "vector": pa.array([x.tobytes() for x in own], pa.binary())}
                )

    dealt = materialize(distinct.mapInArrow(deal, "key long, times long, n long, u long, angle double, vector binary"))
    cell = ["n", "u"]
    # A sampled length has at most MOST_CENTRES cells; other lengths have one cell each, which stays on the executors.
    radii: dict[int, dict[int, float]] = {}
    for row in dealt.where(F.col("n").isin(list(centres))).groupBy(*cell).agg(F.max("angle").alias("angle")).collect():
        radii.setdefault(row["n"], {})[row["u"]] = row["angle"]
    near = [(n, u, cells) for n, some in radii.items() for u, cells in _near_cells(centres[n], some, threshold)]
    near = vectors.sparkSession.createDataFrame(near, "n long, u long, near array<long>")

    rows_a_block = F.greatest(F.lit(64), F.expr(f"{BLOCK_BYTES} div (8 * n)"))
    blocks = dealt.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / rows_a_block).alias("blocks"))
    members = dealt.drop("angle").join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).drop("blocks")
    blocks = blocks.select(*cell, F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    other = blocks.select("n", F.col("u").alias("u2"), F.col("block").alias("block2"))
    tiles = (
        blocks.join(near, cell, "left")
        .select(*cell, "block", F.explode(F.coalesce("near", F.array("u"))).alias("u2"))
        .join(other, ["n", "u2"])
        .where("u != u2 or block <= block2")
        .withColumn("tile", F.struct("n", "u", "block", "u2", "block2"))
    )
    sides = tiles.select("tile", *cell, "block", F.lit(0).alias("side")).union(
        tiles.where("u != u2 or block != block2").select("tile", "n", "u2", "block2", F.lit(1))
    )

    def compare(table: pa.Table) -> pa.Table:
        n, side = table["n"][0].as_py(), np.asarray(table["side"])
        keys, times = np.asarray(table["key"]), np.asarray(table["times"])
        own = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(-1, n)
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        same = not len(right)
        other = left if same else right
        links, pairs = np.zeros(len(keys)), []
        for i, j in _linked(own[left], own[other], axes.get(n), threshold):
            i, j = left[i], other[j]
            if same:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, times[j], len(keys)) + np.bincount(j, times[i], len(keys))
            root = _roots(len(keys), i, j)
            moved = np.flatnonzero(root != np.arange(len(keys)))
            pairs.append((moved, root[moved]))
        label = _roots(len(keys), *(np.concatenate(x) for x in zip(*pairs)))
        found = links > 0
        return pa.table({"key": keys[found], "links": links[found].astype(np.int64), "root": keys[label[found]]})

    keyed = members.withColumnRenamed("n", "size").join(
        sides.withColumnRenamed("n", "size"), ["size", "u", "block"]
    ).select("tile", "side", F.col("size").alias("n"), "key", "times", "vector")
    found = materialize(keyed.groupBy("tile").applyInArrow(compare, "key long, links long, root long"))
    groups = materialize(connected_components(found.select("key", "root"), "key", "root")).withColumnRenamed("node", "key")
    first = groups.join(distinct.select("key", "id"), "key").groupBy("component").agg(F.min("id").alias("first"))
    result = (
        distinct.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(groups.join(first, "component"), "key", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
            F.coalesce("first", "id").alias("component_id"),
        )
    )
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where(sound).join(result, "vector").select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(False)))


def embedding_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`embedding_duplicates` over the embeddings table."""
    return embedding_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
