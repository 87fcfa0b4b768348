"""Place documents on shards by a tree of weighted hash draws.

The tree has regions, racks and shards. At each level every child draws a number from the
document's id and the child's name, scaled by the child's weight, and the best draw wins.
A draw depends on nothing else, so documents move only into children whose weight grows or
out of children whose weight shrinks. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.totals import running_total

Tree = dict[str, "Tree"] | dict[str, tuple[int, float]]


def even_tree(regions: int = 4, racks: int = 2, shards: int = 2) -> Tree:
    """Shards numbered from 0, all of weight 1."""
    number = iter(range(regions * racks * shards))
    return {f"region{a}": {f"rack{b}": {f"shard{c}": (next(number), 1.0) for c in range(shards)} for b in range(racks)} for a in range(regions)}


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own: only documents that it takes move."""
    return tree | {f"region{len(tree)}": {"rack0": {"shard0": (shard, weight)}}}


def _weight(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_weight, node.values()))


def shard_of(id_column: Column, tree: Tree, path: str = "") -> Column:
    """The number of the shard that the tree gives to an id."""
    children = [(f"{path}/{name}", node) for name, node in tree.items() if _weight(node) > 0]
    if len(children) == 1:
        name, node = children[0]
        return F.lit(node[0]) if isinstance(node, tuple) else shard_of(id_column, node, name)

    def draw(name: str, weight: float) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(id_column, F.lit(name)), 11) + 0.5) / float(1 << 53)
        return -F.log(chance) / weight

    draws = [draw(name, _weight(node)) for name, node in children]
    best = F.least(*draws)
    target = None
    for own, (name, node) in zip(draws, children):
        inner = F.lit(node[0]) if isinstance(node, tuple) else shard_of(id_column, node, name)
        target = F.when(own == best, inner) if target is None else target.when(own == best, inner)
    return target


def place_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` per document.

    ``slot`` numbers a shard's documents from 0 without gaps, by id. ``grown_shard`` is the
    place in the tree ``grown``. Null texts count as empty, and rows with the same id, null
    included, share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
        F.lit(1).cast("long").alias("one"),
    )
    rows = running_total(rows, "one", "shard", F.col("doc_id"), F.col("text_crc32"), name="slot")
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")


def place_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`place_documents` over the documents table, on 16 even shards and on 17."""
    tree = even_tree()
    placed = place_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tree, with_region(tree, 16))
    return placed.withColumn("law", F.lit("key"))
