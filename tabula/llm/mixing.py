"""Mix sources to target weights by weighted fair queueing.

Every source's documents stand in shuffled order, repeated if its target asks for more than
it has. A document's virtual finish time is what its source has handed out by then, divided
by the source's target. All documents are sorted by that time and taken until the budget is
full, so at any point each source has contributed its share. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.totals import running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share the total of
    all sizes. A target stops at ``repeats`` times the source's size; the excess goes to the
    others by weight until none is above. The table has a row per source and is handled whole.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * repeats)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("full", F.col("most") / F.col("weight") <= left / open_weight)
    left = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(F.col("full"), F.col("most").cast("double")).otherwise(left * F.col("weight") / open_weight)
    return rows.withColumn("target", share).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    repeats: int = 3,
    seed: int = 1,
    id_column: str = "doc_id",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """How often the mix takes each document, as ``copies`` (0 to ``repeats``), with ``size`` in words,
    the source's ``source_size`` and ``target``, and ``taken``, the words of all copies.

    ``docs`` has the id column, ``text`` and ``source``; null texts have no words and are
    never taken. The order depends on ids, sources and ``seed`` only, so reruns agree. The
    finish time is taken at a document's middle, so a source passes its target by half a
    document at most. The mix ends where all sources together reach the budget: a document so
    long that it overshoots by much leaves less for the others. Rows that repeat an id are queued each for itself; the columns named in
    ``carry`` are returned too and can tell them apart.
    """
    size = word_count(F.col("text"))
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    rows = docs.select(F.col(id_column).alias("doc_id"), "source", key.alias("queue"), size.alias("size"), *carry)
    queued = running_total(rows, "size", "queue", F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size"), name="handed")
    targets = source_targets(queued.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    targets = targets.withColumn("queue", key).drop("source")
    queued = queued.join(targets, "queue")

    middle = F.col("turn") * F.col("source_size") + F.col("handed") - F.col("size") / 2
    # At time 1 every source has reached its target, give or take half a document. What finishes long after is past the budget.
    copies = (
        queued.where("size > 0 and target > 0")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .select("row_id", "size", (middle / F.col("target")).alias("finish"), F.lit(0).alias("all"))
        .where("finish <= 1.5")
        .withColumnRenamed("row_id", "queued_id")
    )
    budget = F.broadcast(queued.agg(F.sum("size").alias("budget")))
    taken = running_total(copies, "size", "all", F.col("finish"), F.col("queued_id"))
    taken = taken.join(budget).where(F.col("total") - F.col("size") / 2 <= F.col("budget"))
    taken = taken.groupBy(F.col("queued_id").alias("row_id")).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    copies = F.coalesce("copies", F.lit(0))
    return queued.join(taken, "row_id", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), *carry
    )


def mix_sources_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`mix_sources` over the documents table."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
