"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.operators.hierarchy import chain_depths
from tabula.session import materialize_observed


def linked_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, first)``: every id with a link to another one, and the smallest id that links lead to.

    Each id follows its smallest neighbour, if that is smaller. These pointers never form a
    loop, so pointer jumping finds where each walk ends. Ids that end together become one, and
    the links left between them are the next round's; there are fewer ids every time, however
    long the chains. Links to nothing or to the id itself are ignored.
    """
    a, b = F.col(left), F.col(right)
    pairs = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    pairs, stats = materialize_observed(pairs, count=F.count(F.lit(1)))
    first = pairs.select(F.col("high").alias("node")).union(pairs.select("low")).distinct().withColumn("first", F.col("node"))
    while stats["count"]:
        both = pairs.union(pairs.select("low", "high")).toDF("id", "other")
        smallest = both.groupBy("id").agg(F.min("other").alias("up"))
        ends = chain_depths(smallest.withColumn("up", F.when(F.col("up") < F.col("id"), F.col("up"))), "id", "up").select("id", "top")
        first, _ = materialize_observed(
            first.join(ends, first["first"] == ends["id"], "left").select("node", F.coalesce("top", "first").alias("first"))
        )
        low, high = ends.toDF("low", "new_low"), ends.toDF("high", "new_high")
        merged = pairs.join(low, "low").join(high, "high").where("new_low != new_high")
        pairs, stats = materialize_observed(
            merged.select(F.greatest("new_low", "new_high").alias("high"), F.least("new_low", "new_high").alias("low")).distinct(),
            count=F.count(F.lit(1)),
        )
    return first
