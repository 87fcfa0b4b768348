"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.session import materialize_observed


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has an edge to another one.

    Alternates two rewritings until nothing changes: each node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Links stay
    distributed, a node with very many links is aggregated before it is shuffled, and
    the number of passes grows with the logarithm of the graph, not with its diameter.
    Nulls and loops are ignored; without edges the result is empty.
    """
    a, b = F.col(left), F.col(right)
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (
            links.join(smallest, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        links, now = materialize_observed(
            links,
            n=F.count(F.lit(1)),
            digest=F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)),
        )
        if now == state or not now["n"]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        state = now
