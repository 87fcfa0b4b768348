"""Rows that no other row beats in three figures at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 32  # bits of an int


def unbeaten(df: DataFrame, group: str, high: str, low: str, cost: str) -> DataFrame:
    """``(group, high, low, cost)`` of the rows that no row of their group beats, once each.

    More is better for ``high`` (an int), less for ``low`` and ``cost``. A row beats another if it is at
    least as good in all three and better in one. No figure may be null.

    Rows are never compared in pairs. Only the lowest ``cost`` of equal ``high`` and ``low`` can
    stay. Of two different values of ``high``, the larger has a one at the highest bit in which
    they differ, and the bits above it agree. So each row joins one table per bit, keyed by the
    bits above: ones offer the lowest cost up to each ``low``, zeros look it up. Such a table
    has at most one row per value of ``low``, however many rows the group has.
    """
    best = df.groupBy(group, high, low).agg(F.min(cost).alias(cost))
    by_low = Window.partitionBy(group, high).orderBy(low)
    cheaper = F.min(cost).over(by_low.rowsBetween(Window.unboundedPreceding, -1))
    best = best.withColumn("_before", cheaper).where(F.col("_before").isNull() | (F.col(cost) < F.col("_before"))).drop("_before")

    shifted = F.col(high).cast("long") + F.lit(1 << (LEVELS - 1))
    placed = best.withColumn("_shifted", shifted).withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    placed = placed.withColumn("_one", F.expr("shiftright(_shifted, _bit) & 1") == 1).withColumn("_above", F.expr("shiftright(_shifted, _bit + 1)"))
    table = [group, "_bit", "_above"]
    offers = placed.groupBy(*table, low).agg(F.min(F.when(F.col("_one"), F.col(cost))).alias("_offer"))
    offers = offers.withColumn("_offer", F.min("_offer").over(Window.partitionBy(*table).orderBy(low))).where("_offer is not null")
    beaten = placed.where("not _one").join(offers, [*table, low]).where(F.col("_offer") <= F.col(cost)).select(group, high, low).distinct()
    return best.join(beaten, [group, high, low], "left_anti").select(group, high, low, cost)
