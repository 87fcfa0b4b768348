"""Running totals over a global order, without moving a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id numbers the rows of a partition in its low 33 bits


def running_total(df: DataFrame, value: str, key: str, *order: Column, name: str = "total") -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of ``key`` up to this one in ``order``, and ``row_id``.

    Rows are range-sorted by key and order and written once, which fixes their places. Each
    range sums for itself; what the ranges before it hold is added from a table with a row
    per range and key. ``row_id`` is unique and follows the order.
    """
    order = (F.col(key), *order)
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("range", F.shiftright("row_id", _ROW_BITS))
    sums = placed.groupBy(key, "range").agg(F.sum(value).alias("before"))
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("before").over(earlier), F.lit(0)))
    own = Window.partitionBy(key, "range").orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn(name, F.sum(value).over(own)).join(sums, [key, "range"]).withColumn(name, F.col(name) + F.col("before")).drop("range", "before")
