"""Row numbers over a total order, computed without funnelling rows through one task.

``ROW_NUMBER() OVER (ORDER BY …)`` with no partition moves every row into a single
task. Here the rows are range-partitioned and sorted instead, each row takes its
position inside its partition, and partition sizes (one row per partition, a bound
set by the partition count, not the data) turn those positions into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def with_row_numbers(df: DataFrame, *order: Column, name: str = "row_no") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``.

    ``order`` must be total (end it with a unique key) for the numbers to be
    reproducible. The range-sorted rows are written once with their positions, so
    the partition layout that the numbering depends on is fixed on reliable storage.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(ordered.withColumn("__pos", F.monotonically_increasing_id()))
    part = F.shiftright("__pos", _POSITION_BITS)
    sizes = indexed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__start"),
    )
    local = F.col("__pos") - F.shiftleft(F.col("__part"), _POSITION_BITS)
    return (
        indexed.withColumn("__part", part)
        .join(F.broadcast(starts), "__part")
        .withColumn(name, (F.col("__start") + local + 1).cast("bigint"))
        .drop("__part", "__pos", "__start")
    )
