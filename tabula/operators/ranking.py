"""Top-k style selections that keep ties, written so no group is sorted in one task.

A ``RANK() OVER (PARTITION BY g ORDER BY x) = 1`` filter finishes each group in a
single task. Spark's partial window-group limit trims each map task to its own
winners first, but ties are all winners: when a large share of a group ties (a
group whose values are all NULL ranks every row first) that one task still sorts
them all. The selections here instead reduce each group to its best value with a
partial (map-side) aggregate and join that small table back, keeping every row
that equals it, so tied rows stay spread over the tasks that read them. Spark
broadcasts the reduced side when its measured size allows; otherwise it shuffles
both sides and splits skewed partitions (AQE).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_group_extreme(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    *,
    largest: bool = False,
) -> DataFrame:
    """Rows whose ``value`` equals the lowest (or highest) value of their group.

    Groups compare NULL-safely, so rows with a NULL key form one group. NULL values
    rank after every number: they are kept only in a group whose values are all NULL.
    """
    pick = F.max if largest else F.min
    keys = [f"__key{i}" for i in range(len(group_cols))]
    best = df.groupBy(*[F.col(g).alias(k) for g, k in zip(group_cols, keys)]).agg(
        pick(value).alias("__best")
    )
    cond = [df[g].eqNullSafe(best[k]) for g, k in zip(group_cols, keys)]
    return (
        df.join(best, cond, "inner")
        .where(F.col(value).eqNullSafe(F.col("__best")))
        .drop("__best", *keys)
    )


def rows_at_global_extreme(df: DataFrame, value: str | Column, *, largest: bool = False) -> DataFrame:
    """Every row whose ``value`` equals the global minimum (or maximum); ties kept.

    The extreme is an uncorrelated scalar subquery: a one-row aggregate that Spark
    evaluates once and inlines as a literal into the filter.
    """
    v = F.col(value) if isinstance(value, str) else value
    pick = F.max if largest else F.min
    return df.where(v == df.agg(pick(v)).scalar())


def rows_at_extreme_of_small_table(df: DataFrame, value: str, *, largest: bool = False) -> DataFrame:
    """:func:`rows_at_global_extreme` for a table bounded by a dimension, such as one
    row per class.

    A window over the whole table finds the extreme inside the same job instead of a
    separate subquery job. The window runs in one task, so use it only where the row
    count is bounded by a dimension table, never for tables that grow with the facts.
    """
    pick = F.max if largest else F.min
    return (
        df.withColumn("__extreme", pick(value).over(Window.partitionBy()))
        .where(F.col(value) == F.col("__extreme"))
        .drop("__extreme")
    )


def top_row(df: DataFrame, *order: Column) -> DataFrame:
    """The first row in ``order`` (at most one row).

    Planned as TakeOrderedAndProject: each partition keeps its own best row and only
    those reach the final task.
    """
    return df.orderBy(*order).limit(1)
