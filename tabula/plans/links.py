"""Links between the tables: which rows name nothing, which are never named, and which names were mistyped."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.session import ensure_checkpoint_dir, materialize
from tabula.sources import Source, open_tables

# Every link of the tables, child to parent.
LINKS: dict[str, str] = {
    "motorcycle.model": "vehicle.model",
    "car.model": "vehicle.model",
    "bicycle.model": "vehicle.model",
    "results.car": "cars.name",
    "cars.class": "classes.class",
    "booking.id_customer": "guest.id_customer",
    "booking.id_room": "room.id_room",
    "room.id_hotel": "hotel.id_hotel",
    "employees.managerid": "employees.employeeid",
    "employees.departmentid": "departments.departmentid",
    "employees.roleid": "roles.roleid",
    "projects.departmentid": "departments.departmentid",
    "tasks.assignedto": "employees.employeeid",
}


def unmatched_rows(spark: SparkSession, source: Source, link: str) -> DataFrame:
    """The child's rows whose value names no parent, such as those of ``"booking.id_room"``. NULL names nothing and isn't wrong."""
    tables = open_tables(spark, source)
    (child, column), (parent, key) = link.split("."), LINKS[link].split(".")
    known = tables[parent].select(F.col(key).alias("known_value")).distinct()
    rows = tables[child].where(F.col(column).isNotNull())
    return rows.join(known, F.col(column) == F.col("known_value"), "left_anti")


def _counts(spark: SparkSession, source: Source, link: str) -> DataFrame:
    tables = open_tables(spark, source)
    (child, column), (parent, key) = link.split("."), LINKS[link].split(".")
    named = tables[child].groupBy(F.col(column).alias("named")).agg(F.count(F.lit(1)).alias("children"))
    present = tables[parent].groupBy(F.col(key).alias("present")).agg(F.count(F.lit(1)).alias("parents"))

    def rows(count: str, condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col(count))), F.lit(0)).cast("bigint")

    return named.join(present, F.col("named") == F.col("present"), "full").agg(
        F.lit(link).alias("child"),
        F.lit(LINKS[link]).alias("parent"),
        rows("children", "true").alias("row_count"),
        rows("children", "named is null").alias("null_count"),
        rows("children", "named is not null and parents is null").alias("unmatched_count"),
        rows("parents", "children is null").alias("unused_count"),
    )


def link_audit(spark: SparkSession, source: Source, quarantine: str | None = None) -> DataFrame:
    """One row per link of :data:`LINKS`: the child's rows, those without a value, those whose value
    names no parent, and the parent's rows that nothing names. Repeated rows count each time.

    The unmatched rows are written to ``<quarantine>/<child>`` for whoever mends them; without
    a folder they go to a new one under ``spark.checkpoint.dir``. Both sides are added up by
    value before they meet, so a parent with very many children is one row by then.
    """
    quarantine = quarantine or f"{ensure_checkpoint_dir(spark).rstrip('/')}/unmatched-{uuid.uuid4().hex}"
    result = None
    for link in LINKS:
        unmatched_rows(spark, source, link).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/{link}")
        counts = _counts(spark, source, link)
        result = counts if result is None else result.unionAll(counts)
    return result


# Links between names that people type, where case and outer spaces go wrong.
NAME_LINKS = ("results.car", "cars.class", "car.model", "motorcycle.model", "bicycle.model")


def meant_values(spark: SparkSession, source: Source, link: str) -> DataFrame:
    """``(child, value, row_count, meant)`` for every child value that names no parent exactly.

    ``meant`` is the one parent value that differs from it only by case and outer spaces,
    NULL if there is none or more than one. Both sides are distinct values by then.
    """
    tables = open_tables(spark, source)
    (child, column), (parent, key) = link.split("."), LINKS[link].split(".")
    parents = tables[parent].select(F.col(key).alias("known")).where("known is not null").distinct()
    alike = parents.groupBy(F.lower(F.trim("known")).alias("plain")).agg(F.min("known").alias("low"), F.max("known").alias("high"))
    values = tables[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    odd = values.join(parents, F.col("value") == F.col("known"), "left_anti")
    return odd.join(alike, F.lower(F.trim("value")) == F.col("plain"), "left").select(
        F.lit(link).alias("child"), "value", "row_count", F.when(F.col("low") == F.col("high"), F.col("low")).alias("meant")
    )


def mended_links(spark: SparkSession, source: Source, mended: str | None = None) -> DataFrame:
    """:func:`meant_values` of all :data:`NAME_LINKS`, and a copy of each child table with the meant names.

    The copies are written to ``<mended>/<child table>``, by default in a new folder under
    ``spark.checkpoint.dir``. They hold every row, repeats included, and differ only where one
    parent is meant.
    """
    folder = (mended or f"{ensure_checkpoint_dir(spark).rstrip('/')}/mended-{uuid.uuid4().hex}").rstrip("/")
    tables, result = open_tables(spark, source), None
    for link in NAME_LINKS:
        child, column = link.split(".")
        found = materialize(meant_values(spark, tables, link))
        changes = found.where("meant is not null").select(F.col("value").alias("wrong"), "meant")
        rows = tables[child]
        names = [F.coalesce("meant", column).alias(column) if x == column else F.col(x) for x in rows.columns]
        rows.join(changes, F.col(column) == F.col("wrong"), "left").select(*names).write.mode("overwrite").parquet(f"{folder}/{child}")
        result = found if result is None else result.unionAll(found)
    return result
