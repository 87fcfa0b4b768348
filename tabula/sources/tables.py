"""Declared schemas of the input tables and a uniform way to open them.

Every query takes ``source``: either a folder holding one ``<table>.parquet`` per
table, or a mapping from table name to an existing DataFrame (handy for tests and
for inputs that another job has already built). Parquet is read with the declared
schema below, never an inferred one, so a file whose types drift fails loudly at
scan time instead of silently changing the query's arithmetic.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark DDL of every table the analyses read. Keys: the first column of each table
# is unique except in ``results`` and ``projects``, which have no key.
SCHEMAS: dict[str, str] = {
    # race results
    "classes": "class string, country string",
    "cars": "name string, class string",
    "results": "car string, race string, position int",
    # hotel bookings
    "hotel": "id_hotel bigint, name string",
    "room": "id_room bigint, id_hotel bigint, price decimal(10,2)",
    "guest": "id_customer bigint, name string, email string, phone string",
    "booking": (
        "id_booking bigint, id_customer bigint, id_room bigint, "
        "check_in_date date, check_out_date date"
    ),
    # organisation chart
    "employees": "employeeid bigint, name string, managerid bigint, departmentid bigint, roleid bigint",
    "departments": "departmentid bigint, departmentname string",
    "roles": "roleid bigint, rolename string",
    "projects": "projectname string, departmentid bigint",
    "tasks": "taskid bigint, taskname string, assignedto bigint",
    # vehicle catalogue: a supertype table and one table per kind, linked by model
    "vehicle": "maker string, model string, type string",
    "car": "model string, horsepower int, engine_capacity decimal(4,2), price decimal(10,2)",
    "motorcycle": (
        "model string, horsepower int, engine_capacity decimal(4,2), price decimal(10,2), type string"
    ),
    "bicycle": "model string, gear_count int, price decimal(10,2)",
}

# Columns of the files read so far, per application and path: a table's files are looked into once.
_COLUMNS: dict[tuple[str, str], frozenset[str]] = {}

Source = Union[str, Mapping[str, DataFrame]]


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema; a column that the files lack is an error."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    known = spark.sparkContext.applicationId, path
    if not _COLUMNS.get(known, frozenset()) >= set(schema_of(name).names):
        _COLUMNS[known] = frozenset(spark.read.parquet(path).columns)
    missing = set(schema_of(name).names) - _COLUMNS[known]
    if missing:
        raise ValueError(f"table {name} has no column {', '.join(sorted(missing))}: {path}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessor over a source: ``Tables(spark, source)["cars"]``."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def __getitem__(self, name: str) -> DataFrame:
        if isinstance(self.source, str):
            return read_table(self.spark, self.source, name)
        df = self.source[name]
        if name in SCHEMAS:
            # Align columns to the declared order and types; extra columns are dropped.
            wanted = schema_of(name)
            return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])
        return df


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
