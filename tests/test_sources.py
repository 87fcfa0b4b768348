"""Table sources and session helpers."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabula.functions import sorted_distinct_list
from tabula.session import ensure_checkpoint_dir, materialize_observed
from tabula.sources import SCHEMAS, open_tables, read_table, schema_of


def test_parquet_is_read_with_the_declared_schema(spark, data_root):
    folder = str(data_root / "sf0.001")
    for name in ["results", "room", "booking", "employees"]:
        df = read_table(spark, folder, name)
        assert df.schema == schema_of(name), name


def test_mapping_sources_are_aligned_to_the_declared_columns(spark):
    raw = spark.createDataFrame(
        [("2024-02-28", 7, "x", 10, 3, None)],
        "check_in_date string, id_booking int, extra string, id_room int, id_customer int, check_out_date string",
    )
    booking = open_tables(spark, {"booking": raw})["booking"]
    assert booking.columns == [f.name for f in schema_of("booking").fields]
    assert booking.first() == (7, 3, 10, datetime.date(2024, 2, 28), None)


def test_every_declared_schema_parses():
    for name in SCHEMAS:
        assert len(schema_of(name).fields) >= 2


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = ensure_checkpoint_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()


def test_materialised_rows_and_observed_counts(spark):
    df = spark.createDataFrame([(1, Decimal("1.50")), (2, None)], "k long, v decimal(10,2)")
    out, stats = materialize_observed(df, rows=F.count(F.lit(1)), priced=F.count("v"))
    assert stats == {"rows": 2, "priced": 1}
    assert sorted(out.collect()) == sorted(df.collect())
    assert out.schema == df.schema


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("Kestrel", "GT 1")], "name string, klass string").write.parquet(f"{tmp_path}/cars.parquet")
    with pytest.raises(ValueError, match="table cars has no column class"):
        read_table(spark, str(tmp_path), "cars")


def test_a_collation_orders_names_but_keeps_both_spellings(spark):
    names = spark.createDataFrame([("Alder Inn",), ("ALDER INN",), ("birch",), ("Alder Inn",)], "name string")
    listed = names.agg(sorted_distinct_list("name", collation="UNICODE_CI").alias("x")).first()["x"]
    assert sorted(listed.split(", ")) == ["ALDER INN", "Alder Inn", "birch"]
