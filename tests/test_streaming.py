"""The streaming rollup gives the same per-car statistics as one batch over all files."""

import tempfile

from fixtures import RACING

from tabula.plans.racing import car_statistics
from tabula.sources import schema_of
from tabula.streaming import car_statistics_from_rollup, start_car_statistics_rollup


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rollup_matches_batch_statistics_as_files_arrive(spark):
    work = tempfile.mkdtemp(prefix="tabula-stream-")
    incoming, rollup, checkpoint = f"{work}/incoming", f"{work}/rollup", f"{work}/checkpoint"
    cars = spark.createDataFrame(RACING["cars"], schema_of("cars"))
    rows = RACING["results"]
    first, second = rows[:10], rows[10:]

    spark.createDataFrame(first, schema_of("results")).write.mode("append").parquet(incoming)
    start_car_statistics_rollup(spark, incoming, rollup, checkpoint).awaitTermination()
    expected = car_statistics(cars, spark.createDataFrame(first, schema_of("results")))
    assert sorted_rows(car_statistics_from_rollup(spark, rollup, cars)) == sorted_rows(expected)

    spark.createDataFrame(second, schema_of("results")).write.mode("append").parquet(incoming)
    start_car_statistics_rollup(spark, incoming, rollup, checkpoint).awaitTermination()
    expected = car_statistics(cars, spark.createDataFrame(rows, schema_of("results")))
    assert sorted_rows(car_statistics_from_rollup(spark, rollup, cars)) == sorted_rows(expected)


def test_each_rollup_keeps_its_own_progress(spark):
    work = tempfile.mkdtemp(prefix="tabula-stream-")
    spark.createDataFrame(RACING["results"], schema_of("results")).write.parquet(f"{work}/incoming")
    cars = spark.createDataFrame(RACING["cars"], schema_of("cars"))
    for _ in range(2):  # the second start finds the progress in the rollup folder, whatever the session's own folders
        start_car_statistics_rollup(spark, f"{work}/incoming", f"{work}/a").awaitTermination()
    start_car_statistics_rollup(spark, f"{work}/incoming", f"{work}/b").awaitTermination()
    expected = sorted_rows(car_statistics(cars, spark.createDataFrame(RACING["results"], schema_of("results"))))
    for name in ("a", "b"):
        assert sorted_rows(car_statistics_from_rollup(spark, f"{work}/{name}", cars)) == expected
