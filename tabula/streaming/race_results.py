"""Per-car race statistics kept up to date while result files keep arriving.

Race results land as Parquet files in a folder, race day after race day. Instead of
rescanning every result for each report, a Structured Streaming query reduces each
new micro-batch to one partial row per car value and writes it as its own batch
folder of a rollup table. Reports then sum the partial rows, which is the same
arithmetic as :func:`tabula.plans.racing.results_by_car` over all results at once.

Each batch is written with ``overwrite`` into ``<rollup>/batch=<id>``: if a batch is
replayed after a failure it replaces its own output, so every result is counted
exactly once. The stream's checkpoint lies in the rollup folder unless a location is
given, so a later application resumes where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabula.functions import mean_of_ints
from tabula.plans.racing import results_by_car
from tabula.sources import SCHEMAS


def start_car_statistics_rollup(
    spark: SparkSession,
    results_folder: str,
    rollup_folder: str,
    checkpoint_location: str | None = None,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start folding new files of ``results_folder`` into ``rollup_folder``.

    With ``available_now`` the query processes every file present at start and stops;
    otherwise it runs on ``processing_time`` triggers until stopped.
    """
    if checkpoint_location is None:
        checkpoint_location = f"{rollup_folder.rstrip('/')}/_checkpoint"
    stream = spark.readStream.schema(SCHEMAS["results"]).parquet(results_folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        results_by_car(batch).write.mode("overwrite").parquet(f"{rollup_folder.rstrip('/')}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def car_statistics_from_rollup(spark: SparkSession, rollup_folder: str, cars: DataFrame) -> DataFrame:
    """Per raced car, from the rollup: the columns of
    :func:`tabula.plans.racing.car_statistics`."""
    partial = spark.read.parquet(rollup_folder)
    per_car = partial.groupBy("car").agg(
        F.sum("race_count").alias("race_count"),
        F.sum("finished_count").alias("finished_count"),
        F.sum("position_sum").alias("position_sum"),
    )
    named = cars.select(F.col("name").alias("car_name"), F.col("class").alias("car_class"))
    return named.join(per_car, named["car_name"] == per_car["car"], "inner").select(
        "car_name",
        "car_class",
        "race_count",
        "finished_count",
        "position_sum",
        mean_of_ints("position_sum", "finished_count").alias("mean_position"),
    )
