"""Race results taken in as they arrive: each stored once, those that name no car set aside.

Result files land in a folder, some of them more than once. A Structured Streaming query keeps
every distinct result it has seen as state, so a repeat is dropped whenever it comes. Each
micro-batch writes its new results to two tables under the feed's folder, ``accepted`` and
``rejected``, into a folder of its own: a batch that runs again after a failure replaces what it
wrote. The query's progress lies beside them, so the next start goes on where the last one ended.

The state holds one row per distinct result. It lies in RocksDB on the executors' disks, with bounded
memory, unless ``spark.sql.streaming.stateStore.providerClass`` names another provider.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabula.functions import sorted_distinct_list
from tabula.session import ensure_checkpoint_dir
from tabula.sources import SCHEMAS, read_table

ACCEPTED, REJECTED = "accepted", "rejected"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = {
    PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state on disk, unless the session names a provider."""
    added = {} if spark.conf.get(PROVIDER_CONF) != DEFAULT_PROVIDER else ON_DISK
    before = {name: spark.conf.get(name, None) for name in added}
    for name, value in added.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_results_feed(
    spark: SparkSession, results_path: str, cars: DataFrame, feed_folder: str, *, processing_time: str | None = None
) -> StreamingQuery:
    """Start storing new results of ``results_path`` (a folder, or a pattern of files) in ``feed_folder``.

    The query takes in what is there and stops, or runs on ``processing_time`` triggers until
    stopped. A result is accepted if its car equals a ``cars.name`` exactly at that time.
    """
    folder = feed_folder.rstrip("/")
    names = cars.select(F.col("name").alias("known")).where("known is not null").distinct()
    new = spark.readStream.schema(SCHEMAS["results"]).parquet(results_path).dropDuplicates()

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table, how in ((ACCEPTED, "left_semi"), (REJECTED, "left_anti")):
                rows = batch.join(names, F.col("car") == F.col("known"), how)
                rows.write.mode("overwrite").parquet(f"{folder}/{table}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = new.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/_progress")
    writer = writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True}))
    with _state_on_disk(spark):
        return writer.start()


def stored_results(spark: SparkSession, feed_folder: str, table: str) -> DataFrame:
    """The feed's ``accepted`` or ``rejected`` results; empty before the first batch."""
    found = spark.read.schema(SCHEMAS["results"]).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return found.parquet(f"{feed_folder.rstrip('/')}/{table}")


def race_board(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per race: accepted results, those with a position, the sorted winners (NULL if none), and rejected results."""
    rows = accepted.withColumn("valid", F.lit(True)).unionByName(rejected.withColumn("valid", F.lit(False)))
    valid = F.col("valid")
    counts = rows.groupBy("race").agg(
        F.count_if(valid).alias("entries"),
        F.count_if(valid & F.col("position").isNotNull()).alias("finishers"),
        F.count_if(~valid).alias("rejected"),
    )
    # Lists are slow to build, so only the winners' rows take part.
    first = accepted.where(F.col("position") == 1).groupBy(F.col("race").alias("won")).agg(sorted_distinct_list("car").alias("winners"))
    board = counts.join(first, F.col("race").eqNullSafe(F.col("won")), "left")
    return board.select("race", "entries", "finishers", "winners", "rejected")


def race_results_feed(spark: SparkSession, folder: str, feed_folder: str | None = None) -> DataFrame:
    """Take in all results of ``<folder>/results.parquet`` and return the board of every race.

    Without ``feed_folder`` the results are stored in a new folder under ``spark.checkpoint.dir``;
    with it, only what has arrived since the last call is read.
    """
    feed_folder = feed_folder or f"{ensure_checkpoint_dir(spark).rstrip('/')}/results-{uuid.uuid4().hex}"
    # As a pattern, the table may be one file as well as a folder of files.
    path = folder.rstrip("/") + "/{results.parquet}"
    start_results_feed(spark, path, read_table(spark, folder, "cars"), feed_folder).awaitTermination()
    return race_board(*(stored_results(spark, feed_folder, table) for table in (ACCEPTED, REJECTED)))
