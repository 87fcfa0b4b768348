"""Session helpers: a local session for development, and reliable materialisation.

Iterative operators (the hierarchy walks) must cut their lineage between rounds,
otherwise the plan grows with every round and a lost executor would replay all of
them. They write each round as a table under the folder the cluster names in
``spark.checkpoint.dir`` and continue from that table.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables written by :func:`materialize_observed`, per Spark application, so that a
# caller can release them once the results that read them have been consumed.
_WRITTEN: dict[str, list[str]] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "tabula") -> SparkSession:
    """A local session tuned for small inputs (tests, examples, benchmarks on one machine)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, wiring ``spark.checkpoint.dir`` into the context if needed.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    without it the call fails rather than guess a machine-local path. Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; the hierarchy operators "
                "checkpoint their rounds there"
            )
        configured = tempfile.mkdtemp(prefix="tabula-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside delete their shuffle files when they end, not when the driver collects garbage.

    What such a job wrote as a table doesn't need them any more; otherwise every round of a
    long computation would keep its shuffles on the executors' disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONF) if before is None else spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all shuffle partitions, which adaptive execution then doesn't merge.

    For steps that hold about as many groups as rows: a task's memory follows its own partition.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    The result has no lineage beyond the written files, so it survives the loss of
    any executor. Unlike ``DataFrame.checkpoint`` on an uncached plan, the rows are
    computed once, and many small round outputs are packed into few read partitions.
    """
    return materialize_observed(df)[0]


def materialize_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize`, also returning aggregate ``metrics`` over the written rows.

    The metrics are computed by the write job itself (``DataFrame.observe``), so a
    round's statistics cost no extra pass over its output.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tabula-{uuid.uuid4().hex}"
    _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(path)
    observation = Observation(f"tabula-{uuid.uuid4().hex}") if metrics else None
    observed = df.observe(observation, *[m.alias(k) for k, m in metrics.items()]) if metrics else df
    with _shuffles_deleted(spark):
        observed.write.parquet(path)
    values = observation.get if metrics else {}
    return spark.read.schema(df.schema).parquet(path), values


def materialize_buckets(df: DataFrame, key: str) -> DataFrame:
    """:func:`materialize` in as many buckets by ``key`` as shuffle partitions.

    Every task writes its own rows to their buckets, and steps that group by ``key`` read them
    in place: the rows are never shuffled. For tables of few large rows that are read often.
    """
    spark = df.sparkSession
    name = f"tabula_{uuid.uuid4().hex}"
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name.replace('_', '-')}"
    _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(path)
    table = f"spark_catalog.default.{name}"  # only tables of a catalog have buckets
    with _shuffles_deleted(spark):
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # its files stay until the round tables are released
    return written


def round_tables(spark: SparkSession) -> list[str]:
    """The round tables that this application has written and not deleted."""
    return list(_WRITTEN.get(spark.sparkContext.applicationId, ()))


def release_round_tables(spark: SparkSession, paths: Iterable[str] | None = None) -> int:
    """Delete the round tables this application has written, or those of ``paths`` among them; returns how many.

    Call it only after every DataFrame returned by the iterative operators has been
    consumed: those DataFrames read the tables lazily.
    """
    written = round_tables(spark)
    chosen = written if paths is None else [p for p in written if p in set(paths)]
    _WRITTEN[spark.sparkContext.applicationId] = [p for p in written if p not in set(chosen)]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in chosen:
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(conf).delete(path, True)
    return len(chosen)
