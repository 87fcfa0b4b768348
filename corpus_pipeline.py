"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor left and returns those that stay, with
their columns; the last one returns the packed pieces. The first stage gives every row a key,
and later decisions name rows by it: ids may repeat or be missing.

Write each stage's result before you start the next stage, as :func:`run` does: a stage first
deletes the tables that the one before it worked with, so that the disk holds those of one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.exact_dedup import exact_duplicates
from tabula.llm.mixing import mix_sources
from tabula.llm.packing import pack_documents
from tabula.llm.quality import judge_quality, trusted_documents
from tabula.llm.shingle_join import near_duplicates
from tabula.session import materialize, release_round_tables, round_tables

ROW = "__row"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_WORKED_WITH: dict[str, list[str]] = {}  # tables of the last stage, per application


def _tidy(stage: Stage) -> Stage:
    """The stage, after deleting the tables of the one before it that its documents aren't read from."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        application, read = spark.sparkContext.applicationId, "\n".join(docs.inputFiles())
        old = _WORKED_WITH.pop(application, [])
        release_round_tables(spark, [path for path in old if os.path.basename(path) not in read])
        before = set(round_tables(spark)) - set(old)
        result = stage(spark, docs, sf_dir)
        _WORKED_WITH[application] = [path for path in round_tables(spark) if path not in before]
        return result

    return run_stage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``rejected`` has row keys as ``doc_id``. They are written first, so that Spark knows their size when it plans the join."""
    rejected = materialize(rejected.select(F.col("doc_id").alias(ROW)))
    return docs.join(rejected, ROW, "left_anti").select(docs.columns)


@_tidy
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the well-labelled ones doesn't find too surprising, with their row keys.

    Keys follow the order of ids, null last, so that the smallest key of a group has its smallest id.
    """
    docs = materialize(docs.withColumn("__place", F.monotonically_increasing_id()))
    labelled = trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    trusted = docs.select("doc_id", "__place").join(labelled, "doc_id", "left_semi").select(F.col("__place").alias("doc_id"))
    judged = judge_quality(docs.withColumn("doc_id", F.col("__place")), trusted)
    kept = docs.select("doc_id", "__place").join(judged.where("kept").select(F.col("doc_id").alias("__place")), "__place")
    order = F.col("doc_id").asc_nulls_last(), F.col("__place")
    keys = kept.repartitionByRange(*order).sortWithinPartitions(*order).select("__place", F.monotonically_increasing_id().alias(ROW))
    return docs.join(materialize(keys), "__place").drop("__place")


@_tidy
def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest original of each group of equal texts."""
    return _without(docs, exact_duplicates(docs, ROW).where("not kept"))


@_tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs, ROW).where("doc_id != component_id"))


@_tidy
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    copies = mix_sources(docs, carry=(ROW,)).where("copies > 0").select(ROW, F.col("copies").alias("__copies"))
    repeated = docs.join(materialize(copies), ROW).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return repeated.select(docs.columns)


@_tidy
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", filter_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; every stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
