"""Exact duplicates: counting quotient filters find repeated fingerprints, the bytes of the texts decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
FILTER_ROWS = 1 << 20


class QuotientFilter:
    """A counting quotient filter: 64-bit fingerprints in sorted order, cut into a quotient (the high
    ``quotient_bits``) that names a run and the remainder stored in that run beside its count."""

    def __init__(self, quotient_bits: int) -> None:
        self.shift = np.uint64(64 - quotient_bits)
        self.bits = quotient_bits
        self.fingerprints = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)

    def add(self, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Merge further fingerprints; nothing is lost, equal ones add their counts."""
        values = np.concatenate([self.fingerprints, fingerprints])
        weights = np.concatenate([self.counts, np.ones(len(fingerprints), np.int64) if counts is None else counts])
        order = np.argsort(values)
        values, weights = values[order], weights[order]
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else order
        self.fingerprints = values[first]
        self.counts = np.add.reduceat(weights, first) if len(first) else weights

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Every used quotient with its sorted remainders and their counts."""
        quotients = (self.fingerprints >> self.shift).astype(np.int64) if self.bits else np.zeros(len(self.counts), int)
        remainders = self.fingerprints & ((np.uint64(1) << self.shift) - np.uint64(1)) if self.bits else self.fingerprints
        used, at = np.unique(quotients, return_index=True)
        for quotient, a, b in zip(used, at, [*at[1:], len(quotients)]):
            yield int(quotient), remainders[a:b], self.counts[a:b]


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """``fingerprint`` and ``count`` of the values that occur more than once in a single-column table of longs.

    Each partition fills its own filter; runs with the same quotient then meet and merge.
    A value met by a run comes once per partition, however often it occurs.
    """
    column = fingerprints.columns[0]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, waiting = QuotientFilter(quotient_bits), []
        for batch in batches:
            waiting.append(np.asarray(batch[column].drop_null()).view(np.uint64))
            if sum(map(len, waiting)) > FILTER_ROWS:
                mine.add(np.concatenate(waiting))
                waiting = []
        mine.add(np.concatenate([np.zeros(0, np.uint64), *waiting]))
        for quotient, remainders, counts in mine.runs():
            yield pa.RecordBatch.from_pydict(
                {"quotient": [quotient], "remainders": [remainders.tobytes()], "counts": [counts.tobytes()]}
            )

    def merge(runs: pa.Table) -> pa.Table:
        merged = QuotientFilter(quotient_bits)
        merged.add(
            np.frombuffer(b"".join(runs["remainders"].to_pylist()), np.uint64),
            np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int64),
        )
        high = np.uint64(runs["quotient"][0].as_py()) << merged.shift if quotient_bits else np.uint64(0)
        often = merged.counts > 1
        values = (merged.fingerprints[often] | high).view(np.int64)
        return pa.table({"fingerprint": values, "count": merged.counts[often]})

    filled = fingerprints.mapInArrow(fill, "quotient long, remainders binary, counts binary")
    return filled.groupBy("quotient").applyInArrow(merge, "fingerprint long, count long")


def normalised(text: Column) -> Column:
    """The text without blanks; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal apart from blanks.

    Returns a row per input row: ``doc_id``, ``keep_id`` (the longest original text of
    the group stays, then the smallest id), ``group_size``, ``kept`` and ``text_sha256``
    of the text without blanks. Null and blank texts are all equal. Rows that repeat an
    id share its decision. Columns other than the two named are not read.

    Only texts whose 64-bit fingerprint repeats are compared byte by byte; copies are
    merged in the tasks that read them before anything is shuffled.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    text = rows.select(
        "doc_id", normalised(F.col("text")).alias("norm"), F.coalesce(F.char_length("text"), F.lit(0)).alias("length")
    )
    marked = materialize(
        text.select("doc_id", F.xxhash64("norm").alias("fingerprint"), F.sha2("norm", 256).alias("text_sha256"))
    )
    quotient_bits = max(0, (marked.count() // FILTER_ROWS).bit_length())
    repeated = materialize(repeated_fingerprints(marked.select("fingerprint"), quotient_bits))
    groups = (
        text.withColumn("fingerprint", F.xxhash64("norm"))
        .join(repeated.select("fingerprint"), "fingerprint", "left_semi")
        .groupBy("norm")
        .agg(F.max(F.struct("length", F.bitwise_not("doc_id").alias("id"))).alias("best"), F.count(F.lit(1)).alias("n"))
        .select(
            F.sha2("norm", 256).alias("text_sha256"),
            F.bitwise_not("best.id").alias("keep_id"),
            F.col("n").alias("group_size"),
        )
    )
    return marked.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`exact_duplicates` over the documents table."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
