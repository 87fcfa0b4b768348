"""Pack documents into training sequences by the sum-of-squares rule.

A document goes where it leaves the open sequences spread most evenly over the possible
gaps: of all choices, including a new sequence, the one after which the squared numbers of
open sequences per gap sum to the least. No gap then becomes too common to be filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.batches import slices
from tabula.llm.tokens import WordEncoder
from tabula.session import materialize

SEQUENCE = 2048
GROUP_PIECES = 50_000
_ENCODERS: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE, end: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's tokens and the ``end`` id.

    Only documents longer than ``longest`` are cut. Null texts are empty and have the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(tokenizer, None) or WordEncoder(tokenizer)
        _ENCODERS[tokenizer] = encoder
        for batch in slices(batches):
            ids, counts = encoder.encode(batch["text"])
            edges = np.concatenate([[0], np.cumsum(counts)]).tolist()
            rows = []
            for doc, a, b in zip(batch["doc_id"].to_pylist(), edges[:-1], edges[1:]):
                own = np.append(ids[a:b], np.uint32(end)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), longest)):
                    part = own[start : start + longest]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part)))
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each length, placed in the given order by the sum-of-squares rule."""
    open_ = np.zeros(capacity + 1, np.int64)  # open sequences per gap; full and new ones count as none
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        growth = open_[: capacity + 1 - size] + np.where(open_[size:] > 0, 1 - open_[size:], 1 << 40)
        growth[-1] = open_[capacity - size]  # a new sequence
        growth[0] -= open_[size] > 0  # an exact fit leaves no gap
        gap = int(growth.argmin()) + size
        if open_[gap] and gap < capacity:
            own = stacks[gap].pop()
            open_[gap] -= 1
        else:
            gap, own, used = capacity, used, used + 1
        sequence[i], offset[i] = own, capacity - gap
        if gap > size:
            stacks[gap - size].append(own)
            open_[gap - size] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE) -> DataFrame:
    """Each document's pieces with the ``sequence_id`` and ``offset`` where they stand; sequences have no gaps inside.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a tokenizer file that
    every worker can read. Pieces are dealt into groups of about ``GROUP_PIECES``, each
    packed by one task, longest first. Rows that repeat an id are packed each for itself.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity))
    groups = 1 + pieces.count() // GROUP_PIECES
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = pack_lengths(np.asarray(table["length"]), capacity)
        table = table.append_column("sequence_id", pa.array(sequence + (table["group"][0].as_py() << 32)))
        return table.append_column("offset", pa.array(offset)).drop_columns(["group"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.groupBy("group").applyInArrow(pack, schema)


def pack_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`pack_documents` over the documents table, with the word tokenizer in the folder ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
