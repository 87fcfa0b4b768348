"""Language of a text by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, most frequent first. A text
gets the language whose list differs least from its own: each n-gram of the text adds how
far it is out of place, or the longest distance if the profile doesn't have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROFILE = 300
LEARN_DOCS = 50_000  # of each language
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters with their counts; a gap between words is one letter of its own."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _letters()[codes]
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(inside, codes, 0).astype(np.int64)
    codes = np.concatenate([[0], codes[inside | np.concatenate([[False], inside[:-1]])], [0]])
    two, three = codes[:-1] << 21 | codes[1:], codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    return np.unique(np.concatenate([codes[codes > 0], two[two > 0] | 1 << 62, three[codes[1:-1] > 0]]), return_counts=True)


def _top(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def learn_profiles(docs: DataFrame, most: int = LEARN_DOCS) -> dict[str, list[int]]:
    """Profiles of every ``lang`` in a table with ``text`` and ``lang``, from all its documents or a sample of about ``most``."""
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    shares = {row["lang"]: min(1.0, most / row["count"]) for row in docs.groupBy("lang").count().collect()}
    docs = docs.sampleBy("lang", shares, seed=5)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found.setdefault(lang, []).append(ngram_counts(text))
            for lang, parts in found.items():
                grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                times = np.bincount(place, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": times})

    counts = docs.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (1: the text's list equals the profile, 0: nothing in common).

    ``und`` with score 0 if the text is null or has no letters, or nothing was learned.
    Equal distances go to the language first in the alphabet. Only id and text are read.
    """
    names = sorted(profiles)
    tables = []
    for name in names:
        grams = np.array(profiles[name], np.int64)
        order = np.argsort(grams)
        tables.append((grams[order], order))

    def judge(text: str | None) -> tuple[str, float]:
        own = _top(*ngram_counts(text))
        if not len(own) or not names:
            return UNKNOWN, 0.0
        ranks, apart = np.arange(len(own)), []
        for grams, places in tables:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart.append(np.where(grams[at] == own, np.abs(places[at] - ranks), PROFILE).sum())
        best = int(np.argmin(apart))
        return names[best], 1 - float(apart[best]) / (PROFILE * len(own))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch["text"]]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The third of all documents that is kept from learning."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def predict_language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with profiles learned from the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs, profiles).withColumn("held_out", held_out(F.col("doc_id")))
