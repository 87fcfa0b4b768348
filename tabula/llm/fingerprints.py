"""Fingerprints of documents by consistent weighted sampling, from built-in Spark functions only.

A text is its words, each weighted by how often it occurs. For every sample a word draws two
gamma variables and a uniform one from its own hash, so that all texts see the same draws.
They give the word a race time that shortens with its weight, in steps: weights within one
step have the same time. The word with the smallest time wins the sample. Two texts share a
winner, time included, with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights of all words over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 48
DIGITS = 4  # hexadecimal digits kept of each sample
_BLANKS = " \t\n\x0b\f\r"


def _race_time(word: str, weight: str, sample: int) -> Column:
    """A word's time in one sample.

    With r and c from a gamma distribution of shape 2, b uniform and w the weight, it is
    c * exp(-r * (t - b + 1)), where t = floor(ln(w) / r + b). Here r = -ln(u0 * u1) and
    b = ln(u0) / ln(u0 * u1), which are independent for uniform u0 and u1. Then t is 0
    exactly if w * u1 < 1, and the time is c * u1: words that occur once need one logarithm.
    """
    bits = F.xxhash64(word, F.lit(sample))
    u0, u1, u2, u3 = (
        (F.shiftrightunsigned(bits, 16 * k).bitwiseAND(F.lit(0xFFFF)) + F.lit(0.5)) / F.lit(65536.0) for k in range(4)
    )
    both, weight = u0 * u1, F.col(weight)
    steps = F.greatest(F.floor(F.log(weight / u0) / -F.log(both)), F.lit(1))
    return -F.log(u2 * u3) * F.when(weight * u1 < 1, u1).otherwise(u1 * F.pow(both, steps))


def sample_texts(texts: DataFrame, *keys: str, text_column: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The columns ``keys`` and ``fingerprint``: ``DIGITS`` hexadecimal digits per sample.

    ``keys`` name a text; rows that agree in them count as one text with all their words.
    Rows already dealt by some of the keys are not shuffled again. Words are runs of
    characters other than blanks. Null, empty and blank texts are all the same text of one
    empty word.

    Words are counted inside their text: a task holds the words of one text at a time, not a
    table of the words of all its texts.
    """
    texts = texts.groupBy(*keys).agg(F.collect_list(F.coalesce(text_column, F.lit(""))).alias("__texts"))
    parts = F.flatten(F.transform("__texts", lambda text: F.split(F.btrim(text, F.lit(_BLANKS)), f"[{_BLANKS}]+")))
    words = texts.select(*keys, F.sort_array(F.transform(parts, lambda part: F.xxhash64(part))).alias("__words"))
    # Equal words are neighbours now. Each run of them ends at the end or where another word follows.
    size, word = F.size("__words"), lambda i: F.get("__words", i)
    ends = F.filter(F.sequence(F.lit(1), size), lambda end: (end == size) | (word(end) != word(end - 1)))
    runs = words.select(*keys, "__words", ends.alias("__ends"))
    weight = lambda end, i: (end - F.coalesce(F.get("__ends", i - 1), F.lit(0))).cast("double")
    counted = F.transform("__ends", lambda end, i: F.struct(word(end - 1).alias("__word"), weight(end, i).alias("__weight")))
    weights = runs.select(*keys, F.inline(counted))
    winners = weights.groupBy(*keys).agg(*[F.min(_race_time("__word", "__weight", i)).alias(f"__{i}") for i in range(samples)])
    digits = [F.lpad(F.hex(F.xxhash64(f"__{i}").bitwiseAND(F.lit(16**DIGITS - 1))), DIGITS, "0") for i in range(samples)]
    return winners.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str, samples: int = SAMPLES) -> Column:
    """The share of samples in which two fingerprints agree, an estimate of the similarity of their texts."""
    same = [F.substring(a, DIGITS * i + 1, DIGITS) == F.substring(b, DIGITS * i + 1, DIGITS) for i in range(samples)]
    return sum((x.cast("int") for x in same), F.lit(0)) / F.lit(float(samples))


def fingerprint_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", samples: int = SAMPLES
) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``fingerprint`` of every row.

    Equal texts are sampled once, whatever their ids; copies are merged before they are
    shuffled. Rows may repeat and ids may be null: every row comes back. Null counts as an
    empty text. Columns other than the two named are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    found = sample_texts(rows.groupBy("text_sha256").agg(F.first("text").alias("text")), "text_sha256", samples=samples)
    return rows.select("doc_id", "text_sha256").join(found, "text_sha256").select("doc_id", "text_sha256", "fingerprint")
