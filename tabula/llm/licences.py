"""Licence notices and identifiers in texts, and how freely they let a text be used.

One pass of an Aho-Corasick automaton over a text's words finds notice phrases and
identifier tags. The expression after a tag is put into postfix order with the
shunting-yard algorithm and evaluated: ``or`` leaves the choice, ``and`` binds to both
sides, and ``with`` adds an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# How freely a text under each licence may be used: 1 without conditions, 0 not at all.
FREEDOM = {
    "cc0": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.85, "cc-by": 0.8, "mpl": 0.6, "cc-by-sa": 0.5,
    "lgpl": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "all-rights-reserved": 0.05,
}
UNKNOWN_LICENCE = 0.1
_ORDER = {"or": 1, "and": 2, "with": 3}
_EXPRESSION = re.compile(r"spdx[^a-z0-9\n]+license[^a-z0-9\n]+identifier[^a-z0-9(\n]*([a-z0-9.+() \t:-]*)", re.I)
# Bytes that aren't part of a word become blanks, A-Z lower case.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE, *MORE, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def licence_label(identifier: str) -> str:
    """The label of an identifier such as ``Apache-2.0``: the longest known name that it starts with, else itself."""
    own = identifier.lower().rstrip("+")
    return max((x for x in FREEDOM if own == x or own.startswith(x + "-")), key=len, default=own)


def parse_expression(text: str) -> list[str]:
    """A licence expression in postfix order; it ends at the first token that can't continue it."""
    out: list[str] = []
    waiting: list[str] = []
    operand = True  # whether a licence must come next
    for token in re.findall(r"[()]|[^\s()]+", text):
        low = token.lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and low not in _ORDER and token != ")":
            out.append(token)
            operand = False
        elif not operand and low in _ORDER:
            while waiting and waiting[-1] != "(" and _ORDER[waiting[-1]] >= _ORDER[low]:
                out.append(waiting.pop())
            waiting.append(low)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
    if operand:  # an operator without its right side
        while waiting and waiting.pop() == "(":
            pass
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(postfix: list[str]) -> tuple[float, set[str]]:
    """How freely the expression lets a text be used, and the labels of its licences."""
    stack: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token in _ORDER and len(stack) > 1:
            (b, right), (a, left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((min(1.0, a + 0.1), left))
            else:
                stack.append(((max if token == "or" else min)(a, b), left | right))
        else:
            label = licence_label(token)
            stack.append((FREEDOM.get(label, UNKNOWN_LICENCE), {label}))
    return stack[-1] if stack else (0.0, set())


def scan_text(text: str | None) -> tuple:
    """Words, places of base phrases, their smallest and largest first word, base labels, all labels, score."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, labels, base, scores = [], set(), set(), []
    word = before = 0  # blanks before the last phrase, and where they were counted up to
    for end, phrase in _automaton().iter(line):
        if phrase == TAG:
            continue
        if phrase in BASE:
            blank = end - len(phrase) - 1
            word += line.count(" ", before, blank) if blank >= before else -line.count(" ", blank, before)
            before = blank
            starts.append(word)
            base.add(BASE[phrase])
        labels.add(label := BASE.get(phrase) or MORE[phrase])
        scores.append(FREEDOM[label])
    if f" {TAG} " in line:
        for match in _EXPRESSION.finditer(text):
            if postfix := parse_expression(match[1]):
                score, found = evaluate(postfix)
                labels |= found
                scores.append(score)
    first, last = (min(starts), max(starts)) if starts else (None, None)
    joined = [",".join(sorted(x)) for x in (base, labels)]
    return len(words), len(starts), first, last, *joined, min(scores, default=0.0)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score`` per document.

    ``score`` is how freely the text may be used under everything found in it together, and
    0 if nothing is found. A null text has no words. Only id and text are read.
    """
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(scan_text(t.as_py()) for t in batch["text"])) if len(batch) else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def scan_licences_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`scan_licences` over the documents table."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
