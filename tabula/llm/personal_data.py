"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The model reads the words around digits and at signs. It scores whole candidate spans of up
to ``LONGEST`` words by features of the span as one piece (how many digits, which separators,
valid check digits, the word before), and dynamic programming picks the spans and their kinds
together. It learns from a bounded sample of the texts, in which the patterns mark the spans;
phone numbers are also shown without their country code, and in groups of two digits, as
people write them.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LONGEST = 10  # words: a card number of 19 digits in groups of two
AROUND = 2
LINE_CHARS = 1999
LEARN_TEXTS = 400
LEARN_EACH = 50  # further texts with spans of each kind
EPOCHS = 6
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNAL = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\s]++")
_EDGES = "\"'.,;:!?<>[]{}|*$%#&="
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches that don't overlap within a kind, by start and then kind; every pattern runs in linear time."""
    spans: list[Span] = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, done := domain.end()))
        at = text.find("@", max(at + 1, done))
    if _SIGNAL.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-4:]) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 14 <= m.end() - m.start() and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def windows(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words (start, end) around digits and at signs, without punctuation at their edges."""
    found = [m.span() for m in _WORD.finditer(text)]
    last, own = -1, []
    for i, (a, b) in enumerate(found):
        if b - a <= 200 and _SIGNAL.search(text, a, b):
            if own and i - AROUND > last:
                yield own
                own = []
            first = max(i - AROUND, last + 1 if own else 0)
            own += found[first : i + AROUND + 1] if not own else found[last + 1 : i + AROUND + 1]
            last = min(i + AROUND, len(found) - 1)
    if own:
        yield own


def features(text: str, words: list[tuple[int, int]], i: int, j: int) -> tuple[int, int, list[str]] | None:
    """Start, end and features of the span from word i to word j, or None if it can't be an entity."""
    a, b = words[i][0], words[j][1]
    if b - a > 80:
        return None
    span = text[a:b]
    a += len(span) - len(span.lstrip(_EDGES))
    span = span.strip(_EDGES)
    if not _SIGNAL.search(span) or not (_SIGNAL.search(text, *words[i]) and _SIGNAL.search(text, *words[j])):
        return None
    digits = _digits(span)
    letters = any(c.isalpha() for c in span)
    size = next((n for n in (0, 4, 6, 9, 13, 19) if len(digits) <= n), 99)
    before = text[words[i - 1][0] : words[i - 1][1]].strip(_EDGES).lower() if i else ""
    parts = span.split(".")
    address = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
    own = [
        "any",
        f"digits{size} letters{letters}",
        f"words{j - i + 1}",
        f"at{span.count('@')} dot{'.' in span.partition('@')[2]}",
        f"check{size == 19 and passes_luhn(digits)} digits{size}",
        f"address{address}",
        f"marks{''.join(sorted({c for c in span if not c.isalnum()}))[:6]}",
        f"before{before if before in ('tel', 'phone', 'call', 'fax', 'card', 'mail', 'ip') else ''}",
    ]
    return a, a + len(span), own


class SpanModel:
    """Weights of the features for each kind; text outside spans scores 0."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}

    def _edges(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int, int, list[str]]]:
        return [
            (i, j + 1, *f)
            for i in range(len(words))
            for j in range(i, min(i + LONGEST, len(words)))
            if (f := features(text, words, i, j))
        ]

    def _score(self, own: list[str]) -> np.ndarray:
        nothing = np.zeros(len(KINDS))
        return sum((self.weights.get(f, nothing) for f in own), nothing)

    def learn(self, examples: list[tuple[str, list[Span]]], rate: float = 0.5) -> None:
        """Gradient ascent on the log likelihood of the marked spans."""
        cases = []
        for text, spans in examples:
            marked = {(a, b): KINDS.index(kind) for kind, a, b in spans}
            cases += [(len(w), [(i, j, own, marked.get((a, b))) for i, j, a, b, own in self._edges(text, w)]) for w in windows(text)]
        for _ in range(EPOCHS):
            for n, edges in cases:
                scores = [self._score(own) for _, _, own, _ in edges]
                ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = back[n] = 0
                for end in range(1, n + 1):
                    into = [ahead[i] + s for (i, j, _, _), s in zip(edges, scores) if j == end]
                    ahead[end] = np.logaddexp.reduce(np.concatenate([[ahead[end - 1]], *into]))
                for start in range(n - 1, -1, -1):
                    out = [back[j] + s for (i, j, _, _), s in zip(edges, scores) if i == start]
                    back[start] = np.logaddexp.reduce(np.concatenate([[back[start + 1]], *out]))
                for (i, j, own, kind), s in zip(edges, scores):
                    step = -np.exp(ahead[i] + s + back[j] - ahead[n])
                    if kind is not None:
                        step[kind] += 1
                    for f in own:
                        self.weights[f] = self.weights.get(f, np.zeros(len(KINDS))) + rate * step

    def spans(self, text: str) -> list[Span]:
        """The best set of spans of every window."""
        found: list[Span] = []
        for words in windows(text):
            into: list[list] = [[] for _ in range(len(words) + 1)]
            for i, j, a, b, own in self._edges(text, words):
                score = self._score(own)
                into[j].append((i, float(score.max()), (KINDS[int(score.argmax())], a, b)))
            best, how = [0.0], [None]
            for end in range(1, len(words) + 1):
                choice = max(((best[i] + s, (i, span)) for i, s, span in into[end]), key=lambda x: x[0], default=(-1e9, None))
                better = choice[0] > best[end - 1]
                best.append(choice[0] if better else best[end - 1])
                how.append(choice[1] if better else None)
            end = len(words)
            while end:
                if how[end]:
                    end, span = how[end]
                    found.append(span)
                else:
                    end -= 1
        return found


def learn_model(texts: list[str]) -> SpanModel:
    """A model of texts as the patterns mark them, and twice more with phone numbers cut to their national part: as written, and in twos."""
    examples = []
    for text in texts:
        spans = pattern_spans(text)
        examples.append((text, spans))
        for kind, a, b in spans:
            if kind == "phone" and " " in text[a:b]:
                local = text[a:b].split(" ", 1)[1]
                digits = _digits(local)
                digits = "0" * (len(digits) % 2) + digits
                before = text[max(0, a - 20) : a]
                for form in (local, " ".join(digits[i : i + 2] for i in range(0, len(digits), 2))):
                    examples.append((before + form, [("phone", len(before), len(before) + len(form))]))
    model = SpanModel()
    model.learn(examples)
    return model


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` of pattern spans, ``base_sha256`` of their
    list, and ``spans``, the list with what the model adds where no pattern span lies.

    A span is ``kind:start:end`` in code points. A null text is empty. Only id and text are read.
    The model adds no span of more than 80 characters and doesn't look at words of more than 200.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def scan(text: str | None) -> tuple:
        text = text or ""
        base = pattern_spans(text)
        added = []
        if _SIGNAL.search(text):
            taken = iter([*sorted((a, b) for _, a, b in base), (len(text) + 1, len(text) + 1)])
            a, b = next(taken)
            for span in sorted(model.spans(text), key=lambda s: s[1]):
                while b <= span[1]:
                    a, b = next(taken)
                if span[2] <= a:
                    added.append(span)
        every = sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))
        kinds = [kind for kind, _, _ in base]
        return *map(kinds.count, KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(every)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * len(counts) + [pa.string()] * 2
        for batch in batches:
            columns = zip(*(scan(t.as_py()) for t in batch["text"])) if len(batch) else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *counts, "base_sha256", "spans"]
            )

    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, schema)


def sample_lines(docs: DataFrame) -> list[str]:
    """Lines to learn from, drawn by hash from all that have digits or an at sign: ``LEARN_TEXTS`` of any sort and ``LEARN_EACH``
    with spans of each kind. Longer lines are drawn in stretches of ``LINE_CHARS``. The order of rows doesn't matter."""
    stretches = F.regexp_extract_all("text", F.lit(rf"[^\n]{{1,{LINE_CHARS}}}"), F.lit(0))
    lines = docs.select("doc_id", F.explode(stretches).alias("line")).where("line rlike '[0-9]{3}|@'")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[str, list[tuple[int, str]]] = {}
        for batch in batches:
            for place, line in zip(batch["place"].to_pylist(), batch["line"].to_pylist()):
                for kind in {"", *(kind for kind, _, _ in pattern_spans(line))}:
                    drawn.setdefault(kind, []).append((place, line))
            drawn = {kind: heapq.nsmallest(LEARN_EACH if kind else LEARN_TEXTS, rows) for kind, rows in drawn.items()}
        for kind, rows in drawn.items():
            places, texts = zip(*rows)
            yield pa.RecordBatch.from_pydict({"kind": [kind] * len(rows), "place": pa.array(places, pa.int64()), "line": texts})

    drawn = lines.select(F.xxhash64("doc_id", "line").alias("place"), "line").mapInArrow(draw, "kind string, place long, line string")
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("place", "line"))
    drawn = drawn.withColumn("rank", rank).where(f"rank <= if(kind = '', {LEARN_TEXTS}, {LEARN_EACH})")
    return [row["line"] for row in drawn.select("place", "line").distinct().orderBy("place", "line").collect()]


def find_personal_data_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`find_personal_data` over the documents table, with a model learned from a sample of its lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_personal_data(docs, learn_model(sample_lines(docs)))
