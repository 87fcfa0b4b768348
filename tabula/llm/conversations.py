"""Repairs the turns of conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant in turns, the
assistant last; or it is empty. Rows are kept, given another role or deleted, and empty turns
inserted, each at a cost. The cheapest edits are found row by row: for each role that the last
turn can have, only the best way to get there survives. The ways form a tree whose nodes count
who refers to them. Once all survivors share an ancestor, the edits before it are certain and
leave, so only undecided rows are held, however long the conversation. Ways of equal cost are
told apart by all their undecided edits: the first in the alphabet wins.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow; "" is the start
REROLE, DELETE, INSERT, INCOMPLETE = 1, 2, 5, 5  # costs; the last one of a truncated row that stays
BATCH_ROWS = 2_000
BATCH_CHARS = 4 << 20


@cache
def _inserts(last: str) -> dict[str, str]:
    """For each role that inserted turns can end with after ``last``, their initials."""
    found = {last: ""}
    for _ in range(2):
        for end, made in list(found.items()):
            for role in AFTER[end]:
                if role in ROLES:
                    found.setdefault(role, made + role)
    return found


@cache
def _moves(initial: str, fault: str | None) -> list[tuple[str, str, int, str, str]]:
    """The best way to take one row from each last role to each next one: cost, edits, and initials of inserted turns and of a new role."""
    best: dict[tuple[str, str], tuple[int, str, str]] = {}
    for last in AFTER:
        for end, made in _inserts(last).items():
            cost, edits = INSERT * len(made), "I" * len(made)
            ways = [(end, cost + DELETE, edits + "D", made)]
            if fault not in (BLANK, DUPLICATE):
                cost += INCOMPLETE * (fault == TRUNCATED)
                ways += [(initial, cost, edits + "K", made)] * (initial in AFTER[end] and initial != "")
                ways += [(role, cost + REROLE, edits + "R", made + role) for role in AFTER[end] if role in ROLES]
            for state, *way in ways:
                best[last, state] = min(best.get((last, state), tuple(way)), tuple(way))
    return [(*key, *way) for key, way in best.items()]


class Node:
    """The edits for one row, after those of its parent."""

    __slots__ = ("parent", "edits", "made", "cost", "children", "held")

    def __init__(self, parent: Node | None, edits: str, made: str, cost: int) -> None:
        self.parent, self.edits, self.made, self.cost = parent, edits, made, cost
        self.children: set[Node] = set()
        self.held = False  # by a survivor


def _first(a: tuple[Node, str], b: tuple[Node, str]) -> bool:
    """Whether the edits of the first way come before those of the second in the alphabet. Both took the same rows."""
    (a, x), (b, y) = a, b
    left, right = [x], [y]
    while a is not b:
        left.append(a.edits)
        right.append(b.edits)
        a, b = a.parent, b.parent
    return "".join(reversed(left)) < "".join(reversed(right))


class Repair:
    """Edits of one conversation, given its rows in order. Each decided row comes back with its edits and the initials of made roles."""

    def __init__(self) -> None:
        self.root = Node(None, "", "", 0)
        self.root.held = True
        self.survivors = {"": self.root}
        self.rows: deque = deque()

    def add(self, row: tuple, initial: str, fault: str | None) -> Iterator[tuple[tuple, str, str]]:
        self.rows.append(row)
        best: dict[str, tuple] = {}
        for last, state, cost, edits, made in _moves(initial if initial in AFTER else "", fault):
            if (before := self.survivors.get(last)) is None:
                continue
            cost += before.cost
            known = best.get(state)
            if known is None or cost < known[0] or cost == known[0] and _first((before, edits), known[1:3]):
                best[state] = cost, before, edits, made
        self._survive({s: x for s, x in best.items() if not self._beaten(s, {t: y[0] for t, y in best.items()})})
        yield from self._decided()

    @staticmethod
    def _beaten(state: str, cost: dict[str, int]) -> bool:
        """Whether another survivor is sure to end cheaper: whatever follows this one could follow that one for the difference."""
        done = min(cost.get("a", 1e18), cost.get("u", 1e18) + INSERT)  # the cheapest way to have a whole exchange
        more = {"": DELETE, "s": 0, "u": INSERT, "a": 0}[state]
        return done + more < cost[state]

    def _survive(self, chosen: dict[str, tuple]) -> None:
        old, self.survivors = self.survivors, {}
        for state, (cost, before, edits, made) in chosen.items():
            node = self.survivors[state] = Node(before, edits, made, cost)
            node.held = True
            before.children.add(node)
        for node in old.values():
            node.held = False
            while not node.children and not node.held and node.parent is not None:
                node.parent.children.discard(node)
                node = node.parent

    def _decided(self) -> Iterator[tuple[tuple, str, str]]:
        while not self.root.held and len(self.root.children) == 1:
            (self.root,) = self.root.children
            self.root.parent = None
            yield self.rows.popleft(), self.root.edits, self.root.made

    def finish(self) -> tuple[int, list[tuple[tuple | None, str, str]]]:
        """The total cost, and the edits of all undecided rows; turns inserted after the last row come without a row."""
        best = None
        for last, node in self.survivors.items():
            made = {"": "", "s": "ua", "u": "a", "a": ""}[last]
            way = node.cost + INSERT * len(made), node, "I" * len(made), made
            if best is None or way[0] < best[0] or way[0] == best[0] and _first(way[1:3], best[1:3]):
                best = way
        cost, node, edits, made = best
        path = [(None, edits, made)] if edits else []
        while node is not self.root:
            path.append((self.rows.pop(), node.edits, node.made))
            node = node.parent
        return cost, path[::-1]


def _fault(text: str, repeated: bool) -> str | None:
    text = text.rstrip(BLANKS)
    return BLANK if not text else DUPLICATE if repeated else None if text[-1] in ".!?" else TRUNCATED


def _turns(row: tuple | None, edits: str, made: str) -> Iterator[tuple[str, int | None, str, str]]:
    """Edit, turn, role and text of each edit."""
    made = iter(made)
    for edit in edits:
        if edit == "I":
            yield edit, None, ROLES[next(made)], ""
        else:
            turn, role, text = row
            yield edit, turn, ROLES[next(made)] if edit == "R" else role, text


class Audit:
    """What is known of one conversation, gathered as its rows and edits pass."""

    def __init__(self) -> None:
        self.faults: Counter = Counter()
        self.illegal = self.turns = 0
        self.low = self.high = self.before = None
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.started = False

    def see(self, turn: int | None, role: str, fault: str | None) -> None:
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if turn is not None and turn != self.high:
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1

    def take(self, edit: str, role: str, text: str) -> None:
        self.edits.append(edit)
        if edit != "D":
            self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True

    def row(self, conversation: int | None, cost: int) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        faults = (self.faults[x] for x in (BLANK, DUPLICATE, TRUNCATED))
        return conversation, gaps, *faults, self.illegal, cost, "".join(self.edits), self.digest.hexdigest()


AUDIT = pa.schema(
    [*((x, pa.int64()) for x in ("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _walk(batches: Iterator[pa.RecordBatch], audits: bool) -> Iterator[tuple]:
    """Rows of :data:`AUDIT` or :data:`REPAIRED` for conversations whose rows come in order, one conversation after the other."""
    current: tuple = ()
    repair = audit = None
    place = 0

    def taken(decided) -> Iterator[tuple]:
        nonlocal place
        for item in decided:
            for edit, turn, role, text in _turns(*item):
                if audits:
                    audit.take(edit, role, text)
                else:
                    yield *current, place, edit, turn, role, text
                    place += 1

    def close() -> Iterator[tuple]:
        if current:
            cost, rest = repair.finish()
            yield from taken(rest)
            if audits:
                yield audit.row(*current, cost)

    for batch in batches:
        for conversation, turn, role, text, repeated in zip(*(batch[x].to_pylist() for x in ("conv_id", "turn", "role", "text", "repeated"))):
            if current != (conversation,):
                yield from close()
                current, repair, audit, place = (conversation,), Repair(), Audit(), 0
            fault = _fault(text, repeated)
            audit.see(turn, role, fault)
            yield from taken(repair.add((turn, role, text), role[:1], fault))
    yield from close()


def _batched(audits: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = AUDIT if audits else REPAIRED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for row in _walk(batches, audits):
            waiting.append(row)
            size += len(row[7 if audits else 5])
            if len(waiting) >= BATCH_ROWS or size >= BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*waiting), schema)], schema=schema)
                waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*waiting), schema)], schema=schema)

    return run


def _in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's rows together and in order, with a mark on those that repeat an earlier role and text.

    One shuffle; the sorts spill to disk, so a very long conversation needs time but no memory.
    """
    filled = [F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")]
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *filled)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every edit of every conversation in order: ``conv_id``, ``place`` (from 0), ``edit``, ``turn``, ``role`` and ``text``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Edits are
    K (kept), R (kept with the role given here), D (deleted) and I (an inserted turn without
    text). Without the deleted rows this is the repaired conversation. Blank texts and repeats of an earlier
    role and text are always deleted. Rows are taken by turn, null first, then by role and
    text, so repeated turns have one order. A null role or text is empty, and rows without a
    conversation id are one conversation. One conversation passes through one task, row by row.
    """
    return _in_order(rows).mapInArrow(_batched(False), "conv_id long, place long, edit string, turn long, role string, text string")


def audit_conversations(rows: DataFrame) -> DataFrame:
    """A row per conversation of :func:`repair_conversations`: its faults, the cost of its repair, and what it becomes.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` (no full stop at the end) each row's first fault,
    ``illegal`` neighbouring rows whose roles may not follow each other. ``audit`` has the
    letters of all edits, ``repaired_sha256`` the digest of the lines ``role:text``.
    """
    return _in_order(rows).mapInArrow(
        _batched(True),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
