"""Repairs of small made-up conversations against a search through all possible edits."""

import hashlib
import random
import re
from collections import defaultdict

from tabula.llm.conversations import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
ROLES = ["user", "assistant", "system", "tool", "", None]
TEXTS = ["Yes.", "No!", "Well", "", " \n", None, "Why? ", "so.\nand"]


def fault(text, seen):
    text = text.strip(" \t\n\x0b\f\r")
    return "blank" if not text else "duplicate" if seen else "" if text[-1] in ".!?" else "truncated"


def cheapest(rows):
    """The least (cost, edits) and its lines, from every way to insert up to two turns around each row."""
    ways = [(0, "", ())]
    made = [(5 * len(x), "I" * len(x), tuple((r, "") for r in x)) for x in ((), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user"))]

    def extend(options):
        return [(c + d, e + f, t + u) for c, e, t in ways for d, f, u in options]

    for role, text, wrong in rows:
        ways = extend(made)
        options = [(2, "D", ())]
        if wrong not in ("blank", "duplicate"):
            more = 5 * (wrong == "truncated")
            options += [(more, "K", ((role, text),))] + [(more + 1, "R", ((r, text),)) for r in ("user", "assistant")]
        ways = extend(options)
    ways = extend(made)
    return min(w for w in ways if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in w[2])))


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    rng = random.Random(5)
    rows = []
    for conversation in range(400):
        many = rng.choice([2, 1, 1])
        roles = rng.choice([ROLES, ROLES[:2], ROLES[:3]])
        rows += [(conversation, rng.choice([None, 0, 1, 2, 5]), rng.choice(roles), rng.choice(TEXTS), "clash") for _ in range(many + rng.randint(0, 1))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["conv_id"]: r for r in audit_conversations(docs).collect()}
    lines = defaultdict(list)
    for r in sorted(repair_conversations(docs).collect(), key=lambda r: (r["conv_id"], r["place"])):
        lines[r["conv_id"]].append(r)
    groups = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        groups[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(got) == set(groups)
    for conversation, some in groups.items():
        some.sort()
        judged = [(role, text, fault(text, (role, text) in [x[1:] for x in some[:i]])) for i, (_, role, text) in enumerate(some)]
        cost, edits, kept = cheapest(judged)
        r, turns = got[conversation], [t for t, _, _ in some if t >= 0]
        assert (r["cost"], r["audit"]) == (cost, edits), (judged, r)
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()
        assert [r[x] for x in ("blank", "duplicate", "truncated")] == [sum(j[2] == x for j in judged) for x in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        assert "".join(x["edit"] for x in lines[conversation]) == edits
        assert tuple((x["role"], x["text"]) for x in lines[conversation] if x["edit"] != "D") == kept


def test_long_conversations_and_missing_ids(spark):
    rows = [(None, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(30_000)]
    rows += [(1, i, "user", f"Turn {i}", "") for i in range(3_000)]  # each lacks its end: deleting all is cheapest
    got = {r["conv_id"]: r for r in audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[None]["audit"] == "K" * 30_000 and got[None]["cost"] == 0
    assert got[1]["audit"] == "D" * 3_000 and got[1]["truncated"] == 3_000
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
