"""Hierarchy walks: depth beyond recursion limits, cycles, and the counting laws."""

import random

import pytest
from fixtures import ORGANISATION, chain, frames

from tabula.operators import CycleError, ancestor_pairs, descendant_counts, subtree_members, subtree_sizes
from tabula.plans import organisation
from tabula.sources import schema_of


def employees_df(spark, rows):
    return spark.createDataFrame(rows, schema_of("employees"))


def test_deep_chain_is_followed_to_the_end(spark):
    src = {"employees": employees_df(spark, chain(150))}
    assert organisation.subtree(spark, src).count() == 150
    closure = organisation.transitive_closure(spark, src)
    assert closure.count() == 150 * 149 // 2
    totals = dict(
        (r.employeeid, r.totalsubordinates) for r in organisation.subordinate_totals(spark, src).collect()
    )
    assert totals[1] == 149 and totals[150] == 0 and totals[75] == 75


def test_cycle_through_the_root_is_an_error(spark):
    rows = [(1, "A", 2, 1, 1), (2, "B", 1, 1, 1), (3, "C", 2, 1, 1)]
    src = {"employees": employees_df(spark, rows)}
    with pytest.raises(CycleError):
        organisation.subtree(spark, src).collect()
    with pytest.raises(CycleError):
        organisation.transitive_closure(spark, src).collect()


def test_cycle_above_the_root_is_not_part_of_the_walk(spark):
    # 1 and 2 manage each other; 3 reports to 1 and 4 reports to 3.
    rows = [(1, "A", 2, 1, 1), (2, "B", 1, 1, 1), (3, "C", 1, 1, 1), (4, "D", 3, 1, 1)]
    nodes = employees_df(spark, rows)
    assert sorted(r.employeeid for r in subtree_members(nodes, 3).collect()) == [3, 4]


def test_self_manager_is_a_cycle(spark):
    nodes = employees_df(spark, [(1, "A", 1, 1, 1)])
    with pytest.raises(CycleError):
        ancestor_pairs(nodes).collect()


def test_dangling_manager_is_the_last_ancestor(spark):
    nodes = employees_df(spark, [(1, "A", 99, 1, 1), (2, "B", 1, 1, 1)])
    pairs = sorted((r.node, r.ancestor) for r in ancestor_pairs(nodes).collect())
    assert pairs == [(1, 99), (2, 1), (2, 99)]
    counts = {r.ancestor: r.descendants for r in descendant_counts(ancestor_pairs(nodes)).collect()}
    assert counts == {1: 1, 99: 2}
    assert {r.employeeid: r.size for r in subtree_sizes(nodes).collect()} == {1: 2, 2: 1}


def random_forest(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        parent = None if i == 1 or rnd.random() < 0.05 else rnd.randint(1, i - 1)
        if parent is not None and rnd.random() < 0.02:
            parent = n + 1000 + i  # a manager who is not in the table
        rows.append((i, f"E{i}", parent, i % 3, 1 + i % 4))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_counting_laws_on_random_forests(spark, seed):
    rows = random_forest(seed, 300)
    src = {"employees": employees_df(spark, rows)}
    totals = {r.employeeid: (r.directreports, r.totalsubordinates)
              for r in organisation.subordinate_totals(spark, src).collect()}
    children = {}
    for e, _, m, _, _ in rows:
        children.setdefault(m, []).append(e)
    for e, (direct, total) in totals.items():
        kids = children.get(e, [])
        assert direct == len(kids)
        assert total >= direct
        assert total == sum(1 + totals[k][1] for k in kids)
    subtree = organisation.subtree(spark, src).count()
    assert subtree == 1 + totals[1][1]
    closure = organisation.transitive_closure(spark, src)
    depth = {}
    parent = {e: m for e, _, m, _, _ in rows}
    for e in parent:
        k, cur = 0, parent[e]
        while cur is not None:
            k += 1
            cur = parent.get(cur)
        depth[e] = k
    got = {}
    for r in closure.collect():
        got[r.employeeid] = got.get(r.employeeid, 0) + 1
    assert {e: got.get(e, 0) for e in depth} == depth


def test_roster_results_do_not_depend_on_partitioning(spark):
    src = frames(spark, ORGANISATION)
    base = [tuple(r) for r in organisation.org_workload(spark, src).collect()]
    spread = {k: v.repartition(5) for k, v in src.items()}
    assert [tuple(r) for r in organisation.org_workload(spark, spread).collect()] == base


def test_reporting_depth_matches_walking_up(spark):
    rows = random_forest(3, 200)
    parent = {e: m for e, _, m, _, _ in rows}
    expected = {}
    for e in parent:
        k, cur, top = 0, parent[e], e
        while cur is not None:
            k, top = k + 1, cur
            cur = parent.get(cur)
        expected[e] = (k, top)
    src = {"employees": employees_df(spark, rows)}
    got = {r.employeeid: (r.levels_above, r.top_id) for r in organisation.reporting_depth(spark, src).collect()}
    assert got == expected


def test_round_tables_can_be_released_after_use(spark):
    from tabula.session import release_round_tables

    release_round_tables(spark)
    src = {"employees": employees_df(spark, chain(20))}
    assert organisation.transitive_closure(spark, src).count() == 190
    assert release_round_tables(spark) > 0
    assert release_round_tables(spark) == 0


@pytest.mark.parametrize("query", [organisation.subordinate_totals, organisation.reporting_depth,
                                   organisation.descendant_count, organisation.managers_with_reports])
def test_whole_table_counts_stop_on_a_cycle_of_any_length(spark, query):
    # 2 -> 3 -> 4 -> 2 is a cycle of three; 1 heads a separate tree.
    rows = [(1, "A", None, 1, 1), (2, "B", 4, 1, 1), (3, "C", 2, 1, 1), (4, "D", 3, 1, 1), (5, "E", 1, 1, 1)]
    src = frames(spark, dict(ORGANISATION, employees=rows))
    with pytest.raises(CycleError):
        query(spark, src).collect()


def test_closure_beyond_a_million_pairs(spark):
    n = 1500
    src = {"employees": employees_df(spark, chain(n))}
    assert organisation.transitive_closure(spark, src).count() == n * (n - 1) // 2
    totals = {r.employeeid: r.totalsubordinates for r in organisation.subordinate_totals(spark, src).collect()}
    assert totals[1] == n - 1 and totals[n] == 0


def test_missing_head_gives_empty_workload(spark):
    src = frames(spark, ORGANISATION)
    assert organisation.org_workload(spark, src, root_id=99).count() == 0


def test_a_manager_with_a_third_of_everyone_as_direct_reports(spark):
    n = 600
    rows = [(1, "E1", None, 1, 1)]
    rows += [(i, f"E{i}", 1, 1, 1 + i % 3) for i in range(2, n // 3 + 2)]
    rows += [(i, f"E{i}", i - 1 if i % 7 else 2 + i % 50, 1, 1 + i % 3) for i in range(n // 3 + 2, n + 1)]
    parent = {e: m for e, _, m, _, _ in rows}
    below = {e: 0 for e in parent}
    for e in parent:
        cur = parent[e]
        while cur is not None:
            below[cur] += 1
            cur = parent.get(cur)
    src = {"employees": employees_df(spark, rows)}
    totals = {r.employeeid: (r.directreports, r.totalsubordinates)
              for r in organisation.subordinate_totals(spark, src).collect()}
    direct = {e: sum(1 for m in parent.values() if m == e) for e in parent}
    assert totals == {e: (direct[e], below[e]) for e in parent}
    assert organisation.subtree(spark, src).count() == n
    assert organisation.transitive_closure(spark, src).count() == sum(below.values())


@pytest.mark.parametrize("query", [organisation.subordinate_totals, organisation.reporting_depth,
                                   organisation.transitive_closure, organisation.subtree])
def test_walks_agree_when_no_join_is_broadcast(spark, query):
    src = {"employees": employees_df(spark, random_forest(4, 300) + chain(40, start=5000))}
    expected = sorted(map(repr, query(spark, src).collect()))
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    try:
        for name in names:
            spark.conf.set(name, "-1")
        assert sorted(map(repr, query(spark, src).collect())) == expected
    finally:
        for name in names:
            spark.conf.unset(name)
