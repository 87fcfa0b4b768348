"""Walks over a parent-pointer hierarchy (a forest stored as ``node -> parent`` rows).

Both walks use *path doubling*: a round joins the table with itself so that each node
learns the ancestor twice as far up as it knew before. A chain of depth ``d`` is
finished after about ``log2(d)`` rounds instead of ``d`` rounds of a level-by-level
recursive query, and no round depends on Spark's recursion limits.

* :func:`subtree_members` keeps one row per node per round (pointer jumping), so it
  costs ``O(nodes * log(depth))`` and never builds ancestor pairs.
* :func:`subtree_sizes` and :func:`chain_depths` also keep one row per node, so
  all-depth report counts, depths and tree tops cost ``O(nodes * log(depth))``.
* :func:`ancestor_pairs` produces the transitive closure itself, one new band of
  distances per round; its size is the sum of all depths, which is the size of the
  answer, so it is used only where the pairs are the result.

Every round is written to a table under ``spark.checkpoint.dir``: plans stay short and
a lost executor only repeats the current round; the round's counts are observed by
the write itself. Nodes whose walk has ended are kept in their own pieces and never
move again; only the active ones are joined. Rounds are read back from their files, so
Spark knows their sizes and broadcasts a side only below the session's own threshold;
otherwise both sides are shuffled and AQE splits skewed keys (one manager can have a
large share of all nodes below it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.session import materialize_observed


class CycleError(ValueError):
    """Raised when following parents from a node leads back to that node."""


# Parent steps taken by plain joins before the first doubling round: the first
# written table already knows every ancestor up to this distance.
FIRST_HOPS = 4


def _first_hops(nodes: DataFrame, node: str, parent: str, hops: int = FIRST_HOPS) -> DataFrame:
    """``(node, p1 .. p<hops>)``: the ancestors 1..hops steps up, NULL past the end.

    ``p(d+1)`` is the parent of ``p(d)`` when ``p(d)`` is a node, so a parent id that is
    not a node is the last ancestor of its walk.
    """
    edges = nodes.select(F.col(node).alias("_id"), F.col(parent).alias("_up"))
    walk = nodes.select(F.col(node).alias("node"), F.col(parent).alias("p1"))
    for d in range(1, hops):
        step = edges.select(F.col("_id").alias(f"_at{d}"), F.col("_up").alias(f"p{d + 1}"))
        walk = walk.join(step, walk[f"p{d}"] == step[f"_at{d}"], "left").drop(f"_at{d}")
    return walk


def ancestor_pairs(nodes: DataFrame, node: str = "employeeid", parent: str = "managerid") -> DataFrame:
    """Every ``(node, ancestor, distance)`` with ``ancestor`` reached from ``node`` in
    ``distance >= 1`` parent steps.

    A walk ends at a NULL parent or at a parent id that is not a node; such an id is
    still the last ancestor. Node ids must be unique, which makes every pair unique.
    Raises :class:`CycleError` if any node is its own ancestor.
    """
    loop_count = F.count(F.when(F.col("node") == F.col("ancestor"), 1))
    step = FIRST_HOPS
    walk = _first_hops(nodes, node, parent, step)
    near = walk.select(
        "node",
        F.explode(
            F.array(*[F.struct(F.col(f"p{d}").alias("ancestor"), F.lit(d).alias("distance")) for d in range(1, step + 1)])
        ).alias("a"),
    ).select("node", "a.ancestor", "a.distance")
    base, stats = materialize_observed(
        near.where(F.col("ancestor").isNotNull()),
        frontier=F.count(F.when(F.col("distance") == step, 1)),
        loops=loop_count,
    )
    pieces = [base]
    frontier = base.where(F.col("distance") == step)
    frontier_rows, loops = stats["frontier"], stats["loops"]
    while True:
        if loops:
            raise CycleError(f"reporting cycle: {loops} node(s) are their own ancestor")
        if not frontier_rows:
            break
        # ``known`` holds every pair at distance 1..step; the frontier the pairs at
        # exactly ``step``. Joining them yields the distances step+1..2*step.
        known = reduce(DataFrame.unionByName, pieces)
        hop = frontier.select(
            F.col("node").alias("start"), F.col("ancestor").alias("via"), F.col("distance").alias("d0")
        )
        step *= 2
        fresh, stats = materialize_observed(
            known.join(hop, F.col("node") == F.col("via")).select(
                F.col("start").alias("node"),
                F.col("ancestor"),
                (F.col("d0") + F.col("distance")).alias("distance"),
            ),
            frontier=F.count(F.when(F.col("distance") == step, 1)),
            loops=loop_count,
        )
        frontier_rows, loops = stats["frontier"], stats["loops"]
        pieces.append(fresh)
        frontier = fresh.where(F.col("distance") == step)
    return reduce(DataFrame.unionByName, pieces)


def subtree_members(
    nodes: DataFrame,
    root_id: int,
    node: str = "employeeid",
    parent: str = "managerid",
) -> DataFrame:
    """Ids (column ``node``) of ``root_id`` and every node below it at any depth.

    Empty when ``root_id`` is not a node. Raises :class:`CycleError` when walking down
    from the root comes back to it; cycles elsewhere in the table are not part of the
    walk and are ignored.

    The state keeps, per node, ``jump`` (its ancestor ``reach`` steps up, a node, or
    NULL once the walk has ended) and ``seen`` (whether the root is among its first
    ``reach`` ancestors). The first state comes from :data:`FIRST_HOPS` joined steps;
    each round sets ``seen |= seen[jump]`` and ``jump = jump[jump]``, doubling ``reach``.
    """
    hops = FIRST_HOPS
    walk = _first_hops(nodes, node, parent, hops)
    # The jump target must be a node for the inner joins of later rounds; a last
    # ancestor that is not a node ends the walk.
    known_ids = nodes.select(F.col(node).alias("_known"))
    walk = walk.join(known_ids, walk[f"p{hops}"] == known_ids["_known"], "left")
    is_root = F.col("node") == root_id
    root_seen_metric = F.coalesce(F.max(F.when(is_root, F.col("seen"))), F.lit(False))
    first, stats = materialize_observed(
        walk.select(
            "node",
            F.col("_known").alias("jump"),
            F.coalesce(F.greatest(*[F.col(f"p{d}") == F.lit(root_id) for d in range(1, hops + 1)]), F.lit(False))
            .alias("seen"),
        ),
        total=F.count(F.lit(1)),
        active=F.count("jump"),
        root_rows=F.count(F.when(is_root, 1)),
        root_seen=root_seen_metric,
    )
    total, active_rows, root_seen = stats["total"], stats["active"], stats["root_seen"]
    if not stats["root_rows"]:
        return first.where(F.lit(False)).select(F.col("node").alias(node))
    finished = [first.where(F.col("jump").isNull())]
    active = first.where(F.col("jump").isNotNull())
    reach = hops
    while True:
        if root_seen:
            raise CycleError(f"reporting cycle: walking down from {root_id} returns to it")
        # Stop when every walk has ended; a walk that never ends is caught in a cycle
        # above the root, and after ``total`` steps it has passed every node it can reach.
        if not active_rows or reach >= total:
            break
        current = reduce(DataFrame.unionByName, [*finished, active])
        target = current.select(
            F.col("node").alias("t_node"), F.col("jump").alias("t_jump"), F.col("seen").alias("t_seen")
        )
        moved, stats = materialize_observed(
            active.join(target, F.col("jump") == F.col("t_node")).select(
                "node", F.col("t_jump").alias("jump"), (F.col("seen") | F.col("t_seen")).alias("seen")
            ),
            active=F.count("jump"),
            root_seen=root_seen_metric,
        )
        reach *= 2
        active_rows, root_seen = stats["active"], stats["root_seen"]
        finished.append(moved.where(F.col("jump").isNull()))
        active = moved.where(F.col("jump").isNotNull())
    everyone = reduce(DataFrame.unionByName, [*finished, active])
    return everyone.where((F.col("node") == root_id) | F.col("seen")).select(F.col("node").alias(node))


def _first_state(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """:func:`_first_hops` plus ``jump``: the ancestor :data:`FIRST_HOPS` steps up when
    it is a node, else NULL (the walk has ended)."""
    walk = _first_hops(nodes, node, parent, FIRST_HOPS)
    known_ids = nodes.select(F.col(node).alias("_known"))
    return walk.join(known_ids, walk[f"p{FIRST_HOPS}"] == known_ids["_known"], "left").withColumnRenamed(
        "_known", "jump"
    )


def subtree_sizes(nodes: DataFrame, node: str = "employeeid", parent: str = "managerid") -> DataFrame:
    """``(node, size)``: how many nodes the subtree of each node holds, itself included.

    Works in ``O(nodes * log(depth))`` without listing ancestor pairs. With ``jump``
    the ancestor ``reach`` steps up and ``size`` the nodes less than ``reach`` steps
    below, a round adds the size of every node to the node its jump points at and
    doubles every jump. Only nodes whose walk goes on are written again; what the
    rounds add to all others is summed once at the end. Raises :class:`CycleError` if
    the parent pointers contain a cycle.
    """
    hops = FIRST_HOPS
    walk = _first_state(nodes, node, parent)
    near = (
        walk.select(F.explode(F.array(*[F.col(f"p{d}") for d in range(1, hops)])).alias("up"))
        .where(F.col("up").isNotNull())
        .groupBy("up")
        .agg(F.count(F.lit(1)).alias("below"))
    )
    first, stats = materialize_observed(
        walk.join(near, walk["node"] == near["up"], "left").select(
            "node", "jump", (F.lit(1) + F.coalesce("below", F.lit(0))).cast("bigint").alias("size")
        ),
        total=F.count(F.lit(1)),
        active=F.count("jump"),
    )
    total, active_rows, reach = stats["total"], stats["active"], hops
    active = first.where(F.col("jump").isNotNull())
    gains = []
    while active_rows:
        if reach >= total:
            raise CycleError("reporting cycle: some parent walks never end")
        gains.append(active.select(F.col("jump").alias("g_node"), F.col("size").alias("gain")))
        gained = gains[-1].groupBy("g_node").agg(F.sum("gain").alias("gain"))
        target = active.select(F.col("node").alias("t_node"), F.col("jump").alias("t_jump"))
        active, stats = materialize_observed(
            active.join(target, F.col("jump") == F.col("t_node"))
            .join(gained, F.col("node") == F.col("g_node"), "left")
            .select("node", F.col("t_jump").alias("jump"), (F.col("size") + F.coalesce("gain", F.lit(0))).alias("size")),
            active=F.count(F.lit(1)),
        )
        active_rows = stats["active"]
        reach *= 2
    if not gains:
        return first.select(F.col("node").alias(node), "size")
    gained = reduce(DataFrame.unionByName, gains).groupBy("g_node").agg(F.sum("gain").alias("gain"))
    return first.join(gained, F.col("node") == F.col("g_node"), "left").select(
        F.col("node").alias(node), (F.col("size") + F.coalesce("gain", F.lit(0))).alias("size")
    )


def chain_depths(nodes: DataFrame, node: str = "employeeid", parent: str = "managerid") -> DataFrame:
    """``(node, levels, top)``: the number of ancestors of each node and the last one.

    ``top`` is the head of the node's tree, or the parent id that names no node where
    the walk ends, or the node itself when it has no parent. Pointer jumping (list
    ranking): a round adds the levels and takes the top of the node ``jump`` points
    at, and doubles the jump. Raises :class:`CycleError` if a walk never ends.
    """
    hops = FIRST_HOPS
    walk = _first_state(nodes, node, parent)
    ups = [F.col(f"p{d}") for d in range(1, hops + 1)]
    first, stats = materialize_observed(
        walk.select(
            "node",
            "jump",
            sum((u.isNotNull().cast("bigint") for u in ups), F.lit(0).cast("bigint")).alias("levels"),
            F.coalesce(*reversed(ups), F.col("node")).alias("top"),
        ),
        total=F.count(F.lit(1)),
        active=F.count("jump"),
    )
    total, active_rows, reach = stats["total"], stats["active"], hops
    finished = [first.where(F.col("jump").isNull())]
    active = first.where(F.col("jump").isNotNull())
    while active_rows:
        if reach >= total:
            raise CycleError("reporting cycle: some parent walks never end")
        current = reduce(DataFrame.unionByName, [*finished, active])
        lookup = current.select(
            F.col("node").alias("l_node"),
            F.col("jump").alias("l_jump"),
            F.col("levels").alias("l_levels"),
            F.col("top").alias("l_top"),
        )
        moved, stats = materialize_observed(
            active.join(lookup, F.col("jump") == F.col("l_node")).select(
                "node",
                F.col("l_jump").alias("jump"),
                (F.col("levels") + F.col("l_levels")).alias("levels"),
                F.col("l_top").alias("top"),
            ),
            active=F.count("jump"),
        )
        active_rows = stats["active"]
        reach *= 2
        finished.append(moved.where(F.col("jump").isNull()))
        active = moved.where(F.col("jump").isNotNull())
    everyone = reduce(DataFrame.unionByName, [*finished, active])
    return everyone.select(F.col("node").alias(node), "levels", "top")


def direct_report_counts(nodes: DataFrame, parent: str = "managerid", name: str = "direct_reports") -> DataFrame:
    """``(parent, name)``: how many rows carry each non-NULL parent id."""
    return (
        nodes.where(F.col(parent).isNotNull())
        .groupBy(parent)
        .agg(F.count(F.lit(1)).alias(name))
    )


def descendant_counts(pairs: DataFrame, name: str = "descendants") -> DataFrame:
    """``(ancestor, name)`` from :func:`ancestor_pairs`: nodes below each ancestor.

    Pairs are unique, so a row count is a distinct count; the partial aggregate keeps
    a heavily shared ancestor from concentrating rows in one task.
    """
    return pairs.groupBy("ancestor").agg(F.count(F.lit(1)).alias(name))
