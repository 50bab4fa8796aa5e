"""Traverse parent-child hierarchies of any depth using pointer doubling.

`edges` has one row per `node`, whose `parent` is another node or null. Each iteration doubles the
distance covered, so a chain of a million edges takes twenty joins. No iteration holds more than one
row per node: the transitive closure is never materialised. Every iteration is staged in shared
storage, which truncates the lineage and survives executor loss.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from adloom.operators.frames import aggregate
from adloom.session import run_concurrently
from adloom.sinks.scratch import Scratch


def resolve_ancestors(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each node's root ancestor by following its chain of parents.

    Where `ends` is true, `ancestor` is the root and `steps` is the distance to it. All other nodes
    are in a cycle or descend from one.
    """
    paths = edges.selectExpr(
        "node",
        "coalesce(parent, node) AS ancestor",
        "if(parent IS NULL, 0L, 1L) AS steps",
        "parent IS NULL AS ends",
        "node AS least_node",
    )
    prev_unresolved_count = None
    while True:
        paths, unresolved_count = scratch.stage_and_count(
            _double_paths(paths), "NOT ends"
        )
        # Depths are contiguous, so if an iteration resolves no paths, no later iteration will.
        if unresolved_count in (0, prev_unresolved_count):
            return paths
        prev_unresolved_count = unresolved_count


def find_cycle_members(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` that is in a cycle, with the cycle's smallest node as `loop_id`.

    `paths` is the output of `resolve_ancestors`.
    """
    unresolved = paths.filter("NOT ends")
    node_count, min_steps = unresolved.selectExpr("count(*)", "min(steps)").first()
    while node_count and min_steps < node_count:
        unresolved = scratch.stage(_double_paths(unresolved))
        min_steps = min_steps * 2
    # Every path now spans any cycle and any chain leading into one, so the nodes reached are the cycle members.
    cycle_nodes = unresolved.selectExpr("ancestor AS node").distinct()
    return unresolved.join(cycle_nodes, "node", "left_semi").selectExpr(
        "node", "least_node AS loop_id"
    )


def aggregate_subtrees(
    edges: DataFrame, amounts: DataFrame, group_keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """For each node and group, sum the amounts of the node and all its descendants, counting each once.

    `amounts` has `node`, the `group_keys` columns and the columns to sum.
    """
    keys = ["node", *group_keys]
    sum_exprs = {name: f"sum({name})" for name in amounts.columns if name not in keys}
    totals, cycle_members = run_concurrently(
        scratch.spark,
        partial(scratch.stage, aggregate(amounts, keys, **sum_exprs)),
        lambda: find_cycle_members(resolve_ancestors(edges, scratch), scratch),
    )

    # Members of a cycle are mutually reachable and have the same total. Break the cycle by making its
    # smallest node the parent of the others, aggregate there, and copy the total to every member at the end.
    parent_expr = "if(loop_id IS NULL, parent, nullif(loop_id, node)) AS ancestor"
    forest = edges.join(cycle_members, "node", "left").selectExpr("node", parent_expr)
    jumps, jump_count = scratch.stage_and_count(forest.filter("ancestor IS NOT NULL"))
    while jump_count:
        propagated = (
            totals.join(jumps, "node")
            .drop("node")
            .withColumnRenamed("ancestor", "node")
        )
        next_jumps = jumps.join(
            jumps.toDF("ancestor", "beyond"), "ancestor"
        ).selectExpr("node", "beyond AS ancestor")
        totals, (jumps, jump_count) = run_concurrently(
            scratch.spark,
            partial(
                scratch.stage,
                aggregate(totals.unionByName(propagated), keys, **sum_exprs),
            ),
            partial(scratch.stage_and_count, next_jumps),
        )

    cycle_totals = cycle_members.join(
        totals.withColumnRenamed("node", "loop_id"), "loop_id"
    ).drop("loop_id")
    return totals.join(cycle_members, "node", "left_anti").unionByName(cycle_totals)


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its current ancestor."""
    ancestor_paths = paths.selectExpr("node AS ancestor", "struct(*) AS onward")
    extended = (
        paths.filter("NOT ends")
        .join(ancestor_paths, "ancestor")
        .selectExpr(
            "node",
            "onward.ancestor",
            "steps + onward.steps AS steps",
            "onward.ends",
            "least(least_node, onward.least_node) AS least_node",
        )
    )
    return paths.filter("ends").unionByName(extended)
