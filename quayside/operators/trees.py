"""Placement of nodes in parent-pointer forests (for example limit trees), with cycle detection.

Each round doubles how far up every node has looked, so a chain of any depth takes a logarithmic number
of rounds, and no list of ancestors is ever built.  A node whose chain is still going on after as many
steps as its scope has nodes leads into a cycle.  Each round is written to the shared folder to keep
plans short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import cut_lineage


def _cycle_descendants(nodes: DataFrame, scope: list[str]) -> DataFrame:
    """Number of other nodes that pass through each node, among (scope, id, parent) rows that lead into cycles."""
    parents = nodes.select(*scope, F.col("id").alias("anc"), F.col("parent").alias("next"))
    pairs = nodes.where("parent <> id").select(*scope, "id", F.col("parent").alias("anc"))
    frontier = closure = cut_lineage(pairs, "cycle_pairs")
    while not frontier.isEmpty():
        step = frontier.join(parents, [*scope, "anc"]).select(*scope, "id", F.col("next").alias("anc")).where("anc <> id")
        frontier = cut_lineage(step.distinct().join(closure, [*scope, "id", "anc"], "left_anti"), "cycle_pairs")
        closure = closure.unionByName(frontier)
    return closure.groupBy(*scope, F.col("anc").alias("id")).agg(F.count("*").alias("below"))


def tree_rollup(nodes: DataFrame, scope: Sequence[str], node: str, parent: str) -> DataFrame:
    """For every node: root, depth and number of descendants within its scope.

    ``nodes`` holds one row per (scope, node) with its parent id (null for none).  A parent absent from
    the scope counts as no parent.  The root is the last node reached going up (the node itself when it
    has no parent); depth counts the steps.  Nodes on or leading into a cycle get null root and depth.
    ``n_descendants`` counts other nodes whose upward chain passes through the node.
    Output: scope columns, node, root, depth, n_descendants.
    """
    scope = list(scope)
    n = nodes.select(*scope, F.col(node).alias("id"), F.col(parent).alias("parent"))
    present = n.select(*scope, F.col("id").alias("parent"), F.lit(True).alias("__present"))
    n = cut_lineage(
        n.join(present, scope + ["parent"], "left")
        .select(*scope, "id", F.when(F.col("__present"), F.col("parent")).alias("parent")),
        "tree_nodes",
    )
    largest = n.groupBy(*scope).count().agg(F.max("count")).first()[0] or 0
    # After k rounds a node knows the chain of up to 2**k nodes that starts with it (its last node and its
    # length), the node that follows this chain, and how many nodes below reach it in under 2**k steps.
    state = n.select(
        *scope, "id", "parent", F.col("parent").alias("next"), F.col("id").alias("last"),
        F.lit(1).cast("long").alias("length"), F.lit(1).cast("long").alias("below"),
    )
    seen = 1
    while seen <= largest:
        ahead = state.select(
            *scope, F.col("id").alias("next"), F.col("next").alias("n_next"), F.col("last").alias("n_last"),
            F.col("length").alias("n_length"),
        )
        arrived = state.where("next is not null").groupBy(*scope, F.col("next").alias("id")).agg(F.sum("below").alias("more"))
        joined = state.join(ahead, scope + ["next"], "left").join(arrived, scope + ["id"], "left")
        state = cut_lineage(
            joined.select(
                *scope, "id", "parent", F.col("n_next").alias("next"), F.coalesce("n_last", "last").alias("last"),
                (F.col("length") + F.coalesce("n_length", F.lit(0))).alias("length"),
                # Sums on cycles grow without end and are replaced below.
                F.coalesce(F.try_add("below", F.coalesce("more", F.lit(0))), "below").alias("below"),
            ),
            "tree_rounds",
        )
        seen *= 2
        if state.where("next is not null").isEmpty():
            break
    endless = F.col("next").isNotNull()
    placed = state.where(~endless).select(
        *scope, "id", F.col("last").alias("root"), (F.col("length") - 1).alias("depth"), (F.col("below") - 1).alias("below")
    )
    cyclic = state.where(endless).select(*scope, "id", "parent")
    if not cyclic.isEmpty():
        around = cyclic.select(*scope, "id").join(_cycle_descendants(cyclic, scope), scope + ["id"], "left")
        placed = placed.unionByName(around, allowMissingColumns=True)
    return placed.select(
        *scope,
        F.col("id").alias(node),
        "root",
        F.col("depth").cast("int").alias("depth"),
        F.coalesce("below", F.lit(0)).cast("long").alias("n_descendants"),
    )


def subtree_values(nodes: DataFrame, values: DataFrame, scope: Sequence[str], node: str, parent: str, value: str) -> DataFrame:
    """The distinct values that each node or any node below it holds, as (scope, node, value).

    ``nodes`` is as for ``tree_rollup``; ``values`` has rows of (scope, node, value), any number per node.  Each
    round passes values twice as far up as the one before, so deep chains take few rounds, and cycles end
    once every chain is as long as its scope.
    """
    scope = list(scope)
    chains = nodes.select(*scope, F.col(node).alias("id"), F.col(parent).alias("up")).where("up is not null")
    chains = cut_lineage(chains.join(nodes.select(*scope, F.col(node).alias("up")), [*scope, "up"], "left_semi"), "chains")
    held = cut_lineage(values.select(*scope, F.col(node).alias("id"), value).distinct(), "subtree_values")
    largest = nodes.groupBy(*scope).count().agg(F.max("count")).first()[0] or 0
    steps = 1
    while steps <= largest and not chains.isEmpty():
        above = held.join(chains, [*scope, "id"]).select(*scope, F.col("up").alias("id"), value)
        held = cut_lineage(held.union(above).distinct(), "subtree_values")
        further = chains.select(*scope, F.col("id").alias("up"), F.col("up").alias("next"))
        chains = cut_lineage(chains.join(further, [*scope, "up"]).select(*scope, "id", F.col("next").alias("up")), "chains")
        steps *= 2
    return held.select(*scope, F.col("id").alias(node), value)
