"""Roll-ups over parent-child hierarchies of arbitrary depth, which may contain cycles.

The transitive closure is never materialized, since its size is quadratic for a deep chain. Instead, pointer
jumping keeps one row per node and doubles the jump distance each iteration: a node merges in the ancestor
path state of its jump target and propagates its own descendant aggregates to that target.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from spendloom.operators.joins import lookup, with_group_totals
from spendloom.sources.scratch import Staged, stage


def roll_up_hierarchy(nodes_df: DataFrame) -> DataFrame:
    """Compute hierarchy totals from one row per ``node``, with its ``parent`` and ``amount``.

    The result has ``node``, ``amount`` and:

    - ``ancestors``: the number of other nodes reachable by following parent links;
    - ``top``: the root node, whose parent is null or unknown; null if the path enters a cycle;
    - ``size`` and ``total``: the count and summed amount of the node and all its descendants.
    """
    ids_df = nodes_df.selectExpr("node AS _id", "node AS _known")
    nodes_df = stage(
        lookup(nodes_df, ids_df, {"parent": "_id"}).selectExpr(
            "node", "_known AS parent", "amount"
        )
    ).rows
    traversal = _traverse_ancestors(nodes_df)
    acyclic_df = traversal.rows.filter("reach IS NULL").selectExpr(
        "node", "amount", "steps AS ancestors", "last AS top", "size", "total"
    )
    if not traversal.metrics["climbing"]:
        return acyclic_df
    return acyclic_df.unionByName(
        _roll_up_cycles(nodes_df, traversal.rows.filter("reach IS NOT NULL"))
    )


def _roll_up_cycles(nodes_df: DataFrame, cyclic_paths_df: DataFrame) -> DataFrame:
    """Compute totals for nodes with no root: cycle members and their descendants."""
    flagged_df = nodes_df.join(cyclic_paths_df.select("node", "reached"), "node")
    forest_df = _traverse_ancestors(
        flagged_df.selectExpr("node", "if(reached, NULL, parent) AS parent", "amount")
    ).rows

    # Breaking a cycle makes each member the root of a tree. Every member is an ancestor of all those trees.
    cycle_members_df = (
        cyclic_paths_df.filter("reached")
        .selectExpr("node", "least AS ring")
        .join(forest_df, "node")
    )
    cycle_totals_df = with_group_totals(
        cycle_members_df.select("node", "ring", "size", "total"),
        ["ring"],
        count("*").alias("ring_length"),
        F.sum("size").alias("ring_size"),
        F.sum("total").alias("ring_total"),
    ).selectExpr("node AS last", "ring_length", "ring_size", "ring_total")
    return lookup(forest_df, cycle_totals_df, "last", "inner").selectExpr(
        "node",
        "amount",
        "steps + ring_length - 1 AS ancestors",
        "NULL AS top",
        "if(steps = 0, ring_size, size) AS size",
        "if(steps = 0, ring_total, total) AS total",
    )


def _traverse_ancestors(nodes_df: DataFrame) -> Staged:
    """Run pointer jumping until every path has reached a root or converged on a cycle.

    After k iterations a row covers the first 2**k nodes of its path: ``last`` is the furthest of them,
    ``steps`` the distance to it, ``least`` their minimum ID, and ``reach`` the next node (the jump target),
    if any. ``size`` and ``total`` aggregate the nodes fewer than 2**k levels below. ``reached`` flags
    nodes that were a jump target at the start of the iteration.

    Once the set of reached nodes stops shrinking, it contains exactly the cycle members. Once their ``least``
    converges, it identifies their cycle. Aggregates for cycle members are invalid; all others are final.
    """
    paths_df = nodes_df.selectExpr(
        "node",
        "amount",
        "parent AS reach",
        "node AS last",
        "0L AS steps",
        "node AS least",
        "1L AS size",
        "amount AS total",
    )
    prev_reached_count = None
    while True:
        state = stage(
            _pointer_jump(paths_df),
            climbing=count("reach"),
            reached=count_if("reached"),
            unsettled=expr("count_if(reached AND unsettled)"),
        )
        metrics = state.metrics
        if not metrics["climbing"] or (
            metrics["reached"] == prev_reached_count and not metrics["unsettled"]
        ):
            return state
        paths_df = state.rows
        prev_reached_count = metrics["reached"]


def _pointer_jump(paths_df: DataFrame) -> DataFrame:
    descendant_totals_df = (
        paths_df.filter("reach IS NOT NULL")
        .groupBy(col("reach").alias("node"))
        .agg(F.sum("size").alias("size_below"), F.sum("total").alias("total_below"))
    )
    ancestors_df = paths_df.selectExpr(
        "node AS _id", "struct(reach, last, steps, least) AS above"
    )
    return lookup(
        paths_df.join(descendant_totals_df, "node", "left"),
        ancestors_df,
        {"reach": "_id"},
    ).selectExpr(
        "node",
        "amount",
        "above.reach AS reach",
        "coalesce(above.last, last) AS last",
        "steps + coalesce(above.steps + 1, 0) AS steps",
        "least(least, above.least) AS least",
        "size + coalesce(size_below, 0) AS size",
        "coalesce(total + total_below, total, total_below) AS total",
        "size_below IS NOT NULL AS reached",
        "least <> above.least AS unsettled",
    )
