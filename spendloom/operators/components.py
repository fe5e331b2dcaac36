"""Connected components by iterative graph contraction.

Each iteration maps every node to a leader, the node with the minimum hash in its neighbourhood, and rewrites
the edges to connect those leaders. Reseeding the hash each iteration removes a constant fraction of the edges
even in a long chain, so the iteration count is logarithmic in the size of the largest component and total work
is linear in the edge count (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from spendloom.operators.joins import lookup
from spendloom.sources.scratch import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to at least one other node.

    ``edges_df`` is an edge list with two ID columns. Each component is labelled with one of its node IDs.
    """
    staged_edges = _stage_edges(edges_df.toDF("a", "b"))
    leader_dfs = [_find_min_hash_neighbours(staged_edges.rows, seed=0)]
    while True:
        contracted_df = _relabel_nodes(
            _relabel_nodes(staged_edges.rows, "a", leader_dfs[-1]), "b", leader_dfs[-1]
        )
        staged_edges = _stage_edges(contracted_df)
        if not staged_edges.row_count:
            break
        leader_dfs.append(
            _find_min_hash_neighbours(staged_edges.rows, seed=len(leader_dfs))
        )

    # Resolve labels in reverse order, since later iterations have fewer rows.
    labels_df = leader_dfs.pop()
    while leader_dfs:
        labels_df = _relabel_nodes(leader_dfs.pop(), "leader", labels_df)
    return labels_df.selectExpr("node", "leader AS component")


def _stage_edges(edges_df: DataFrame):
    return stage(
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    min_hash_sql = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_sql} AS candidate"
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader")
    )


def _relabel_nodes(df: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    joined_df = lookup(
        df,
        leaders_df.selectExpr("node AS _node", "leader AS _leader"),
        {node_col: "_node"},
    )
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")
