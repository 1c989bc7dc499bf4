"""The k-core of the user-item graph, the dense subgraph that contains fake-order fraud rings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.graph.rings import find_connected_users
from tillwatch.operators.joins import hot_key_join
from tillwatch.operators.pairs import get_user_item_pairs
from tillwatch.operators.staging import Staged

# Number of layers to peel before rewriting the edge list without the removed nodes.
_LAYERS_PER_WRITE = 24

_NODE_KINDS = {"user_id": "user", "item_id": "item"}
_NODE_KEY = ["node_kind", "node_id"]


def _compute_degrees(edges_df: DataFrame, degree_col: str) -> DataFrame:
    endpoints_df = edges_df.select(*_NODE_KINDS).withColumnsRenamed(_NODE_KINDS)
    return (
        endpoints_df.unpivot([], endpoints_df.columns, *_NODE_KEY)
        .groupBy(*_NODE_KEY)
        .agg(F.count("*").alias(degree_col))
    )


def _with_degrees(subgraph_df: DataFrame, edges: Staged) -> Staged:
    """Stage a subset of ``edges`` with ``user_degree`` and ``item_degree`` computed within it."""
    result_df = subgraph_df = subgraph_df.select(*_NODE_KINDS)
    for key, kind in _NODE_KINDS.items():
        degrees_df = subgraph_df.groupBy(key).agg(F.count("*").alias(f"{kind}_degree"))
        result_df = hot_key_join(result_df, degrees_df, key, edges.hot_keys(key))
    return Staged(result_df)


def _peel_layers(core: Staged, min_degree: int) -> Staged:
    """Peel low-degree nodes and return those that were removed (``fallen``) or ``lost`` edges.

    Each iteration decrements degrees only for neighbors of the newly removed (``falling``) nodes.
    The edges are scanned but not recounted or rewritten.
    """
    directed_edges_df = core.rows.selectExpr(
        "stack(2, 'user', user_id, user_degree, concat('item', item_id), "
        "'item', item_id, item_degree, concat('user', user_id)) "
        "as (node_kind, node_id, degree, neighbour)"
    )
    low_degree_df = (
        directed_edges_df.filter(F.col("degree") < min_degree)
        .drop("neighbour")
        .distinct()
    )
    initial_state = {"lost": F.lit(0), "fallen": F.lit(True), "falling": F.lit(True)}
    affected_nodes = Staged(
        low_degree_df.withColumns(initial_state), falling=F.count_if("falling")
    )
    is_removed = F.col("degree") - F.sum("lost") < min_degree
    for _ in range(_LAYERS_PER_WRITE):
        if not affected_nodes.totals["falling"]:
            break
        frontier_df = affected_nodes.rows.filter("falling").select(
            F.concat(*_NODE_KEY).alias("neighbour")
        )
        decrements_df = directed_edges_df.join(frontier_df, "neighbour").select(
            *_NODE_KEY, "degree", F.lit(1), F.lit(False)
        )
        changes_df = affected_nodes.rows.drop("falling").union(decrements_df)
        nodes_df = changes_df.groupBy(*_NODE_KEY, "degree").agg(
            F.sum("lost").alias("lost"),
            is_removed.alias("fallen"),
            (is_removed & ~F.bool_or("fallen")).alias("falling"),
        )
        affected_nodes = affected_nodes.succeeded_by(
            nodes_df, falling=F.count_if("falling")
        )
    return affected_nodes


def _find_prunable_users(core: Staged, min_degree: int) -> DataFrame:
    """Find users in connected subgraphs with no degree above ``min_degree`` and some below it.

    Removal cascades through the entire subgraph, which for a long chain would otherwise take one
    peeling iteration per edge.
    """
    degree_cols = "user_degree", "item_degree"
    candidate_edges = Staged(core.rows.filter(F.greatest(*degree_cols) <= min_degree))
    components = find_connected_users(candidate_edges, via="item_id")
    low_degree_df = candidate_edges.rows.filter(
        F.least(*degree_cols) < min_degree
    ).join(components.rows, "user_id")
    return components.join(low_degree_df.select("root").distinct(), "root").select(
        "user_id"
    )


def find_k_core(raw_df: DataFrame, min_degree: int = 4) -> DataFrame:
    """Return the nodes of the maximal user-item subgraph with all degrees at least ``min_degree``.

    Lower-degree users and items are removed iteratively until none remain.
    """
    edges = Staged(get_user_item_pairs(raw_df))
    core = _with_degrees(edges.rows, edges)
    while True:
        affected_nodes = _peel_layers(core, min_degree)
        core_df = core.rows
        for key, kind in _NODE_KINDS.items():
            removed_df = affected_nodes.rows.filter(
                F.col("fallen") & (F.col("node_kind") == kind)
            )
            removed_df = removed_df.select(F.col("node_id").alias(key))
            core_df = hot_key_join(
                core_df, removed_df, key, edges.hot_keys(key), "anti"
            )
        if not affected_nodes.totals["falling"]:
            return _compute_degrees(core_df, "core_degree").join(
                _compute_degrees(edges.rows, "full_degree"), _NODE_KEY
            )
        with core, affected_nodes, _with_degrees(core_df, edges) as remaining_edges:
            pruned_df = remaining_edges.join(
                _find_prunable_users(remaining_edges, min_degree), "user_id", "anti"
            )
            core = _with_degrees(pruned_df, edges)
