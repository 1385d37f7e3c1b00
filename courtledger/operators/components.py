"""Connected components by iterative graph contraction.

In each iteration, every node merges into the highest-degree node among itself and its neighbors,
with ties broken by a hash reseeded per iteration. A star collapses in one iteration and a long
chain shrinks by a constant factor, so the number of iterations is logarithmic. The method is the
randomised contraction of Bögeholz, Brand and Todor, "In-database connected component analysis".
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from courtledger.operators.groups import join_back
from courtledger.workspace import spool


def find_connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each `node` with its `component` (the smallest member node) and the component's `size`.

    `edges` must contain every `node`-`neighbor` edge in both directions, with no self-loops. The
    `graph_keys` columns identify independent graphs.
    """
    edges = spool(edges.select(*graph_keys, "node", "neighbor").distinct())
    label_stack = []
    while not label_stack or not edges.isEmpty():
        label_stack.append(
            spool(_assign_merge_labels(edges, graph_keys, seed=len(label_stack)))
        )
        edges = spool(_contract_edges(edges, label_stack[-1], graph_keys))

    labels = label_stack.pop()
    while label_stack:
        labels = _relabel_nodes(label_stack.pop(), "label", labels, graph_keys)
    labels = spool(labels)
    components = labels.groupBy(*graph_keys, "label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_back(labels, components, [*graph_keys, "label"]).drop("label")


def _assign_merge_labels(
    edges: DataFrame, graph_keys: Sequence[str], seed: int
) -> DataFrame:
    """Assign each node a `label` identifying the node it merges into."""
    priority = struct(count("*"), xxhash64("node", lit(seed)), "node")
    node_priorities = edges.groupBy(*graph_keys, "node").agg(priority.alias("appeal"))
    neighbor_priorities = join_back(
        edges, node_priorities, [*graph_keys, "node"]
    ).select(*graph_keys, "neighbor", "appeal")
    return (
        node_priorities.union(neighbor_priorities)
        .groupBy(*graph_keys, "node")
        .agg(F.max("appeal")["node"].alias("label"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    lookup = labels.select(*graph_keys, "node", "label").toDF(
        *graph_keys, column, "_label"
    )
    return (
        join_back(df, lookup, [*graph_keys, column], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _contract_edges(
    edges: DataFrame, labels: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    for endpoint in ("node", "neighbor"):
        edges = _relabel_nodes(edges, endpoint, labels, graph_keys)
    return edges.filter(col("node") != col("neighbor")).distinct()
