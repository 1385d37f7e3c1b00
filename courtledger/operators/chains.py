"""Linked-list traversal, for example over the pages of a paginated API call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    col,
    collect_list,
    concat,
    element_at,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from courtledger.operators.groups import semi_join, not_matching
from courtledger.workspace import materialize, spool


def traverse_chains(
    links: DataFrame,
    chain_col: str,
    node_col: str,
    next_col: str,
    max_array_size: int = 512,
) -> DataFrame:
    """Return the links reachable from the head of each chain, with a zero-based `step`.

    `links` has one row per `chain_col` and `node_col`; the head's node is null. Traversal stops
    when `next_col` is null or points to a missing or visited node. Chains of up to `max_array_size`
    links are each collected into one array. Longer chains stay distributed and take O(log n) joins
    for n links.
    """
    links = materialize(links)
    long_chains = (
        links.groupBy(chain_col)
        .count()
        .filter(col("count") > max_array_size)
        .select(chain_col)
    )
    if long_chains.isEmpty():
        return _traverse_with_arrays(links, chain_col, node_col, next_col)

    long_chains = spool(long_chains)
    short_chain_links = not_matching(links, long_chains)
    long_chain_links = semi_join(links, long_chains)
    return _traverse_with_arrays(
        short_chain_links, chain_col, node_col, next_col
    ).unionByName(
        _traverse_with_pointer_doubling(
            spool(long_chain_links), chain_col, node_col, next_col
        )
    )


def _traverse_with_arrays(
    links: DataFrame, chain_col: str, node_col: str, next_col: str
) -> DataFrame:
    nodes = col("links")[node_col]

    def extend_path(path: Column, _: Column) -> Column:
        next_index = element_at(col("hops"), element_at(path, -1))
        is_unvisited = (next_index > 0) & ~array_contains(path, next_index)
        return when(is_unvisited, concat(path, array(next_index))).otherwise(path)

    head_index = array_position(transform(nodes, isnull), True).cast("int")
    next_indices = transform(
        "links", lambda link: array_position(nodes, link[next_col]).cast("int")
    )
    path = aggregate("hops", array("head"), extend_path)
    return (
        links.groupBy(chain_col)
        .agg(collect_list(struct(*links.columns)).alias("links"))
        .withColumns({"head": head_index, "hops": next_indices})
        .filter(col("head") > 0)
        .select("links", posexplode(path).alias("step", "index"))
        .select(element_at(col("links"), col("index")).alias("link"), "step")
        .select("link.*", col("step").cast("bigint"))
    )


def _traverse_with_pointer_doubling(
    links: DataFrame, chain_col: str, node_col: str, next_col: str
) -> DataFrame:
    """Traverse by pointer doubling: `visited` holds steps 1 to `stride`; `jumps` span `stride` steps."""
    is_head = col(node_col).isNull()
    edges = links.filter(col(next_col).isNotNull())
    jumps = edges.filter(~is_head).select(
        chain_col, node_col, col(next_col).alias("target")
    )
    visited = edges.filter(is_head).select(
        chain_col, col(next_col).alias(node_col), lit(1).cast("bigint").alias("step")
    )
    stride = 1
    while not visited.filter(col("step") == stride).isEmpty():
        if stride > 1:
            next_jumps = jumps.toDF(chain_col, "via", "target")
            jumps = (
                jumps.toDF(chain_col, node_col, "via")
                .join(next_jumps, [chain_col, "via"])
                .drop("via")
            )
            jumps = spool(jumps)
        next_nodes = visited.join(jumps, [chain_col, node_col]).select(
            chain_col, "target", col("step") + stride
        )
        visited = (
            visited.union(next_nodes)
            .groupBy(chain_col, node_col)
            .agg(F.min("step").alias("step"))
        )
        visited = spool(visited)
        stride *= 2
    heads = links.filter(is_head).withColumn("step", lit(0))
    return heads.unionByName(links.join(visited, [chain_col, node_col]))
