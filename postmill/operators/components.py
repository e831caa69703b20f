"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with a nearby low-hash node (its leader) and keeps only the edges
between different labels. This removes a large fraction of the nodes, so even a very long chain
takes O(log n) iterations, each smaller than the last. A star graph contracts in one.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from postmill.intermediate import Measured, resize_partitions, materialized, measured
from postmill.operators.skew import lookup_by_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another in a two-column edge list.

    The component id is an arbitrary node of that component.
    """
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    symmetric_edges = inline(array(struct("node", "other"), reversed_edge))
    graph = measured(
        _simplify_edges(edges.toDF("node", "other").select(symmetric_edges))
    )
    if not graph.n_rows:
        return graph.df.toDF("node", "component")
    mappings = []
    while graph.n_rows:
        mappings.append(_choose_leaders(graph, seed=len(mappings)))
        graph = measured(
            resize_partitions(
                _simplify_edges(_contract_edges(graph.df, mappings[-1])), graph.n_rows
            )
        )

    # Compose the mappings in reverse, so each join is only as large as that iteration's mapping.
    components = mappings.pop()
    for leaders in reversed(mappings):
        resolved = lookup_by_size(
            leaders.df, components.renamed("leader", "final"), ["leader"]
        )
        components = replace(
            leaders, df=resolved.select("node", coalesce("final", "leader"))
        )
    return materialized(components.df.toDF("node", "component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node <> other").distinct()


def _choose_leaders(graph: Measured, seed: int) -> Measured:
    """Follow the lowest-hash neighbour for two hops; the hop with the lower hash is the leader."""

    def sort_key(name: str) -> Column:
        return struct(xxhash64(name, lit(seed)).alias("hash"), col(name).alias("node"))

    min_neighbour = F.min(sort_key("other"))["node"].alias("pick")
    one_hop = measured(
        resize_partitions(graph.df.groupBy("node").agg(min_neighbour), graph.n_rows)
    )
    two_hops = lookup_by_size(
        one_hop.df, one_hop.renamed("pick", "next_pick"), ["pick"], "inner"
    )
    leader = least(sort_key("pick"), sort_key("next_pick"))["node"]
    return measured(two_hops.select("node", leader.alias("leader")))


def _contract_edges(edges: DataFrame, leaders: Measured) -> DataFrame:
    """Replace both endpoints of every edge with their leaders."""
    for _ in range(2):
        joined = lookup_by_size(edges, leaders, ["node"], "inner")
        edges = joined.select("other", "leader").toDF("node", "other")
    return edges
