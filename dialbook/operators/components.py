"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes at random and merges every node into its lowest-ranked candidate.
The graph shrinks by a constant factor per iteration, so even a long chain needs only a logarithmic
number of them. A node's candidates include its neighbours and any node connected to it within a
batch of edges, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.mutations import remap_foreign_key
from dialbook.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to a representative node of its ``component``."""
    edges, mappings = edges.toDF("a", "b"), []
    with scratch_scope(edges.sparkSession) as keep:
        while not mappings or not edges.isEmpty():
            mappings.append(
                materialize(_pick_representatives(edges, seed=len(mappings)))
            )
            edges = materialize(_contract_edges(edges, mappings[-1]))
        components = mappings.pop()
        while mappings:
            next_mapping = components.toDF("component", "merged")
            components = remap_foreign_key(
                mappings.pop(), "component", next_mapping, "merged"
            )
            components = materialize(components) if mappings else components
        return keep(components)


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = ranked.mapInPandas(
        _pick_batch_representatives, f"node {node_type}, best {node_type}, rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("best", "rank").alias("component"))


def _pick_batch_representatives(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for edges in batches:
        endpoints = pd.DataFrame(
            {"node": np.r_[edges.a, edges.b], "rank": np.r_[edges.rank_a, edges.rank_b]}
        )
        nodes = endpoints.drop_duplicates("node").sort_values("rank", ignore_index=True)
        a, b = pd.Index(nodes.node).get_indexer(endpoints.node).reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            low, high = np.sort([parent[a], parent[b]], axis=0)
            np.minimum.at(parent, high, low)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        roots = nodes.take(parent).reset_index(drop=True)
        yield pd.DataFrame(
            {"node": nodes.node, "best": roots.node, "rank": roots["rank"]}
        )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = remap_foreign_key(
            edges, endpoint, mapping.withColumnRenamed("node", endpoint), "component"
        )
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
