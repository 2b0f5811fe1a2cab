"""Approximate nearest neighbour search by inner product over sharded Vamana graphs.

Rows are hash-partitioned by id into shards of bounded size, so even a vector shared by a third of
all rows causes no skew. Each query block searches every shard, and the top results are merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from dialbook.llm.documents import join_narrow_table
from dialbook.llm.proximity_graph import GraphConfig, ProximityGraph
from dialbook.llm.ragged import lengths_to_offsets, concat_ranges
from dialbook.llm.tasks import arrow_schema
from dialbook.operators.sizing import get_shuffle_partitions
from dialbook.scratch import materialize

_INDEX_SCHEMA = """
    dimensions int, shard bigint, node int, vec_ids array<bigint>, vector array<double>,
    edges array<int>"""
_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_STEP = 256


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, config: GraphConfig = GraphConfig()
) -> DataFrame:
    """Index the ``embedding`` of every ``vec_id``, returning one row per node of each shard's graph.

    Identical vectors in a shard share a node. Vectors of different dimensions go to different
    shards. Rows with a null id are skipped, as are vectors that are null, empty, all zero or have
    a null or non-finite component. For duplicate ids, the minimum vector is kept. Other columns
    are ignored. The result is materialized, and can be saved and searched repeatedly.
    """
    schema = arrow_schema(_INDEX_SCHEMA)

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        distinct, node_ids = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(distinct))
        distinct = distinct[order]
        node_ids = np.argsort(order)[node_ids.ravel()]
        vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        columns = {
            "dimensions": pa.repeat(rows["dimensions"][0], len(distinct)),
            "shard": pa.repeat(rows["shard"][0], len(distinct)),
            "node": np.arange(len(distinct)),
            "vec_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(node_ids)), vec_ids
            ),
            "vector": _to_list_array(distinct),
            "edges": _to_list_array(
                ProximityGraph.build(distinct, config).edges.astype(np.int32)
            ),
        }
        return pa.table(columns, schema)

    sharded, _ = _partition_vectors(vectors, shard_rows, "shard")
    return materialize(
        _group_without_coalescing(sharded, "dimensions", "shard").applyInArrow(
            build_shard, _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema and filtering as the input of :func:`build_index`. A query's
    candidates are all vectors of the same dimension, excluding its own id; if there are fewer than
    ``k``, all are returned. Ranks start at 1. The score is the exact inner product in double
    precision, and ties go to the smaller ``vec_id``. An empty index or query set yields no rows.
    """
    schema, beam_width = arrow_schema(_RESULTS_SCHEMA), max(beam_width, k + 1)

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return schema.empty_table()
        shard = _Shard(nodes.sort_by("node"))
        batches = query_block.combine_chunks().to_batches(_QUERIES_PER_STEP)
        return pa.concat_tables(
            pa.table(shard.nearest(batch, k, beam_width), schema) for batch in batches
        )

    query_blocks, block_counts = _partition_vectors(queries, block_rows, "block")
    shard_counts = materialize(
        index.groupBy("dimensions").agg((F.max("shard") + 1).alias("parts"))
    )
    group_keys = "dimensions", "shard", "block"
    grouped_nodes = _group_without_coalescing(
        _replicate_to_partitions(index, block_counts, "block"), *group_keys
    )
    grouped_queries = _group_without_coalescing(
        _replicate_to_partitions(query_blocks, shard_counts, "shard"), *group_keys
    )
    candidates = grouped_nodes.cogroup(grouped_queries).applyInArrow(
        search_shard, _RESULTS_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _Shard:
    """One shard of the index, loaded into memory for searching."""

    def __init__(self, nodes: pa.Table):
        self._vectors = _to_matrix(nodes["vector"])
        self._graph = ProximityGraph(self._vectors, _to_matrix(nodes["edges"]))
        self._ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
        self._offsets = lengths_to_offsets(
            pc.list_value_length(nodes["vec_ids"]).to_numpy()
        )

    def nearest(self, queries: pa.RecordBatch, k: int, beam_width: int) -> dict:
        """Search the graph, rescore the candidates exactly, and return the top ``k`` per query."""
        query_vectors = _to_matrix(queries["vector"])
        query_ids = queries["vec_id"].to_numpy()
        beams = self._graph.search(query_vectors, beam_width)
        query_idx, beam_idx = np.nonzero(beams < self._graph.size)
        node_ids = beams[query_idx, beam_idx]
        scores = np.zeros(len(query_idx))
        # Sum in a fixed order so that identical vectors get identical scores in every shard.
        for query_values, node_values in zip(query_vectors.T, self._vectors.T):
            scores += query_values[query_idx] * node_values[node_ids]
        # Ties go to smaller ids, so a node needs only its first k, plus one for a self-match.
        id_counts = np.minimum(np.diff(self._offsets)[node_ids], k + 1)
        vec_ids = self._ids[concat_ranges(self._offsets[node_ids], id_counts)]
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        top_k = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
        return {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[top_k],
            "score": scores[top_k],
        }


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int, partition_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, hash-partitioned by id, and the partition count per dimension."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = materialize(
        vectors.filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )
    partition_counts = valid_vectors.groupBy("dimensions").agg(
        F.ceil(F.count("*") / rows_per_partition).alias("parts")
    )
    partition_counts = materialize(partition_counts)
    joined = join_narrow_table(valid_vectors, partition_counts, ["dimensions"], "inner")
    return (
        joined.withColumn(partition_col, F.pmod(F.xxhash64("vec_id"), "parts")).drop(
            "parts"
        ),
        partition_counts,
    )


def _replicate_to_partitions(
    df: DataFrame, partition_counts: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per partition of the other side of the cogroup."""
    joined = join_narrow_table(df, partition_counts, ["dimensions"], "inner")
    partition_id = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return joined.withColumn(partition_col, partition_id).drop("parts")


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce small but expensive groups."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
