import math

import numpy as np
import pyarrow as pa
import pytest

from dialbook.llm import jobs
from dialbook.llm.neighbours import build_index, search_index
from dialbook.llm.proximity_graph import GraphConfig, ProximityGraph
from tests.helpers import to_multiset, records
from tests.llm.corpus import write_source_table

_COLUMNS = "vec_id bigint, embedding array<float>, score string, shard string"


def _vectors(kind, count, dimensions=64):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((count, dimensions))
    if kind == "uneven lengths":
        return vectors * rng.lognormal(0, 0.7, (count, 1))
    if kind == "one giant":
        vectors[7] *= 1e4
    if kind == "tight clusters":
        return vectors[rng.integers(0, 30, count)] + 0.05 * rng.standard_normal(
            vectors.shape
        )
    if kind == "one crowd":
        vectors[::3] = vectors[0] + 0.05 * rng.standard_normal(vectors[::3].shape)
    return vectors


@pytest.mark.parametrize(
    "kind", ["uniform", "uneven lengths", "one giant", "tight clusters", "one crowd"]
)
def test_single_graph_recall(kind):
    vectors = _vectors(kind, 4000)
    beams = ProximityGraph.build(vectors, GraphConfig()).search(vectors[::20], 128)
    ground_truth = np.argsort(-vectors[::20] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [np.isin(top_k, beam).mean() for top_k, beam in zip(ground_truth, beams)]
        )
        >= 0.95
    )
    assert all(len(set(beam)) == 128 for beam in beams)


def test_pruning_drops_edges_occluded_by_closer_neighbour():
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 500)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    strict, relaxed = (
        ProximityGraph.build(circle, GraphConfig(alpha=a)) for a in (1.0, 1.5)
    )
    assert (strict.edges < 500).sum() < (relaxed.edges < 500).sum() < 500 * 16


def test_recall_across_shards_and_blocks_with_heavily_duplicated_vector(
    spark, without_broadcasts
):
    vectors = _vectors("uniform", 3000, 32)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": vectors.tolist()})
    )
    index_df = build_index(vectors_df, shard_rows=1000)
    assert to_multiset(index_df.selectExpr("explode(vec_ids)")) == to_multiset(
        (n,) for n in range(3000)
    )
    results = records(
        search_index(
            index_df, vectors_df.filter("vec_id % 20 = 0"), k=20, block_rows=60
        )
    )
    scores = np.round(vectors @ vectors.T, 9) - np.diag(np.full(3000, np.inf))
    ground_truth = np.argsort(-scores, kind="stable")[:, :20]
    assert (
        len({(row["query_id"], row["vec_id"]) for row in results})
        == len(results)
        == 150 * 20
    )
    assert (
        np.mean([row["vec_id"] in ground_truth[row["query_id"]] for row in results])
        >= 0.95
    )
    assert all(
        abs(row["score"] - scores[row["query_id"], row["vec_id"]]) < 1e-8
        for row in results
    )


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark, tmp_path):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (1, [1.0, 0.0]),
        (4, [-3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [9.0, 9.0]),
        *((20 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = spark.createDataFrame([(*row, "x", "x") for row in rows], _COLUMNS)
    result_df = jobs.nearest_embeddings(
        spark, write_source_table(vectors_df, tmp_path, "embeddings")
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, 1.0), (0, 4, 4, -3.0)]
    )


def test_empty_table_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], _COLUMNS)
    assert search_index(build_index(empty_df), empty_df, k=3).isEmpty()
