import math

import numpy as np
import pytest

from spendloom.llm import neighbours
from spendloom.llm.neighbours import VectorIndex, build_vector_index
from spendloom.llm.routing import partition_graph, build_knn_graph
from spendloom.sources.store import TableStore
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import create_partitioned_df, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def generate_vectors(count: int, clustered: bool) -> np.ndarray:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 24))[rng.integers(30, size=count)]
    return 3 * clustered * centres + rng.normal(size=(count, 24))


def brute_force_neighbours(vectors: np.ndarray, query_step: int, k: int) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    matches = []
    for query_id in range(0, len(unit_vectors), query_step):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        matches += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    return matches


def test_graph_partitions_are_balanced_and_colocate_neighbours():
    vectors = generate_vectors(1_000, clustered=True)
    graph = build_knn_graph(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 10
    )
    partition_ids = partition_graph(vectors, graph, 10)
    assert (
        90 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 111
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


@pytest.mark.parametrize("clustered, most_visited", [(True, 0.25), (False, 0.8)])
def test_tuned_probe_count_meets_recall_target_on_unseen_queries(
    spark, clustered, most_visited
):
    vectors = generate_vectors(3_000, clustered)
    embeddings_df = create_partitioned_df(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    )
    queries_df = embeddings_df.filter("vec_id % 5 = 0")
    index = build_vector_index(embeddings_df, sample_rows=1_000)
    probes = index.probes_for(queries_df, 5, trial_queries=100)
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, 5, 5)
    }
    assert len(
        expected.intersection(
            collect_rows(index.search(queries_df, 5, probes), "query_id", "vec_id")
        )
    ) > 0.9 * len(expected)
    assert (
        sum(index.sizes) == 3_000 and probes <= most_visited * index.router.partitions
    )


def test_exhaustive_search_is_exact_with_small_cells_skew_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "VECTORS_PER_CELL", 25)
    monkeypatch.setattr(neighbours, "QUERIES_PER_CELL", 10)
    vectors = generate_vectors(300, clustered=False)
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, (vector * {1: 1e200, 2: 1e-200}.get(vec_id, 1)).tolist())
        for vec_id, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [1.0] * 5,
        *(
            [1.0] * 23 + [invalid_value]
            for invalid_value in (None, math.nan, -math.inf)
        ),
    ]
    rows += [
        *rows[:20],
        (None, rows[0][1]),
        *((1_000 + 10 * i, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    embeddings_df = with_conflicting_columns(create_partitioned_df(spark, rows, SCHEMA))
    matches_df = build_vector_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 10 = 0"), 5, probes=100
    )
    assert_same_rows(
        collect_rows(matches_df, *RESULT_COLUMNS),
        brute_force_neighbours(vectors, 10, 5),
    )


def test_saved_index_returns_same_results_and_prunes_partitions(
    spark, tmp_path, capsys
):
    embeddings_df = create_partitioned_df(
        spark, list(enumerate(generate_vectors(600, clustered=True).tolist())), SCHEMA
    )
    store = TableStore(spark, str(tmp_path))
    index = build_vector_index(embeddings_df)
    index.save(store, "index")
    query_df = embeddings_df.filter("vec_id = 7")
    matches_df = VectorIndex.load(store, "index").search(query_df, 5, probes=1)
    assert len(rows := collect_rows(matches_df)) == 5 and rows == collect_rows(
        index.search(query_df, 5, probes=1)
    )
    matches_df.explain("formatted")
    assert "EqualTo(partition," in capsys.readouterr().out


@pytest.mark.parametrize("count", [0, 1, 4])
def test_search_returns_all_neighbours_when_fewer_than_k_exist(spark, count):
    vectors = generate_vectors(count, clustered=False)
    embeddings_df = create_partitioned_df(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    )
    matches_df = build_vector_index(embeddings_df, partitions=3).search(
        embeddings_df, 5, probes=1
    )
    assert_same_rows(
        collect_rows(matches_df, *RESULT_COLUMNS), brute_force_neighbours(vectors, 1, 5)
    )
