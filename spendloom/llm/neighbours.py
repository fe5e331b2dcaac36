"""Approximate nearest neighbour search by cosine similarity, over learned partitions.

A router is trained on a bounded sample and assigns every vector to its most probable partition. A query probes
its top-ranked partitions and scores all of their vectors exactly. The number of probes needed depends on the
data, so :meth:`VectorIndex.probes_for` estimates it against an exhaustive search.

Vectors and queries are cogrouped into cells of bounded size. Skewed partitions are salted into more cells, and
partitions that no query probes are filtered out in the scan.

Input tables have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or if its vector is
null, is all zeros, contains a null or non-finite value, or doesn't have the most common dimension. Rows are
deduplicated by id, keeping the vector that sorts highest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, mode, row_number, xxhash64

from spendloom.llm.routing import PartitionRouter, fit_router
from spendloom.llm.workers import apply_arrow_udf
from spendloom.operators.dedup import deduplicate
from spendloom.sources.scratch import stage
from spendloom.sources.store import TableStore

VECTORS_PER_CELL = 4_096
QUERIES_PER_CELL = 4_096
QUERIES_PER_STEP = 256
MIN_SAMPLES_PER_PARTITION = 32

# Tolerance well above the floating-point error of a cosine computed by matrix multiplication.
_ROUNDING = 1e-12

_MATCHES = "query_id long, vec_id long, score double, probe int"


@dataclass(frozen=True)
class VectorIndex:
    """A router, the indexed vectors (``vec_id``, ``embedding``, ``partition``) and the row count per partition."""

    router: PartitionRouter
    vectors: DataFrame
    sizes: tuple[int, ...]

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

        A query never matches its own id, and ties are broken by the smaller id. Each query searches ``probes``
        partitions, or more if those might contain fewer than ``k`` other vectors. ``probe`` is the 1-based rank
        of the partition in which the match was found.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        min_probes = int(np.searchsorted(np.cumsum(sorted(self.sizes)), k + 1)) + 1
        routes = _top_partitions(
            self.router, min(max(probes, min_probes), self.router.partitions)
        )
        routed = stage(
            _clean_embeddings(queries, self.router.dimension).withColumn(
                "routes", routes
            )
        ).rows
        query_probes = routed.selectExpr(
            "vec_id", "embedding", "posexplode(routes) AS (probe, partition)"
        )
        query_counts = _count_partition_rows(query_probes, self.router)
        candidates = self.vectors.filter(
            col("partition").isin(np.flatnonzero(query_counts).tolist())
        )

        # Salt each partition's vectors into slices and its queries into batches. Each (slice, batch) pair is a cell.
        slices = _split_count_sql(self.sizes, VECTORS_PER_CELL)
        batches = _split_count_sql(query_counts, QUERIES_PER_CELL)
        salted_queries = query_probes.selectExpr(
            "*", _hash_salt_sql(batches, "batch"), _explode_salts_sql(slices, "slice")
        )
        salted_vectors = candidates.selectExpr(
            "*", _explode_salts_sql(batches, "batch"), _hash_salt_sql(slices, "slice")
        )
        cell_keys = ("partition", "slice", "batch")

        def rerank(cell_queries: pa.Table, cell_vectors: pa.Table) -> pa.Table:
            return _rerank(cell_queries, cell_vectors, k)

        matches = (
            salted_queries.groupBy(*cell_keys)
            .cogroup(salted_vectors.groupBy(*cell_keys))
            .applyInArrow(rerank, _MATCHES)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "probe"
        ).filter(col("rank") <= k)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.95, trial_queries: int = 256
    ) -> int:
        """Return the minimum number of probes that reaches ``recall`` on up to ``trial_queries`` sampled queries."""
        sampled_queries = _sample_by_hash(
            _clean_embeddings(queries, self.router.dimension), trial_queries, seed=1
        )
        exact_matches = self.search(sampled_queries, k, self.router.partitions)
        required_probes = exact_matches.selectExpr(
            f"percentile_disc({recall}) WITHIN GROUP (ORDER BY probe)"
        ).first()[0]
        return int(required_probes or 1)

    def save(self, store: TableStore, table: str) -> None:
        """Save the vectors and router together. Rows are sorted by partition so searches can skip whole row groups."""
        metadata = {"router": self.router.weights.tolist(), "sizes": self.sizes}
        store.replace(table, self.vectors.orderBy("partition", "vec_id"), metadata)

    @classmethod
    def load(cls, store: TableStore, table: str) -> "VectorIndex":
        """Load the index most recently written to ``table`` by :meth:`save`."""
        vectors = store.read(table)
        metadata = store.notes(table)
        return cls(
            PartitionRouter(np.array(metadata["router"])),
            vectors,
            tuple(metadata["sizes"]),
        )


def build_vector_index(
    embeddings: DataFrame, partitions: int | None = None, sample_rows: int = 8_192
) -> VectorIndex:
    """Train a router on at most ``sample_rows`` vectors, then index all vectors. Empty input gives an empty index.

    The partition count defaults to half the square root of the vector count, capped so that the sample has at
    least ``MIN_SAMPLES_PER_PARTITION`` vectors per partition.
    """
    dimension_df = embeddings.filter(_is_valid_embedding()).select(
        mode(F.size("embedding"), deterministic=True)
    )
    dimension = dimension_df.first()[0] or 1
    cleaned = stage(_clean_embeddings(embeddings, dimension))
    sample = _to_unit_vectors(
        _sample_by_hash(cleaned.rows, sample_rows, seed=0).toArrow()["embedding"],
        dimension,
    )
    num_partitions = partitions or min(
        math.isqrt(cleaned.row_count) // 2, len(sample) // MIN_SAMPLES_PER_PARTITION
    )
    router = fit_router(sample, num_partitions)
    vectors = stage(
        cleaned.rows.withColumn("partition", _top_partitions(router, 1)[0])
    ).rows
    return VectorIndex(router, vectors, _count_partition_rows(vectors, router))


def _count_partition_rows(df: DataFrame, router: PartitionRouter) -> tuple[int, ...]:
    sizes = dict(df.groupBy("partition").count().collect())
    return tuple(sizes.get(partition, 0) for partition in range(router.partitions))


def _split_count_sql(sizes: tuple[int, ...], rows_per_split: int) -> str:
    return f"array({', '.join(str(max(math.ceil(size / rows_per_split), 1)) for size in sizes)})[partition]"


def _is_valid_embedding() -> Column:
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return expr(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    )


def _clean_embeddings(df: DataFrame, dimension: int) -> DataFrame:
    valid_df = df.filter(_is_valid_embedding() & (F.size("embedding") == dimension))
    return deduplicate(
        valid_df.select(col("vec_id").cast("long"), "embedding"),
        ["vec_id"],
        [desc("embedding")],
    )


def _sample_by_hash(df: DataFrame, size: int, seed: int) -> DataFrame:
    return df.orderBy(xxhash64(lit(seed), "vec_id")).limit(size)


def _hash_salt_sql(count: str, name: str) -> str:
    return f"int(pmod(xxhash64(vec_id), {count})) AS {name}"


def _explode_salts_sql(count: str, name: str) -> str:
    return f"explode(sequence(0, {count} - 1)) AS {name}"


def _top_partitions(router: PartitionRouter, count: int) -> Column:
    return apply_arrow_udf(
        partial(_route_batch, router=router, count=count), "array<int>", "embedding"
    )


def _route_batch(embeddings: pa.Array, router: PartitionRouter, count: int) -> pa.Array:
    ranked = router.ranked(
        _to_unit_vectors(embeddings, router.dimension), count
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        np.arange(len(ranked) + 1, dtype=np.int32) * count, ranked.ravel()
    )


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    matrix = np.array(pc.list_flatten(embeddings), np.float64).reshape(-1, dimension)
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _rerank(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest vectors for each query within one cell."""
    vectors = vectors.sort_by("vec_id")
    empty_result = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    top_k = _find_top_k(queries, vectors, k) if len(queries) and len(vectors) else ()
    query_indices, vector_indices, scores = map(
        np.concatenate, zip(empty_result, *top_k)
    )
    probes = queries["probe"].to_numpy()[query_indices] + np.int32(1)
    columns = [
        queries["vec_id"].take(query_indices),
        vectors["vec_id"].take(vector_indices),
        scores,
        probes,
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "probe"])


def _find_top_k(
    queries: pa.Table, vectors: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Select candidates by matrix multiplication, then rescore them row by row so equal vectors tie exactly."""
    dimension = len(vectors["embedding"][0])
    query_matrix = _to_unit_vectors(queries["embedding"], dimension)
    vector_matrix = _to_unit_vectors(vectors["embedding"], dimension)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    kth = -min(k, len(vector_matrix))
    for start in range(0, len(query_matrix), QUERIES_PER_STEP):
        chunk = slice(start, start + QUERIES_PER_STEP)
        approx_scores = np.where(
            query_ids[chunk, None] == vec_ids,
            -np.inf,
            query_matrix[chunk] @ vector_matrix.T,
        )
        candidate_mask = (
            approx_scores
            > np.partition(approx_scores, kth, axis=1)[:, kth, None] - _ROUNDING
        )
        for query_index, candidates in enumerate(
            map(np.flatnonzero, candidate_mask), start
        ):
            scores = (vector_matrix[candidates] * query_matrix[query_index]).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield np.full(len(top_k), query_index), candidates[top_k], scores[top_k]
