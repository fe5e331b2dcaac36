import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spendloom.llm import hamming
from spendloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return set(components.values())


def brute_force_components(fingerprints: set[int], radius: int) -> set[frozenset]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= radius
        ),
    )


def generate_clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprints by random walks from three starting values, flipping 1 to 4 bits per step."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(400, radius)
    bucket_sizes = [1, 2, 61, 64, 1, 200, 71]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = [
        pair
        for batch in hamming.find_pairs_within_radius(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    candidate_pairs = ((i, j) for i in range(400) for j in range(i + 1, bucket_ends[i]))
    assert sorted(actual) == [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_rebanding_oversized_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(hamming, "MAX_BUCKET_SIZE", 8)
    fingerprints = {*generate_clustered_fingerprints(500, seed=9), *range(128)}
    signed_rows = [
        (fingerprint - 2**64 * (fingerprint >> 63),) for fingerprint in fingerprints
    ]
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in hamming.build_hamming_edges(
            create_partitioned_df(spark, signed_rows, "v long"), 2
        ).collect()
    ]
    assert find_connected_components(fingerprints, edges) == brute_force_components(
        fingerprints, 2
    )


def test_edge_case_documents_match_brute_force(spark, odd):
    doc_fingerprints = [
        (document.doc_id, compute_reference_fingerprint(document.text))
        for document in odd
    ]
    components = brute_force_components(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    )
    component_ids = {
        component: min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in component and doc_id is not None
            ),
            default=None,
        )
        for component in components
    }
    component_id_by_fingerprint = {
        fingerprint: component_id
        for component, component_id in component_ids.items()
        for fingerprint in component
    }
    documents_df = with_conflicting_columns(create_partitioned_df(spark, odd))

    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in find_near_duplicate_groups(
            documents_df
        ).collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, fingerprint, component_id_by_fingerprint[fingerprint])
            for doc_id, fingerprint in doc_fingerprints
        ],
    )

    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert_same_rows(
        [(row.doc_id,) for row in deduplicated_rows],
        [(component_id,) for component_id in component_ids.values()],
    )


def test_document_text_is_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        deduplicated_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert sorted(shuffle_keys) == ["component", "identity", "identity"]


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_partitioned_df(spark, [])).isEmpty()
