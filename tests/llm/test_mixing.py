import math
import random
from collections import Counter, defaultdict

import pytest

from spendloom.llm.mixing import build_cyclic_weights, mix_documents, plan_mix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    split_words,
    with_conflicting_columns,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def check_and_get_source_targets(rows: list) -> dict:
    """Return the target size of each source.

    Also assert that each copy count is the source's sampling rate rounded up or down,
    and that the sampled size differs from the target by at most the largest document's size.
    """
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target, source_size = source_rows[0].target, sum(
            row.size for row in source_rows
        )
        rate = target / source_size if source_size else 0
        assert all(
            row.source_size == source_size
            and math.floor(rate) <= row.copies <= math.ceil(rate)
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    return {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 790, "empty": 0, "unlisted": 50, "unwanted": 50}
    documents_df = create_partitioned_df(
        spark,
        [
            (doc_id, source, size // 10)
            for source, size in sizes.items()
            for doc_id in range(10)
        ],
        DOC_SIZES_SCHEMA,
    )
    weights_df = create_partitioned_df(
        spark,
        [
            ("a", 5),
            ("b", 2),
            ("b", 1),
            ("c", 1),
            ("empty", 9),
            ("unwanted", -1),
            ("z", 4),
        ],
        WEIGHTS_SCHEMA,
    )
    targets = check_and_get_source_targets(
        plan_mix(documents_df, weights_df, "size").collect()
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 300, "c": 670, "empty": 0, "unlisted": 0, "unwanted": 0}
    )
    capped_targets = check_and_get_source_targets(
        plan_mix(documents_df, weights_df, "size", share=9, max_copies=2).collect()
    )
    assert [capped_targets[source] for source in "abc"] == [20, 200, 1_580]


def test_sampling_skewed_sources_is_independent_of_partitioning(spark, configure):
    rng = random.Random(11)
    rows = [
        (
            doc_id,
            rng.choice(["hot"] * 5 + ["a", "b", None]),
            int(rng.lognormvariate(5, 1)),
        )
        for doc_id in range(6_000)
    ]
    documents_df = create_partitioned_df(
        spark, rows + [rows[0]] * 500, DOC_SIZES_SCHEMA
    )
    weights_df = build_cyclic_weights(documents_df, (5, 2, 1))
    assert collect_rows(weights_df) == [(None, 5), ("a", 5), ("b", 2), ("hot", 1)]
    plan_rows = plan_mix(documents_df, weights_df, "size").collect()
    assert sum(check_and_get_source_targets(plan_rows).values()) == pytest.approx(
        sum(row.size for row in plan_rows)
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        plan_mix(documents_df.repartition(7), weights_df, "size").collect(), plan_rows
    )
    assert Counter(
        plan_mix(documents_df, weights_df, "size", seed=1).collect()
    ) != Counter(plan_rows)


def test_edge_case_documents_are_replicated_as_planned(spark, odd):
    documents_df = with_conflicting_columns(create_partitioned_df(spark, odd))
    weights_df = build_cyclic_weights(documents_df, (5, 2, 1))
    plan_rows = plan_mix(documents_df, weights_df).collect()
    mixed_df = mix_documents(documents_df, weights_df)
    assert len(check_and_get_source_targets(plan_rows)) == 6
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan_rows],
        [(d.doc_id, len(split_words(d.text))) for d in odd],
    )
    assert_conflicting_columns_preserved(plan_rows)
    assert mixed_df.columns == documents_df.columns
    assert_same_rows(
        collect_rows(mixed_df, "doc_id"),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)],
    )
