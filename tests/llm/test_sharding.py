import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from spendloom.llm import sharding
from spendloom.llm.sharding import (
    assign_shards,
    assign_bins_by_dot_product,
    with_sharding_columns,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)


def check_and_get_shard_loads(rows: list) -> dict[int, np.ndarray]:
    """Return the total size, token count and row count of each shard.

    Also assert that no group is split across shards and that each shard's slots are contiguous from 0.
    """
    rows_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        rows_by_shard[row.shard].append(row)
        shards_by_group[row.group].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: np.sum([(row.size, row.tokens, 1) for row in shard_rows], axis=0)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_items_are_assigned_to_bins_with_best_matching_capacity():
    capacities = np.array([[5.0, 9, 1], [5, 1, 9], [0.5, 99, 99]])
    items = np.array([[1.0, 0, 2], [1, 2, 0], [0.1, 1, 1], [9, 0, 5]])
    assert assign_bins_by_dot_product(items, capacities).tolist() == [1, 0, 2, 0]


def test_edge_case_shards_are_independent_of_partitioning_and_written_in_slot_order(
    spark, odd, tmp_path
):
    documents_df = with_sharding_columns(
        with_conflicting_columns(create_partitioned_df(spark, odd))
    )
    assigned_df = assign_shards(documents_df, 4)
    rows = assigned_df.collect()
    assert_conflicting_columns_preserved(rows)
    assert set(check_and_get_shard_loads(rows)) == {0, 1, 2, 3}
    assert len({row.group for row in rows}) == len(
        {document.text or "" for document in odd}
    )
    expected_sizes = [
        (document.doc_id, len((document.text or "").encode()) + 16) for document in odd
    ]
    assert_same_rows([(row.doc_id, row.size) for row in rows], expected_sizes)
    assert_same_rows(assign_shards(documents_df.repartition(5), 4).collect(), rows)

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_parallel_lanes_balance_size_tokens_and_rows_despite_skewed_group(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 128)
    rng = random.Random(5)
    sizes = [int(rng.lognormvariate(7, 1)) for _ in range(18_000)]
    rows = [
        (doc_id, size, size // rng.choice((2, 12)), None if doc_id % 3 == 0 else doc_id)
        for doc_id, size in enumerate(sizes)
    ]
    assigned_df = assign_shards(
        create_partitioned_df(
            spark, rows, "doc_id long, size long, tokens long, group long"
        ),
        8,
    )
    *other_loads, skewed_load = sorted(
        check_and_get_shard_loads(assigned_df.collect()).values(), key=sum
    )
    assert skewed_load[2] == 6_000 and len(other_loads) == 7
    assert (
        np.max(other_loads, axis=0) / np.min(other_loads, axis=0) < [1.01, 1.03, 1.03]
    ).all()


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    df = create_partitioned_df(
        spark,
        [(1, None, -3, 1), (2, 0, None, 2)],
        "doc_id long, size long, tokens long, group long",
    )
    assert sorted((row.shard, row.slot) for row in assign_shards(df, 40).collect()) == [
        (0, 0),
        (1, 0),
    ]
    assert assign_shards(df.limit(0), 40).isEmpty()
