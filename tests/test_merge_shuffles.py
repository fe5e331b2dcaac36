"""Test that large merges avoid shuffling existing target rows or entire source tables."""

import pytest

from spendloom.operators import joins
from spendloom.operators.joins import KeySet
from spendloom.sources import files
from spendloom.sources.store import LANES_PER_SLICE, MAX_FILES_PER_TASK, TableStore
from spendloom.warehouse.facts import INVOICE
from tests.builders import make_df, make_sources
from tests.comparing import collect_rows
from tests.shuffles import NO_BROADCAST_CONF, get_shuffle_columns


@pytest.fixture(autouse=True)
def small_broadcasts(configure, monkeypatch):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 100)


@pytest.mark.parametrize(
    ("spacing", "is_shuffled"), [(1, False), (10**9, True)], ids=["close", "scattered"]
)
def test_large_key_set_filters_exactly_and_avoids_shuffle_for_dense_ids(
    spark, spacing, is_shuffled
):
    def make_ids_df(values):
        return make_df(spark, "id bigint", *((value,) for value in values))

    included = [
        -(2**63),
        2**63 - 1,
        *(i * spacing for i in range(-4_200, 4_200) if i % 3 == 0),
    ]
    excluded = [
        1 - 2**63,
        2**40 + 1,
        *(i * spacing for i in range(-4_200, 4_200) if i % 3),
        None,
    ]
    key_set = KeySet(make_ids_df([*included, *included[:5], None]), ["id"])
    df = make_ids_df([*included, *excluded])
    assert bool(get_shuffle_columns(key_set.filter(df))) == is_shuffled
    assert collect_rows(key_set.filter(df)) == collect_rows(make_ids_df(included))
    assert collect_rows(key_set.filter(df, keep=False)) == collect_rows(
        make_ids_df(excluded)
    )


def test_large_merge_does_not_shuffle_existing_or_incoming_rows(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path), rows_per_slice=500)
    store.merge("t", spark.range(2_000).selectExpr("id", "'old' AS value"), ["id"])
    original_write = files.write_parquet
    shuffles_per_write = []

    def spy_write_parquet(rows, *args):
        shuffles_per_write.append(get_shuffle_columns(rows))
        return original_write(rows, *args)

    monkeypatch.setattr(files, "write_parquet", spy_write_parquet)
    version = store.merge(
        "t", spark.range(0, 3_000, 2).selectExpr("id", "'new' AS value"), ["id"]
    )
    assert shuffles_per_write == [[]]
    assert (version.written, version.replaced, version.row_count) == (
        1_500,
        1_000,
        2_500,
    )
    expected = [
        (row_id, "old" if row_id % 2 else "new")
        for row_id in (*range(2_000), *range(2_000, 3_000, 2))
    ]
    assert collect_rows(store.read("t")) == expected


def test_writing_many_slices_limits_output_file_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), rows_per_slice=50)
    df = spark.range(2_000)
    version = store.replace_sliced("t", df.repartition(24), df)
    assert len(version.folders) > MAX_FILES_PER_TASK
    assert len(store.read("t").inputFiles()) <= LANES_PER_SLICE * len(version.folders)


def test_initial_merge_excludes_lines_that_arrive_before_their_header(spark):
    sources = make_sources(
        spark,
        invoices=[{"invoice_id": 1}],
        invoice_lines=[
            {"invoice_line_id": 1, "invoice_id": 1},
            {"invoice_line_id": 2, "invoice_id": 2},
        ],
    )
    lines_df = INVOICE.without_early_lines(sources).raw("invoice_lines")
    assert not get_shuffle_columns(lines_df)
    assert collect_rows(lines_df, "invoice_line_id") == [(1,)]
