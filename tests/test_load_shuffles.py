"""Test that loads shuffle only the columns they need and write compact Parquet files."""

import pyarrow.parquet as pq
import pytest

from spendloom.operators import scd2
from spendloom.operators.joins import fan_out, lookup
from spendloom.plans.workspace import stored_star
from spendloom.sources.extracts import Sources
from spendloom.sources.files import write_parquet
from spendloom.warehouse.dimensions import PRODUCT, build_history_view
from spendloom.warehouse.facts import INVOICE, PURCHASE_ORDER, RECEIPT, REQUISITION
from spendloom.warehouse.loads import build_fact_view
from spendloom.warehouse.runs import DIMENSION_TABLES
from tests.shuffles import (
    NO_BROADCAST_CONF,
    get_shuffle_columns,
    count_shuffles_with_columns,
)


def test_full_width_fact_rows_are_not_shuffled(spark, awkward_dir, configure):
    warehouse = stored_star(spark, awkward_dir, (), DIMENSION_TABLES)
    sources = Sources.from_folder(spark, awkward_dir)
    configure(NO_BROADCAST_CONF)
    document_number_columns = {
        REQUISITION: "requisition_number",
        PURCHASE_ORDER: "po_number",
        RECEIPT: "po_number",
        INVOICE: "invoice_number",
    }
    for fact, column in document_number_columns.items():
        df = build_fact_view(warehouse, fact, sources)
        assert count_shuffles_with_columns(
            df, fact.line_id
        ) and not count_shuffles_with_columns(df, fact.line_id, column), fact.name


@pytest.mark.parametrize("join", [lookup, fan_out])
def test_join_key_is_not_duplicated_in_shuffle(spark, configure, join):
    configure(NO_BROADCAST_CONF)
    left_df, right_df = (
        spark.range(9).selectExpr("id % 3 AS key", f"id AS {name}")
        for name in ("own", "other")
    )
    assert [
        len(columns)
        for columns in get_shuffle_columns(join(left_df, right_df, ["key"]))
    ] == [2, 2]


def test_scd2_change_detection_does_not_shuffle_hash_column(spark, awkward_dir):
    history_df = build_history_view(Sources.from_folder(spark, awkward_dir), PRODUCT)
    assert len(
        get_shuffle_columns(history_df)
    ) == 2 and not count_shuffles_with_columns(history_df, scd2.HASH_COLUMN)


def test_sequential_ids_and_document_numbers_compress_to_under_one_byte_per_row(
    spark, tmp_path
):
    documents_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id", "format_string('PO-%09d', id) AS number"
    )
    write_parquet(documents_df, str(tmp_path / "table"))
    (parquet_file,) = (tmp_path / "table").glob("*.parquet")
    assert parquet_file.stat().st_size < 100_000
    assert pq.read_table(parquet_file).to_pylist()[-1] == {
        "id": 99_999,
        "number": "PO-000099999",
    }
