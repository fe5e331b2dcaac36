"""Test streaming queries with out-of-order and duplicate rows across micro-batches, including a failure and restart."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendloom.operators import joins
from spendloom.plans import streams_sql
from spendloom.sources.extracts import Sources
from spendloom.streaming import counters, star
from spendloom.streaming.arrivals import read_source_stream
from spendloom.warehouse.dimensions import VENDOR
from spendloom.warehouse.facts import INVOICE
from spendloom.warehouse.runs import load_star
from spendloom.warehouse.tables import AUDIT_COLUMNS, Run, Warehouse
from tests.builders import make_sources
from tests.comparing import assert_matches_sql, collect_rows


def follow_vendors(store, stream_df, _):
    return star.start_history_stream(store, "vendor_history", stream_df, VENDOR)


@pytest.mark.parametrize(
    ("source", "follow", "table", "state_table", "sql"),
    [
        (
            "invoices",
            star.follow_invoices,
            INVOICE.name,
            star.INVOICE_STATES,
            streams_sql.STREAM_INVOICE_FACT,
        ),
        (
            "vendor_master",
            follow_vendors,
            "vendor_history",
            "vendor_history_observations",
            streams_sql.STREAM_VENDOR_HISTORY,
        ),
        (
            "goods_receipt_lines",
            counters.follow_receipt_progress,
            counters.RECEIPT_PROGRESS,
            f"{counters.RECEIPT_PROGRESS}_ledger",
            streams_sql.STREAM_RECEIPT_PROGRESS,
        ),
        (
            "purchase_orders",
            counters.follow_daily_order_checks,
            counters.DAILY_ORDER_CHECKS,
            f"{counters.DAILY_ORDER_CHECKS}_ledger",
            streams_sql.STREAM_DAILY_ORDER_CHECKS,
        ),
    ],
    ids=["invoice fact", "vendor history", "receipt progress", "daily order checks"],
)
def test_stream_matches_batch_result_across_micro_batches_and_restarts(
    spark,
    awkward_dir,
    tmp_path,
    stop_before_publishing,
    source,
    follow,
    table,
    state_table,
    sql,
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), rows_per_slice=25)
    sources = Sources.from_folder(spark, awkward_dir)
    if table == INVOICE.name:
        load_star(warehouse, sources, Run(), dimensions=INVOICE.lookup_tables)

    source_table = pq.read_table(Path(awkward_dir, f"{source}.parquet"))
    input_dir = tmp_path / f"{source}.parquet"
    row_indices = [*range(len(source_table)), *range(0, len(source_table), 7)]
    random.Random(4).shuffle(row_indices)
    input_dir.mkdir()

    def write_batch(part):
        pq.write_table(
            source_table.take(row_indices[part::3]), input_dir / f"part-{part}.parquet"
        )

    def run_stream():
        follow(
            warehouse,
            read_source_stream(spark, str(tmp_path), source, files_per_batch=1),
            sources,
        ).awaitTermination()

    write_batch(0)
    run_stream()
    write_batch(1)
    stop_before_publishing(state_table)
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        run_stream()
    write_batch(2)
    run_stream()
    assert_matches_sql(warehouse.read(table).drop(*AUDIT_COLUMNS), sql, awkward_dir)


@pytest.mark.parametrize(
    "broadcast_limit", [joins.MAX_BROADCAST_IDS, 0], ids=["broadcast", "shuffled"]
)
def test_invoice_with_missing_vendor_stays_deleted_after_late_update(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_limit)
    sources = make_sources(spark)
    load_star(warehouse, sources, Run(), dimensions=INVOICE.lookup_tables)

    def merge_and_get_statuses(invoice):
        star.merge_invoice_states(
            warehouse,
            make_sources(spark, invoices=[invoice]).raw("invoices"),
            sources,
            Run(),
        )
        return collect_rows(warehouse.table(INVOICE.name), "invoice_status")

    assert merge_and_get_statuses({}) == [("Pending",)]
    assert merge_and_get_statuses({"updated_at": "2024-09-01", "vendor_id": 9}) == []
    assert (
        merge_and_get_statuses({"updated_at": "2024-06-01", "invoice_status": "Paid"})
        == []
    )
