"""Maintain star schema tables from streams that may contain late, out-of-order or duplicate rows."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators import scd2
from spendloom.operators.dedup import latest_rows
from spendloom.operators.joins import KeySet, lookup
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage
from spendloom.sources.store import TableStore
from spendloom.streaming.arrivals import AVAILABLE_NOW_TRIGGER, follow
from spendloom.warehouse.facts import INVOICE
from spendloom.warehouse.keys import KeyResolver
from spendloom.warehouse.loads import build_fact_view, with_audit_columns
from spendloom.warehouse.tables import Run, Warehouse

INVOICE_STATES = "invoice_states"


def follow_invoices(
    warehouse: Warehouse,
    invoices: DataFrame,
    sources: Sources,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the invoice fact table from a stream of invoice states; all other tables are static.

    The stream must be the fact table's only writer, because it compares only against states it has processed.
    """
    key_resolver = KeyResolver(warehouse, sources, INVOICE.lookup_tables)

    def process_batch(batch_df: DataFrame) -> None:
        merge_invoice_states(warehouse, batch_df, sources, Run(), key_resolver)

    return follow(
        invoices.drop("notes"), warehouse, INVOICE.name, process_batch, trigger
    )


def merge_invoice_states(
    warehouse: Warehouse,
    batch_df: DataFrame,
    sources: Sources,
    run: Run,
    key_resolver: KeyResolver | None = None,
) -> None:
    """Rebuild the fact rows for invoices whose state in the batch is newer than any already processed.

    Lines that the new state no longer produces are deleted. ``INVOICE_STATES`` tracks each invoice's latest
    ``updated_at``. It is committed after the fact table, so a batch replayed after a failure redoes the same work.
    """
    updates_df = latest_rows(batch_df, ["invoice_id"], "updated_at")
    if warehouse.head(INVOICE_STATES):
        stored_df = warehouse.read(
            INVOICE_STATES, near=batch_df.select("invoice_id")
        ).toDF("invoice_id", "known_at")
        updates_df = updates_df.join(stored_df, "invoice_id", "left").filter(
            "known_at IS NULL OR updated_at > known_at"
        )
    updates_df = stage(updates_df.drop("known_at")).rows

    if warehouse.head(INVOICE.name):
        affected_sources = INVOICE.affected_by(sources, updates_df)
    else:
        affected_sources = sources.with_table(
            INVOICE.documents, updates_df, reduced=True
        )
    fact_df = with_audit_columns(
        build_fact_view(warehouse, INVOICE, affected_sources, key_resolver), run
    )
    affected_lines = lookup(
        affected_sources.raw(INVOICE.lines),
        updates_df.select("invoice_id"),
        "invoice_id",
        "semi",
    )
    warehouse.merge(INVOICE.name, fact_df, [INVOICE.line_id], replacing=affected_lines)
    warehouse.merge(
        INVOICE_STATES, updates_df.select("invoice_id", "updated_at"), ["invoice_id"]
    )


def start_history_stream(
    store: TableStore,
    table: str,
    master_df: DataFrame,
    spec: scd2.Scd2Spec,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the SCD Type 2 history in ``table`` from a stream of master data rows."""
    return follow(
        master_df,
        store,
        table,
        lambda batch_df: merge_master_rows(store, table, batch_df, spec),
        trigger,
    )


def merge_master_rows(
    store: TableStore, table: str, batch_df: DataFrame, spec: scd2.Scd2Spec
) -> None:
    """Rebuild the SCD Type 2 history for the batch's business keys from all of their snapshots.

    A late-arriving row can split, shift or remove a version, or turn a previously unchanged snapshot into
    a change. All snapshots are therefore retained, and the versions have no surrogate keys.
    """
    snapshots_table = f"{table}_observations"
    key = spec.business_key
    snapshots_df = scd2.build_snapshots(batch_df, spec)
    if store.head(snapshots_table):
        batch_keys = KeySet.distinct(snapshots_df, [key])
        stored_df = batch_keys.filter(store.read(snapshots_table, near=batch_keys.keys))
        snapshots_df = latest_rows(
            stored_df.unionByName(snapshots_df), [key, "extract_date"], spec.source_id
        )
    snapshots_df = stage(snapshots_df).rows
    store.merge(table, scd2.build_history(snapshots_df, spec), [key])
    store.merge(snapshots_table, snapshots_df, [key])
