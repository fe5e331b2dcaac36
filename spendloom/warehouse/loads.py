"""Fact table loads: full reload, incremental merge from a high watermark, and unknown key repair."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from spendloom.functions.common import any_of
from spendloom.functions.dates import timestamp_literal
from spendloom.session import run_concurrently
from spendloom.sources.extracts import Sources
from spendloom.sources.schemas import SOURCES
from spendloom.sources.scratch import stage, temporary_stages
from spendloom.warehouse.facts import Fact, drop_unused_columns
from spendloom.warehouse.keys import UNKNOWN_MEMBER, KeyResolver
from spendloom.warehouse.tables import LoadReport, Run, Warehouse, report_load


def build_fact_view(
    warehouse: Warehouse,
    fact: Fact,
    sources: Sources,
    resolver: KeyResolver | None = None,
) -> DataFrame:
    """Build the fact rows against the stored dimensions, without writing them.

    Here and in the loads below, ``resolver`` can be shared across facts or batches.
    """
    return fact.build(
        sources, resolver or KeyResolver(warehouse, sources, fact.lookup_tables)
    )


def with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add the load timestamp and run id to fact rows."""
    return df.withColumns(
        {"dw_load_datetime": timestamp_literal(run.time), "run_id": lit(run.run_id)}
    )


@temporary_stages()
def reload_fact(
    warehouse: Warehouse,
    fact: Fact,
    sources: Sources,
    run: Run,
    resolver: KeyResolver | None = None,
) -> LoadReport:
    """Overwrite the fact table regardless of its watermark, and set a new watermark for later merges."""

    def build_metadata() -> dict[str, Any]:
        watermark = sources.newest_arrival(fact.documents)
        return _build_load_metadata(
            warehouse,
            fact,
            run,
            watermark,
            sources.arrived_at(fact.documents, watermark),
        )

    metadata, df = run_concurrently(
        warehouse.spark,
        build_metadata,
        lambda: build_fact_view(warehouse, fact, sources, resolver),
    )
    line_ids = sources.raw(fact.lines).select(fact.line_id)
    return report_load(
        fact.name,
        warehouse.replace_sliced(
            fact.name, with_audit_columns(df, run), line_ids, metadata
        ),
    )


@temporary_stages()
def merge_fact(
    warehouse: Warehouse,
    fact: Fact,
    sources: Sources,
    run: Run,
    resolver: KeyResolver | None = None,
    full_refresh: bool = False,
) -> LoadReport:
    """Upsert the lines of documents that have unprocessed header rows.

    A row is unprocessed if it arrived after the watermark, or exactly at it for a document not recorded in
    ``seen_at_watermark``. The watermark is the latest source arrival time, never a business date or a load time,
    so backdated documents aren't missed. Nothing is deleted, and lines that aren't rebuilt keep their keys.

    An empty fact or one without a watermark loads all rows. So does ``full_refresh``, which overwrites the table.
    """
    head = warehouse.head(fact.name)
    header_table = fact.documents
    if full_refresh or not head or not head.row_count:
        return reload_fact(
            warehouse, fact, fact.without_early_lines(sources), run, resolver
        )

    source = SOURCES[header_table]
    watermark = head.notes.get("watermark")
    unprocessed = sources.arrived_after(header_table, watermark)
    at_watermark = sources.arrived_at(header_table, watermark)
    seen_ids = at_watermark.select(source.id_column)
    if watermark is not None:
        seen_ids = warehouse.attached(head.notes["seen_at_watermark"], seen_ids.schema)
        unprocessed = unprocessed.unionByName(
            at_watermark.join(seen_ids, source.id_column, "anti")
        )
    latest_headers = drop_unused_columns(
        header_table, sources.with_table(header_table, unprocessed).latest(header_table)
    )
    changes = stage(latest_headers, newest=F.max(source.arrival).cast("string"))
    if not changes.row_count:
        noop_metadata = {"watermark": None, **head.notes, "run_id": run.run_id}
        return report_load(fact.name, warehouse.annotate(fact.name, noop_metadata))

    def build_metadata() -> dict[str, Any]:
        new_watermark = changes.metrics["newest"]
        ids = (
            sources.with_table(header_table, changes.rows)
            .arrived_at(header_table, new_watermark)
            .select(source.id_column)
        )
        return _build_load_metadata(
            warehouse,
            fact,
            run,
            new_watermark,
            ids.union(seen_ids) if new_watermark == watermark else ids,
        )

    metadata, affected_sources = run_concurrently(
        warehouse.spark, build_metadata, lambda: fact.affected_by(sources, changes.rows)
    )
    df = with_audit_columns(
        build_fact_view(warehouse, fact, affected_sources, resolver), run
    )
    return report_load(
        fact.name, warehouse.merge(fact.name, df, [fact.line_id], metadata)
    )


@temporary_stages()
def repair_unknown_keys(
    warehouse: Warehouse,
    fact: Fact,
    sources: Sources,
    run: Run,
    resolver: KeyResolver | None = None,
) -> LoadReport:
    """Backfill the surrogate keys of dimension members that arrived after the fact was loaded.

    Resolved keys, measures and audit columns are preserved. Only rows with a newly resolved key are rewritten.
    """
    foreign_keys = [
        column
        for column, dimension in fact.foreign_keys.items()
        if dimension != "dim_date"
    ]
    is_unknown = {key: col(key) == UNKNOWN_MEMBER for key in foreign_keys}
    unresolved = warehouse.table(fact.name).filter(any_of(is_unknown.values()))

    unresolved_lines = sources.raw(fact.lines).join(
        unresolved.select(fact.line_id), fact.line_id, "semi"
    )
    rebuilt = build_fact_view(
        warehouse, fact, sources.with_table(fact.lines, unresolved_lines), resolver
    )
    current_keys = col("_current")
    repaired = (
        unresolved.join(
            rebuilt.select(fact.line_id, struct(*foreign_keys).alias("_current")),
            fact.line_id,
        )
        .filter(
            any_of(
                is_unknown[key] & (current_keys[key] != UNKNOWN_MEMBER)
                for key in foreign_keys
            )
        )
        .withColumns(
            {
                key: when(is_unknown[key], current_keys[key]).otherwise(col(key))
                for key in foreign_keys
            }
        )
        .drop("_current")
    )
    metadata = {"watermark": None, **warehouse.notes(fact.name), "run_id": run.run_id}
    return report_load(
        fact.name, warehouse.merge(fact.name, repaired, [fact.line_id], metadata)
    )


def _build_load_metadata(
    warehouse: Warehouse,
    fact: Fact,
    run: Run,
    watermark: str | None,
    seen_df: DataFrame,
) -> dict[str, Any]:
    """Build the load metadata. ``seen_df`` holds the documents that arrived at the watermark and may be large."""
    ids = seen_df.select(SOURCES[fact.documents].id_column)
    return {
        "run_id": run.run_id,
        "watermark": watermark,
        "seen_at_watermark": warehouse.attach(fact.name, ids),
    }
