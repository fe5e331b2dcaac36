"""Read source files as a stream and deduplicate rows across micro-batches.

Rows may arrive arbitrarily late and must never be dropped, so no event-time watermark could ever expire
state. The jobs therefore persist their state in tables instead of the executors' state stores, and
process each batch idempotently. Spark replays an unfinished batch on restart, so every row is
counted exactly once.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.sources.extracts import source_path
from spendloom.sources.schemas import SOURCES
from spendloom.sources.scratch import stage, temporary_stages
from spendloom.sources.store import TableStore

# Process all available data and then stop, like a scheduled batch job.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

FILES_PER_BATCH = 10_000


def read_source_stream(
    spark: SparkSession,
    source_folder: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a source table's files as a stream, using its declared schema."""
    # A file stream accepts a directory or a glob. Using a glob also supports single-file sources.
    glob_pattern = source_path(source_folder, f"{{{table}}}")
    reader = spark.readStream.schema(SOURCES[table].schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob_pattern)


def follow(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    process_batch: Callable[[DataFrame], None],
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, checkpointing under ``table`` so it can resume."""

    def process_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_stages():
            process_batch(batch_df)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/{table}/stream"
    ).trigger(**trigger)
    return writer.foreachBatch(process_with_cleanup).start()


def accumulate_idempotently(
    store: TableStore,
    table: str,
    batch_df: DataFrame,
    dedup_key: Sequence[str],
    group_key: str,
    update_totals: Callable[[DataFrame, DataFrame | None], DataFrame],
) -> None:
    """Add the batch's previously unseen rows to the running totals in ``table``.

    ``update_totals`` takes those rows and the stored totals for their groups, and returns the updated totals.

    A ledger table records the ``dedup_key`` of every processed row. The totals are committed first, along with
    the ledger version they were computed against. If the job fails before the ledger is committed, the
    replayed batch detects the matching version and only updates the ledger.
    """
    ledger = f"{table}_ledger"
    ledger_head = store.head(ledger)
    new_df = batch_df.dropDuplicates(list(dedup_key))
    if ledger_head:
        new_df = new_df.join(
            store.read(ledger, near=batch_df.select(dedup_key[0])),
            list(dedup_key),
            "anti",
        )
    new_df = stage(new_df).rows

    progress = {"ledger_version": ledger_head.number if ledger_head else 0}
    if store.notes(table) != progress:
        groups_df = new_df.select(group_key).distinct()
        stored_df = (
            store.read(table, near=groups_df).join(groups_df, group_key, "semi")
            if ledger_head
            else None
        )
        store.merge(table, update_totals(new_df, stored_df), [group_key], progress)
    store.append(ledger, new_df.select(*dedup_key), sliced_by=dedup_key[0])
