"""Run corpus pipeline stages in sequence, checkpointing each so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendloom.llm.queries import read_table
from spendloom.sources.files import unique_name
from spendloom.sources.scratch import temporary_stages
from spendloom.sources.store import TableStore

log = logging.getLogger(__name__)

# A stage name and a transform that takes the session, the current documents and the source directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    store: TableStore,
    stages: Sequence[Stage],
    source_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, storing each output under its stage name and reading it back for the next.

    Pass an earlier attempt's ``run_id`` to resume: a stage is skipped if that attempt completed it from the same source
    directory and upstream table version. Changed files or settings require a new id, which is generated by default.
    Each stage's table is committed atomically, after which its intermediate tables are removed.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("each stage needs a name of its own")
    run_metadata = {"run_id": run_id or unique_name(), "sources": source_dir}
    docs = read_table(store.spark, source_dir, "documents")
    lineage = run_metadata
    for name, apply_stage in stages:
        version = store.head(name)
        if version and version.notes == lineage:
            log.info("%s: %d rows from an earlier attempt", name, version.row_count)
        else:
            with temporary_stages():
                version = store.replace(
                    name, apply_stage(store.spark, docs, source_dir), lineage
                )
            log.info("%s: %d rows", name, version.row_count)
        docs = store.read(name)
        lineage = run_metadata | {"after": name, "after_version": version.number}
    return docs
