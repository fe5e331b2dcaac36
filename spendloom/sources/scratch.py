"""Stage intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from spendloom.sources.files import get_fs_and_path, unique_name, write_parquet

# Directories written by stage() inside the innermost temporary_stages() block.
_written: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("staged folders")


class Staged(NamedTuple):
    """A materialized DataFrame with truncated lineage, plus the row count and metrics collected during the write."""

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``.

    Only a local session without a checkpoint folder falls back to a temporary one, which goes with the process.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="spendloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        root = context.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/spendloom-{context.applicationId}/{label}-{unique_name()}"
    )


def stage(df: DataFrame, **metrics: Column) -> Staged:
    """Materialize ``df`` as a Parquet staging table.

    Downstream steps can prune columns, plan joins from the table's actual size, and recover
    from executor loss without rereading the sources.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "stage")
    row_count, metric_values = write_parquet(df, folder, metrics)
    _written.get([]).append((spark, folder))
    return Staged(
        spark.read.schema(df.schema).parquet(folder), row_count, metric_values
    )


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the directories that :func:`stage` created inside the block. Also works as a decorator.

    Use this for jobs that write their output before the block ends. Outside such a block, staging tables
    are retained because a returned DataFrame may still read them.
    """
    folders: list[tuple[SparkSession, str]] = []
    token = _written.set(folders)
    try:
        yield
    finally:
        _written.reset(token)
        for spark, folder in folders:
            file_system, path = get_fs_and_path(spark, folder)
            file_system.delete(path, True)
