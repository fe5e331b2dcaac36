"""File utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

# Parquet v2 pages use delta encoding for IDs and document numbers.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def unique_name() -> str:
    """Generate a unique file or directory name."""
    return uuid.uuid4().hex


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, path = get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or ``None`` if nothing matches."""
    fs, path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = get_fs_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small text file atomically. Never overwrites an existing file."""
    fs, path = get_fs_and_path(spark, file_path)
    temp_path = path.suffix(f".{unique_name()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(
            f"{file_path} was written by someone else in the meantime"
        )


def write_parquet(
    df: DataFrame,
    folder: str,
    metrics: Mapping[str, Column] | None = None,
    partition_by: str | None = None,
    columns: Sequence[str] = ("*",),
) -> tuple[int, dict[str, Any]]:
    """Write ``columns`` to a new directory and return the row count and ``metrics`` observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in (metrics or {}).items()]
    observed_df = df.observe(observation, expr("count(1) AS _rows"), *metric_columns)
    observed_df.select(*columns).write.options(**PARQUET_OPTIONS).parquet(
        folder, partitionBy=partition_by
    )
    metric_values = dict(observation.get)
    return metric_values.pop("_rows"), metric_values


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it needs no Python workers."""
    records = list(records)
    array_type = (
        f"array<struct<{schema}>>" if isinstance(schema, str) else ArrayType(schema)
    )
    parsed = from_json(lit(json.dumps(records, default=str)), array_type)
    df = spark.range(0, 1, 1, 1).select(inline(parsed))
    return df if records else df.limit(0)


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
