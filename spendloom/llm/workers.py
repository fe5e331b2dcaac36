"""Helpers for code that runs in Python workers on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from spendloom.functions.common import ColumnOrName
from spendloom.sources.files import get_fs_and_path, unique_name
from spendloom.sources.scratch import scratch_folder

Item = TypeVar("Item")

_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, module in _iter_module_files(
            resources.files("spendloom"), "spendloom"
        ):
            archive.writestr(name, module.read_bytes())
    file_system, path = get_fs_and_path(
        spark, f"{scratch_folder(spark, 'code')}/spendloom-{unique_name()}.zip"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(zip_buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(path).toUri().toString())
    _applications_with_library.add(sc.applicationId)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply ``func`` as an Arrow UDF, marked nondeterministic so that downstream filters don't re-evaluate it."""
    ship_library(SparkSession.active())
    return arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()(
        *columns
    )


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each string in an Arrow array as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def batch_by_weight(
    items: Iterable[Item], weight_func: Callable[[Item], int], threshold: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, flushing each once its total weight reaches ``threshold``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_func(item)
        if batch_weight >= threshold:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a non-empty array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _iter_module_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
