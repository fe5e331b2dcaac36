"""Substring deduplication: remove passages that already occur in an earlier document.

Each sliding window of words gets a Rabin-Karp hash. Spark groups the windows by hash and finds the earliest
document for each; occurrences in later documents are duplicates. A document's duplicate windows are then merged
into maximal spans, which are removed.

Hashes are shuffled in blocks, at 9 bytes per hash, or slightly more with thousands of partitions. Each batch of
documents emits a hash once for comparison and resolves its other occurrences map-side, so even a passage that
occurs in every document causes no skew.

A second, independent hash selects a window's shuffle partition, so collisions can only occur within a partition.
With 100 million windows per partition, they affect one window in 2 * 10**11.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, collect_set, inline
from xxhash import xxh3_64_intdigest

from spendloom.llm.rows import wrap_rows, unwrap_rows
from spendloom.llm.workers import (
    apply_arrow_udf,
    batch_by_weight,
    find_run_starts,
    ship_library,
    iter_utf8_texts,
)
from spendloom.operators.joins import lookup
from spendloom.session import get_shuffle_partitions

WINDOWS_PER_BATCH = 500_000

# Bases of the two polynomial hashes. Both are odd, so they are invertible modulo 2**64.
_CONTENT_HASH_BASE = 0x9E3779B97F4A7C15
_ROUTING_HASH_BASE = 0xD1342543DE82EF95

_WORD_PATTERN = re.compile(rb"\S+")
_HASH_BLOCK_SCHEMA = "bucket int, settled boolean, doc_id array<long>, hash array<long>"
_DEDUP_RESULT_TYPE = "struct<text: binary, n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>>"
_ARROW_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ARROW_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_ARROW_SPAN_TYPE),
    }
)


class _HashedWindows(NamedTuple):
    doc_ids: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray


def deduplicate_passages_with_stats(
    documents: DataFrame, window: int = 50
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words`` (original), ``n_removed`` and ``removed_spans``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller
    ``doc_id``. Windows are compared on the original input, ignoring whitespace. Spans are maximal, zero-based,
    half-open ranges of word positions. Whitespace in the remaining text is preserved.

    Null, empty and short texts are returned unchanged. Repeats within a document, or between rows that share a
    ``doc_id``, are not duplicates. Rows with a null id are left unchanged and do not affect other rows.
    """
    deduplicated = _deduplicate_passages(documents, window)
    return unwrap_rows(
        deduplicated,
        "text",
        n_words="cut.n_words",
        n_removed="cut.n_removed",
        removed_spans="cut.spans",
    )


def drop_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Like :func:`deduplicate_passages_with_stats`, but omit the stats and drop documents with every word removed."""
    return unwrap_rows(
        _deduplicate_passages(documents, window).filter(
            "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
        ),
        "text",
    )


def find_repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return the ``doc_id`` and ``hash`` of windows that also occur in a document with a smaller id."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    ship_library(documents.sparkSession)
    buckets = get_shuffle_partitions(documents.sparkSession)
    docs_with_id = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    blocks = docs_with_id.mapInArrow(
        partial(_iter_hash_blocks, window=window, buckets=buckets), _HASH_BLOCK_SCHEMA
    )
    partitioned = blocks.repartitionById(buckets, "bucket")
    windows = partitioned.select(
        "bucket", "settled", inline(arrays_zip("doc_id", "hash"))
    )
    first_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "bucket"))
    return (
        windows.withColumn("first", first_doc_id)
        .filter("settled OR doc_id > first")
        .select("doc_id", "hash")
    )


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each sliding window. The cost is independent of ``window``."""
    prefix_sums = np.cumulative_sum(
        values * _powers(base, len(values)), include_initial=True
    )
    window_sums = prefix_sums[window:] - prefix_sums[:-window]
    return window_sums * _powers(pow(base, -1, 2**64), len(window_sums))


def _deduplicate_passages(documents: DataFrame, window: int) -> DataFrame:
    repeats = (
        find_repeated_windows(documents, window)
        .groupBy("doc_id")
        .agg(collect_set("hash").alias("repeats"))
    )
    joined = lookup(
        wrap_rows(documents, doc_id=col("doc_id").cast("long")), repeats, "doc_id"
    )
    deduplicated = joined.withColumn(
        "cut",
        apply_arrow_udf(
            partial(_deduplicate_text_batch, window=window),
            _DEDUP_RESULT_TYPE,
            "row.text",
            "repeats",
        ),
    )
    return deduplicated.withColumn(
        "text", coalesce(col("cut.text").cast("string"), "row.text")
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _iter_hash_blocks(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    def iter_document_windows() -> Iterator[_HashedWindows]:
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), iter_utf8_texts(batch[1])):
                if len(words := text.split()) >= window:
                    word_hashes = _hash_words(words)
                    hashes = rolling_hashes(
                        word_hashes, window, _CONTENT_HASH_BASE
                    ).view(np.int64)
                    bucket_ids = (
                        rolling_hashes(word_hashes, window, _ROUTING_HASH_BASE) >> 32
                    ) % buckets
                    yield _HashedWindows(
                        np.full(len(hashes), doc_id),
                        hashes,
                        bucket_ids.astype(np.int32),
                    )

    for window_batch in batch_by_weight(
        iter_document_windows(), lambda windows: len(windows.hashes), WINDOWS_PER_BATCH
    ):
        yield _build_hash_blocks(
            _HashedWindows(*map(np.concatenate, zip(*window_batch))), buckets
        )


def _build_hash_blocks(windows: _HashedWindows, buckets: int) -> pa.RecordBatch:
    """Route each hash to its bucket once, with its smallest id in the batch, and spread known duplicates evenly."""
    hash_order = np.argsort(windows.hashes)
    starts = find_run_starts(windows.hashes[hash_order])
    doc_ids = windows.doc_ids[hash_order]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, starts), np.diff(starts, append=len(hash_order))
    )
    first_indices = hash_order[~is_duplicate]
    duplicate_indices = np.sort(hash_order[is_duplicate])
    first_indices = np.sort(
        first_indices[find_run_starts(windows.hashes[first_indices])]
    )

    # Preserve document order within each block so that the ids compress well.
    duplicate_buckets = (
        np.arange(len(duplicate_indices)) * buckets // max(len(duplicate_indices), 1)
    )
    block_ids = np.concatenate(
        [windows.routes[first_indices], duplicate_buckets + buckets]
    )
    block_order = np.argsort(
        block_ids.astype(np.min_scalar_type(2 * buckets)), kind="stable"
    )
    output_indices = np.concatenate([first_indices, duplicate_indices])[block_order]
    block_ids = block_ids[block_order]
    starts = find_run_starts(block_ids)
    offsets = pa.array(np.append(starts, len(block_ids)), pa.int32())
    return pa.record_batch(
        {
            "bucket": pa.array(block_ids[starts] % buckets, pa.int32()),
            "settled": block_ids[starts] >= buckets,
            "doc_id": pa.ListArray.from_arrays(
                offsets, windows.doc_ids[output_indices]
            ),
            "hash": pa.ListArray.from_arrays(offsets, windows.hashes[output_indices]),
        }
    )


def _deduplicate_text_batch(
    texts: pa.Array, repeats: pa.Array, window: int
) -> pa.Array:
    results = [
        _deduplicate_text(text, hashes.values, window)
        for text, hashes in zip(iter_utf8_texts(texts), repeats)
    ]
    return pa.array(results, _ARROW_DEDUP_RESULT_TYPE)


def _deduplicate_text(text: bytes, repeats: pa.Array | None, window: int) -> tuple:
    """Return the deduplicated text (None if unchanged), original word count, removed word count and removed spans."""
    words = text.split()
    if repeats is None:
        return None, len(words), 0, []
    hashes = rolling_hashes(_hash_words(words), window, _CONTENT_HASH_BASE).view(
        np.int64
    )
    spans = _merge_windows(np.flatnonzero(np.isin(hashes, repeats.to_numpy())), window)
    if not spans:
        return None, len(words), 0, []
    offsets = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
    boundaries = [
        0,
        *(offsets[position] for span in spans for position in span),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    suffix_removed = spans[-1][1] == len(words)
    return (
        remaining_text.rstrip() if suffix_removed else remaining_text,
        len(words),
        sum(end - start for start, end in spans),
        spans,
    )


def _merge_windows(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into maximal spans. ``starts`` must be in ascending order."""
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs if len(run)]
