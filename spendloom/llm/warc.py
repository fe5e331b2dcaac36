"""Read and write WARC archives as a chunk DataFrame, with one row per record ID and chunk number.

Payloads are streamed between Spark and the files in fixed-size chunks, and hashed and compressed incrementally,
so a record can exceed a task's memory. Executors open the files directly on any shared file system that PyArrow
supports: a mounted directory, HDFS, S3 or GCS.
"""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    expr,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    map_filter,
    md5,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substr,
    substring,
    to_json,
    transform,
    transform_keys,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from spendloom.llm.warc_format import (
    Chunk,
    CorruptArchiveError,
    read_chunks,
    write_record,
)
from spendloom.llm.words import null_to_empty
from spendloom.llm.workers import batch_by_weight, ship_library
from spendloom.operators.dedup import deduplicate
from spendloom.operators.joins import lookup, with_group_totals
from spendloom.operators.reshape import repeat_rows
from spendloom.sources.files import (
    list_names,
    get_fs_and_path,
    publish_text,
    unique_name,
)
from spendloom.sources.scratch import stage

CHUNK_BYTES = 64 * 1024
BYTES_PER_BATCH = 4 * 1024 * 1024

PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TYPICAL_HEADER_BYTES = 1024

_ARROW_CHUNK_TYPE = pa.struct(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def archive_pages(
    pages_df: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest page ID is
    stored as a response, and the rest become revisit records that refer to it. Null IDs sort lowest, and only one
    copy of a duplicate row can be that response. Null HTML is treated as empty, a null URL becomes ``about:blank``,
    and line breaks in URLs are percent-encoded. ``fetched_at`` defaults to the current time.
    """
    digest = sha1(null_to_empty("html"))
    keyed_df = pages_df.select(
        md5(to_json(struct("page_id", "url", digest.alias("digest")))).alias("key"),
        col("page_id").cast("long"),
        _target_uri(col("url")).alias("uri"),
        digest.alias("digest"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    counts_df = keyed_df.groupBy(
        "key", "page_id", "uri", "digest", length("payload").alias("size")
    ).count()
    staged_counts = stage(counts_df, repeated=expr("count_if(count > 1)"))
    canonical_record = F.max(struct("page_id", "key", "uri")).alias("original")
    metadata_df = with_group_totals(staged_counts.rows, ["digest"], canonical_record)
    records_df = (
        _deduplicate_payloads(keyed_df)
        .join(metadata_df.drop("count"), "key")
        .withColumn("copy", lit(0))
    )
    if staged_counts.metrics["repeated"]:
        small_payloads_df = _deduplicate_payloads(
            keyed_df.where(length("payload") < min_revisit_bytes)
        )
        records_df = records_df.unionByName(
            _expand_duplicate_rows(metadata_df, small_payloads_df)
        )

    is_revisit = (col("size") >= min_revisit_bytes) & expr(
        "key <> original.key OR copy > 0"
    )
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    offsets = sequence(lit(1), greatest(stored_bytes, lit(1)), lit(chunk_bytes))
    parts = transform(
        offsets,
        lambda offset: substr("payload", offset, least(stored_bytes, lit(chunk_bytes))),
    )
    warc_records_df = records_df.select(
        _record_id(col("key"), col("copy")).alias("record_id"),
        _warc_headers(is_revisit, stored_bytes, fetched_at or datetime.now(UTC)).alias(
            "headers"
        ),
        lit(_HTTP_HEAD).alias("http_head"),
        parts.alias("parts"),
    )
    chunks_df = warc_records_df.select(
        "*", posexplode_outer("parts").alias("chunk_no", "data")
    )
    return write_archives(chunks_df, folder, in_order=True)


def write_archives(
    chunks_df: DataFrame,
    folder: str,
    compression_level: int = 6,
    in_order: bool = False,
) -> int:
    """Write chunks to a new folder, one ``.warc.gz`` file per partition, and return the record count.

    ``chunks_df`` requires ``record_id``, ``chunk_no``, ``headers``, ``http_head`` and ``data``. Set ``in_order`` to
    skip the shuffle if each record's chunks are already contiguous and sorted. The write fails if a record's size
    doesn't match its declared length.

    Files are committed only when complete and a retried task overwrites its own file, so executor loss cannot
    duplicate records. A ``_SUCCESS`` marker is written last, and is the only output for empty input.
    """
    spark = chunks_df.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    ship_library(spark)
    file_system, path = get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    chunks_df = chunks_df.select(
        "record_id", "chunk_no", "headers", "http_head", "data"
    )
    if not in_order:
        chunks_df = chunks_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    write = partial(
        _write_partition,
        folder=_resolve_folder_uri(spark, folder),
        compression_level=compression_level,
    )
    record_count = (
        chunks_df.mapInArrow(write, "records long").agg(F.sum("records")).first()[0]
    )
    publish_text(spark, f"{folder}/_SUCCESS", "")
    return record_count or 0


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder as chunks. Corrupt files raise an error.

    Each row has ``record_id``, a zero-based ``chunk_no``, ``is_last``, the record's ``headers`` and ``http_head``,
    and up to ``chunk_bytes`` of payload in ``data``. ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are
    cumulative through that chunk, so the last row holds the size and digest of the full payload.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk needs at least one byte")
    ship_library(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.load(_resolve_folder_uri(spark, folder)).select("path")
    return files_df.mapInArrow(
        partial(_read_files, chunk_bytes=chunk_bytes),
        from_arrow_type(_ARROW_CHUNK_TYPE),
    )


def build_page_index(chunks_df: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Sizes and digests are computed from the bytes read. A revisit inherits them from the referenced response, whose
    page ID is in ``refers_to``; all three are null if that response is missing.
    """
    headers = transform_keys("headers", lambda name, _: lower(name))
    last_df = chunks_df.where("is_last").select(
        headers.alias("fields"), "record_id", "bytes_so_far", "digest_so_far"
    )
    metadata_df = last_df.selectExpr(
        "record_id",
        f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS long) AS page_id",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
        "fields['warc-type'] AS record_type",
        "fields['warc-refers-to'] AS original",
        "fields['warc-target-uri'] AS url",
    )
    records_df = stage(metadata_df).rows
    responses_df = records_df.where("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits_df = records_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = responses_df.unionByName(
        lookup(revisits_df, originals_df, "original"), allowMissingColumns=True
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _deduplicate_payloads(keyed_df: DataFrame) -> DataFrame:
    return deduplicate(keyed_df.select("key", "payload"), ["key"], ["key"])


def _expand_duplicate_rows(metadata_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Generate ``count - 1`` copies of each duplicate row, distributed across tasks. Payloads default to empty."""
    duplicates_df = lookup(metadata_df.where("count > 1"), payloads_df, "key")
    copies_df = duplicates_df.withColumns(
        {"count": col("count") - 1, "payload": coalesce("payload", lit(b""))}
    )
    return repeat_rows(stage(copies_df).rows, "count", numbered_as="copy")


def _warc_headers(
    is_revisit: Column, stored_bytes: Column, fetched_at: datetime
) -> Column:
    date = lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("key"), col("copy")),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("digest"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original.key"), lit(0))),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": (stored_bytes.cast("long") + len(_HTTP_HEAD)).cast("string"),
    }
    entries = create_map(
        *chain.from_iterable((lit(name), value) for name, value in fields.items())
    )
    return map_filter(entries, lambda _, value: value.isNotNull())


def _record_id(key: Column, copy_index: Column) -> Column:
    """Build a name-based UUID so that record IDs are deterministic across runs."""
    md5_hex = md5(concat_ws(":", key, copy_index))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    escaped_url = regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    return coalesce(escaped_url, lit("about:blank"))


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert each group of 10 hex digits to 8 base-32 digits, then translate to the RFC 4648 alphabet."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, resolving any mount points."""
    file_system, path = get_fs_and_path(spark, folder)
    return file_system.resolvePath(path).toString()


def _get_filesystem_and_path(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, compression_level: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(
            batch["record_id"].to_pylist(),
            batch["headers"],
            batch["http_head"],
            batch["data"],
        )
        for batch in batches
    )
    first_row = next(rows, None)
    if first_row is None:
        return
    file_system, path = _get_filesystem_and_path(folder)
    temp_path = f"{path}/.{unique_name()}.draft"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for record_count, (_, chunks) in enumerate(
            groupby(chain([first_row], rows), key=itemgetter(0)), start=1
        ):
            _, headers, http_head, data = next(chunks)
            payload = (
                part.as_py() for part in chain([data], map(itemgetter(3), chunks))
            )
            fields = dict(
                zip(*(column.to_pylist() for column in headers.values.flatten()))
            )
            write_record(stream, fields, http_head.as_py(), payload, compression_level)
    file_system.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    yield pa.record_batch({"records": [record_count]})


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    def estimate_size(chunk: Chunk) -> int:
        return len(chunk.data) + len(chunk.http_head) + _TYPICAL_HEADER_BYTES

    for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
        file_system, path = _get_filesystem_and_path(uri)
        with io.BufferedReader(
            file_system.open_input_stream(path), CHUNK_BYTES
        ) as stream:
            try:
                for chunk_batch in batch_by_weight(
                    read_chunks(stream, chunk_bytes), estimate_size, BYTES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(chunk_batch, _ARROW_CHUNK_TYPE)
                    )
            except (CorruptArchiveError, OSError) as error:
                error.add_note(f"while reading {uri}")
                raise
