import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from itertools import repeat

import pytest

from spendloom.llm.warc import (
    archive_pages,
    build_page_index,
    read_archives,
    write_archives,
)
from spendloom.llm.warc_format import CorruptArchiveError, read_chunks, write_record
from spendloom.operators import reshape
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import create_partitioned_df, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"

# Synthetic payload that mimics a WARC record boundary.
PAYLOAD_WITH_WARC_HEADERS = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 300
PAGES = [
    (1, "http://a.example/", "same"),
    (9, "http://b.example/", "same"),
    (9, "http://b.example/", "same"),
    (None, "http://c.example/", "same"),
    (2, None, None),
    (3, "http://d.example/\r\nWARC-Type: x", ""),
    (4, "http://é.example/", PAYLOAD_WITH_WARC_HEADERS),
    (5, "http://f.example/", PAYLOAD_WITH_WARC_HEADERS),
    (6, "http://g.example/", "x" * 2_000),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_expected_index_row(
    page_id: int | None, html: str, refers_to: int | None = None
) -> tuple:
    return (
        page_id,
        len(html.encode()),
        digest(html.encode()),
        "revisit" if refers_to else "response",
        refers_to,
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    assert (
        archive_pages(
            with_conflicting_columns(create_partitioned_df(spark, PAGES, SCHEMA)),
            str(archive_dir),
            chunk_bytes=1_000,
        )
        == 9
    )
    return archive_dir


def test_edge_case_pages_round_trip_with_one_response_per_payload(spark, archives):
    index_df = build_page_index(read_archives(spark, str(archives)))
    same_payload_rows = [
        make_expected_index_row(1, "same", 9),
        make_expected_index_row(9, "same"),
        make_expected_index_row(9, "same", 9),
        make_expected_index_row(None, "same", 9),
    ]
    other_rows = [
        make_expected_index_row(2, "", 3),
        make_expected_index_row(3, ""),
        make_expected_index_row(4, PAYLOAD_WITH_WARC_HEADERS, 5),
        make_expected_index_row(5, PAYLOAD_WITH_WARC_HEADERS),
        make_expected_index_row(6, "x" * 2_000),
    ]
    assert_same_rows(index_df.drop("url").collect(), same_payload_rows + other_rows)
    urls = dict(collect_rows(index_df, "page_id", "url"))
    assert [urls[2], urls[3], urls[4]] == [
        "about:blank",
        "http://d.example/%0D%0AWARC-Type: x",
        "http://é.example/",
    ]


def test_chunks_have_cumulative_size_and_digest(spark, archives):
    payloads = {}
    for chunk in (
        read_archives(spark, str(archives), chunk_bytes=500)
        .orderBy("record_id", "chunk_no")
        .collect()
    ):
        payload_prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 500 and (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload_prefix),
            digest(payload_prefix),
        )
        if chunk.is_last and chunk.headers["WARC-Type"] == "response":
            assert chunk.headers["WARC-Payload-Digest"] == f"sha1:{chunk.digest_so_far}"
    assert len(payloads) == 9 and sorted(filter(None, payloads.values())) == [
        b"same",
        b"x" * 2_000,
        PAYLOAD_WITH_WARC_HEADERS.encode(),
    ]


def test_each_record_is_one_well_formed_gzip_member(archives):
    content = b"".join(file.read_bytes() for file in archives.glob("*.warc.gz"))
    record_count = 0
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(content).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block.startswith(b"HTTP/1.1 200")
            and block.endswith(b"\r\n\r\n")
        )
        assert header.endswith(b"\r\nContent-Length: %d" % (len(block) - 4))
        content = decompressor.unused_data
        record_count = record_count + 1
    assert record_count == 9 and (archives / "_SUCCESS").exists()


def test_shuffled_chunks_round_trip_unchanged(spark, archives, tmp_path):
    write_archives(
        read_archives(spark, str(archives), chunk_bytes=100).repartition(4),
        str(tmp_path),
    )
    copy_df, original_df = (
        read_archives(spark, str(archive_dir)).orderBy("record_id")
        for archive_dir in (tmp_path, archives)
    )
    assert copy_df.collect() == original_df.collect()
    with pytest.raises(FileExistsError):
        write_archives(original_df, str(tmp_path))


def test_small_payloads_can_skip_deduplication_and_empty_input_writes_no_records(
    spark, tmp_path
):
    archive_pages(
        create_partitioned_df(spark, PAGES, SCHEMA),
        str(tmp_path / "large"),
        min_revisit_bytes=5,
    )
    index_df = build_page_index(read_archives(spark, str(tmp_path / "large")))
    assert collect_rows(index_df.filter("record_type = 'revisit'"), "page_id") == [(4,)]
    assert (
        archive_pages(create_partitioned_df(spark, [], SCHEMA), str(tmp_path / "none"))
        == 0
    )
    assert build_page_index(read_archives(spark, str(tmp_path / "none"))).isEmpty()


@pytest.mark.parametrize("min_revisit_bytes, refers_to", [(0, 7), (5, None)])
def test_skewed_duplicates_are_distributed_across_files(
    spark, tmp_path, monkeypatch, min_revisit_bytes, refers_to
):
    monkeypatch.setattr(reshape, "COPIES_PER_BLOCK", 10)
    pages_df = create_partitioned_df(
        spark, [(7, "http://a.example/", "hot")] * 400 + [(8, None, "other")], SCHEMA
    )
    assert (
        archive_pages(pages_df, str(tmp_path), min_revisit_bytes=min_revisit_bytes)
        == 401
    )
    records_per_file = [
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1")
        for file in tmp_path.glob("*.warc.gz")
    ]
    assert max(records_per_file) < 100
    chunks_df = read_archives(spark, str(tmp_path))
    assert len(set(collect_rows(chunks_df, "record_id"))) == 401
    expected = [
        make_expected_index_row(7, "hot"),
        *[make_expected_index_row(7, "hot", refers_to)] * 399,
        make_expected_index_row(8, "other"),
    ]
    assert_same_rows(build_page_index(chunks_df).drop("url").collect(), expected)


def test_reads_records_from_other_writers():
    record = b"WARC/1.0\r\nwarc-type: resource\r\nX: a\r\n b\r\nX: c\r\ncontent-length: 3\r\n\r\na\n\n\r\n\r\n"
    first, second = read_chunks(io.BytesIO(record * 2), 10)
    assert first == second and (first.headers["X"], first.http_head, first.data) == (
        "a b, c",
        b"",
        b"a\n\n",
    )


# These records are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_corrupt_records_raise_error(content):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(content), 10))
    with pytest.raises(CorruptArchiveError):
        write_record(io.BytesIO(), {"Content-Length": "1"}, b"", [content], 1)


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as stream:
        write_record(
            stream, {"Content-Length": str(2**26)}, b"", repeat(b"x" * 2**16, 2**10), 1
        )
    with gzip.open(tmp_path / "large.warc.gz") as stream:
        payload_size = max(chunk.bytes_so_far for chunk in read_chunks(stream, 2**16))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert payload_size == 2**26 and peak_memory < 2**22
