"""Tests for WARC round trips, interoperability with other tools, and corruption detection."""

import gzip
import hashlib
import io
import os
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm import duckdb_sql, jobs
from tillbook.llm.warc import parse_page_id, read_archives, write_archives
from tillbook.llm.warc_records import gzip_record, read_records

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = gzip_record({"WARC-Type": "resource"}, b"fine")


def make_gzip_member(header, block=b"abc", end=b"\r\n\r\n"):
    return gzip.compress(b"WARC/1.0\r\n" + header + b"\r\n\r\n" + block + end)


def read_gzip_members(*members):
    return list(read_records(io.BytesIO(b"".join(members))))


class ShortReadStream(io.BytesIO):
    def read(self, size):
        return super().read(min(size, 7))


def test_job_matches_duckdb(spark, small_dir):
    assert_matches_duckdb(
        jobs.archived_pages(spark, small_dir), small_dir, duckdb_sql.ARCHIVED_PAGES
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    embedded_record = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        embedded_record,
        random.Random(0).randbytes(1_500_000).hex(),
    ]
    rows = [
        (i - 2, "http://a.example/é b\r\nWARC-Type: x", html)
        for i, html in enumerate(htmls)
    ]
    rows += [(None, None, "no id"), (50, "", "same row"), (50, "", "same row")]
    archive_dir = str(tmp_path / "a folder é 100%")
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "payload", "sha1", "original"
    )
    assert write_archives(
        pages_df, archive_dir, date=datetime(2030, 1, 2, tzinfo=UTC)
    ) == len(rows)
    records_df = read_archives(spark, archive_dir)
    assert_rows_equal(
        records_df.select(parse_page_id("record_id"), "payload", "record_type", "date"),
        [
            (page_id, (html or "").encode(), "response", "2030-01-02T00:00:00Z")
            for page_id, _, html in rows
        ],
    )
    assert {row.target_uri for row in records_df.select("target_uri").collect()} == {
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x",
    }


@pytest.mark.usefixtures("either_plan")
def test_duplicates_of_at_least_1000_bytes_become_revisits_of_highest_page_id(
    spark, output_dir
):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, large_html),
        (7, large_html),
        (3, large_html),
        (None, large_html),
        (4, small_html),
        (5, small_html),
    ]
    write_archives(
        table(spark, PAGES_SCHEMA, [(page_id, "u", html) for page_id, html in pages]),
        output_dir,
    )
    columns = [
        parse_page_id("record_id"),
        "record_type",
        parse_page_id("refers_to"),
        "payload_bytes",
    ]
    records_df = read_archives(spark, output_dir)
    assert_rows_equal(
        records_df.select(*columns),
        [(1, "revisit", 7, 1000), (3, "revisit", 7, 1000), (7, "response", None, 1000)]
        + [
            (None, "response", None, 1000),
            (4, "response", None, 999),
            (5, "response", None, 999),
        ],
    )
    revisit = records_df.filter("record_type = 'revisit'").first()
    assert (revisit.payload, revisit.payload_digest) == (
        None,
        hashlib.sha1(large_html.encode()).hexdigest(),
    )


def test_write_handles_empty_input_and_rejects_non_empty_directory(spark, output_dir):
    assert write_archives(table(spark, PAGES_SCHEMA, []), output_dir) == 0
    assert read_archives(spark, output_dir).isEmpty()
    pages_df = table(spark, PAGES_SCHEMA, [(1, "u", "h")])
    write_archives(pages_df, output_dir)
    (filename,) = os.listdir(output_dir)
    with gzip.open(os.path.join(output_dir, filename)) as archive:
        assert archive.read().startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(VALID_RECORD * 2)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./in", tmp_path.as_uri()
    )
    assert_rows_equal(
        read_archives(spark, "viewfs://crawl/in").select("payload"), [(b"fine",)] * 2
    )


def test_offsets_match_gzip_members_regardless_of_read_size():
    blocks = [b"", bytes(3_000_000), random.Random(1).randbytes(70_000), b"last"]
    members = [gzip_record({"WARC-Type": "resource"}, block) for block in blocks]
    archive = b"".join(members)
    for stream in (io.BytesIO(archive), ShortReadStream(archive)):
        records = list(read_records(stream))
        assert [record.payload for record in records] == blocks
        assert [record.offset for record in records] == [
            archive.index(member) for member in members
        ]


def test_parses_header_variants_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest().encode()
    header = (
        b"warc-type:\r\n resource\r\ncontent-length:3\r\nWARC-Block-Digest: SHA-256:"
        + digest
    )
    (record,) = read_gzip_members(make_gzip_member(header))
    assert (record.record_type, record.payload, record.error) == (
        "resource",
        b"abc",
        None,
    )


# These records are intentionally corrupt.
@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (make_gzip_member(b"Content-Length: 2"), "Content-Length says"),
        (make_gzip_member(b"Content-Length: 4"), "Content-Length says"),
        (
            make_gzip_member(b"Content-Length: 3", end=b"\r\n\r\n" + bytes(5_000_000)),
            "Content-Length says",
        ),
        (make_gzip_member(b"Content-Length: -3"), "missing or not a number"),
        (
            make_gzip_member(
                b"Content-Length: 3\r\nWARC-Block-Digest: sha1:" + b"A" * 32
            ),
            "block-digest",
        ),
        (
            make_gzip_member(
                b"Content-Length: 3\r\nWARC-Payload-Digest: sha1:" + b"A" * 32
            ),
            "payload-digest",
        ),
        (
            make_gzip_member(b"Content-Length: 3\r\nWARC-Block-Digest: crc:00"),
            "cannot be verified",
        ),
        (gzip.compress(b"<html>\r\n\r\n"), "not a WARC record"),
        (gzip.compress(b"WARC/1.1"), "header does not end"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_continues_after_corrupt_record(damaged, complaint):
    before, corrupt, after = read_gzip_members(VALID_RECORD, damaged, VALID_RECORD)
    assert complaint in corrupt.error and corrupt.payload is None
    assert before.payload == after.payload == b"fine"


def test_corrupt_file_fails_job_only_in_strict_mode(spark, tmp_path):
    # One file is intentionally truncated and another has an invalid checksum.
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-5])
    (tmp_path / "flipped.warc.gz").write_bytes(
        VALID_RECORD + VALID_RECORD[:-8] + bytes(8)
    )
    (tmp_path / "empty.warc.gz").touch()
    with pytest.raises(PythonException, match=f"damaged at byte {len(VALID_RECORD)}"):
        read_archives(spark, str(tmp_path)).collect()
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert_rows_equal(
        permissive_df.selectExpr("offset", "error IS NULL"),
        [(0, True), (len(VALID_RECORD), False)] * 2,
    )
