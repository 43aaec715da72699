"""Read and write directories of `.warc.gz` files, with one task per file.

Tasks stream files through Arrow filesystems (local, HDFS, S3, GCS or Azure), so memory usage
depends on the largest record rather than the file size. Filesystems that only Spark supports can
also be read, but each file is then loaded fully into memory.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions import ColumnOrName
from tillbook.llm.arrays import SLICE_BYTES, split_batches
from tillbook.llm.batches import map_batches
from tillbook.llm.warc_records import gzip_record, format_sha1_digest, read_records
from tillbook.operators.joins import lookup_join
from tillbook.storage import files
from tillbook.storage.workspace import materialize

_PAGE_URN_PREFIX = "urn:tillbook:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Non-alphanumeric characters allowed in a URI (RFC 3986).
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;=-._~"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BYTES_PER_ROW = 512
_ARROW_SCHEMES = ("file", "hdfs", "s3", "gs", "abfs", "abfss")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write `pages` (`page_id`, `url`, `html`) to an empty folder and return the record count.

    Each payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest `page_id` is stored as a response record and the rest
    as revisit records that refer to it. `date` sets the record timestamp and defaults to now.

    HTML may be any length, and null HTML is treated as empty. A null URL becomes `about:blank`,
    and invalid URI characters are percent-encoded. Every row produces a record, including
    duplicate rows; rows without a `page_id` are always responses. Invalid UTF-8 bytes are
    preserved in payloads and percent-encoded in URLs. Other columns are ignored. Empty input
    produces no files.
    """
    spark = pages.sparkSession
    if any(files.list_visible_names(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        "page_id",
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    canonical_pages = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("earliest"))
        .where(F.col("earliest") < F.col("original"))
        .drop("earliest")
    )
    write_partition = partial(
        _write_file,
        folder_uri=file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
        date=f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    records = lookup_join(records, materialize(canonical_pages), ["sha1"], "left")
    return (
        map_batches(records, write_partition, "n long").agg(F.sum("n")).first()[0] or 0
    )


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read and validate the records of all `.warc.gz` files at `path`.

    The result has a `file` column plus the fields of `warc_records.Record`, including `offset`.
    A corrupt record fails the job if `strict`, and otherwise produces a row with `error` set.
    Empty folders and files produce no rows.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    can_stream = (
        files.resolve_hadoop_path(spark, path)[0].getUri().getScheme() in _ARROW_SCHEMES
    )
    sources = files_df.select(
        "_metadata.file_path", *([] if can_stream else ["content"])
    )
    return map_batches(
        sources, partial(_read_files, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def parse_page_id(record_id: ColumnOrName) -> Column:
    """Extract the page ID from a record ID written by `write_archives`; null for other IDs."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+)>$", 1).try_cast(
        "long"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a temp file, then rename it, so task retries create no duplicates."""
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_serialize_page(page, date))
            record_count += 1
    file_system.move(
        temp_path, f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    yield pa.record_batch({"n": [record_count]})


def _serialize_page(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    canonical_id = page["original"]
    urn = uuid.uuid4().urn if page_id is None else f"{_PAGE_URN_PREFIX}{page_id}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if page_id is None or canonical_id in (None, page_id):
        return gzip_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN_PREFIX}{canonical_id}>",
    }
    return gzip_record(fields | revisit_fields, http_header)


def _open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.NativeFile]]:
    for batch in batches:
        for row_index, uri in enumerate(batch["file_path"].to_pylist()):
            if "content" in batch.column_names:
                yield uri, pa.BufferReader(batch["content"][row_index].as_buffer())
            else:
                file_system, path = FileSystem.from_uri(
                    quote(uri, safe=_URI_SAFE_CHARS)
                )
                yield uri, file_system.open_input_stream(path, compression=None)


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri, stream in _open_files(batches):
        with stream:
            for record in read_records(stream):
                if strict and record.error:
                    raise ValueError(
                        f"{uri} is damaged at byte {record.offset}: {record.error}"
                    )
                rows.append({"file": uri, **record._asdict()})
                buffered_bytes += _BYTES_PER_ROW + len(record.payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
