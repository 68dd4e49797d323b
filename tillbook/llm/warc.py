"""Read and write web archives in the ``.warc.zst`` format.

Tasks stream records through Arrow filesystems (local, HDFS, S3, GCS and Azure), so memory use stays
low regardless of archive size. The folder must be on storage shared by all executors.
"""

from __future__ import annotations

import hashlib
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    when,
)

from tillbook.llm.batches import ColumnArrays, map_batches, chunk_texts, sanitize_text
from tillbook.llm.sampling import collect_sample
from tillbook.llm.warc_format import (
    HEADER_VALUE_PATTERNS,
    READ_CHUNK_BYTES,
    Record,
    WarcError,
    build_dictionary_frame,
    format_digest_header,
    read_records,
    serialize_record,
    parse_digest_header,
)
from tillbook.sources import files
from tillbook.sources.workspace import ScratchDir

RECORD_COLUMNS = {
    "archive": "string",
    "offset": "long",
    "error": "string",
    "record_type": "string",
    "url": "string",
    "headers": "map<string, string>",
    "http_headers": "map<string, string>",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}

# Extension headers for a record's page ID and the page ID that a revisit record refers to.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

DICTIONARY_BYTES = 1 << 16
DICTIONARY_BYTES_PER_PAGE = 1 << 14
BATCH_BYTES = 1 << 22


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.zst`` files in ``folder`` into one row of ``RECORD_COLUMNS`` per record.

    Header names are lowercased. ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the
    full payload, which revisit records reference but don't contain. Corrupt data fails the job;
    with ``strict=False`` it produces a row with only ``archive``, ``offset`` and ``error`` set.
    Empty files and folders produce no rows.
    """
    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.zst")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    return map_batches(
        files_df.select("_metadata.file_path"),
        partial(_read_partition, strict=strict),
        schema,
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_pages: int = 1000,
) -> int:
    """Write one record per (page_id, url, html) row to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest
    ``page_id`` become response records and the rest become revisit records. Null IDs sort lowest.
    A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Duplicate
    rows produce duplicate records. Other columns are ignored.

    The compression dictionary is trained on at most ``dictionary_pages`` pages and omitted if there
    are too few. Each task writes one temporary file and renames it on completion, so retries don't
    create duplicates.
    """
    spark = pages_df.sparkSession
    fs, output_path = files.resolve_hadoop_path(spark, folder)
    if fs.exists(output_path):
        raise FileExistsError(folder)
    fs.mkdirs(output_path)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    url = make_valid_utf8(coalesce("url", lit("about:blank")))
    payload = sanitize_text("html").cast("binary")
    captures_df = pages_df.select("page_id", url.alias("url"), payload.alias("payload"))
    write_fn = partial(
        _write_partition,
        folder=fs.makeQualified(output_path).toUri().toString(),
        dictionary=_train_dictionary(captures_df, dictionary_pages, date),
        date=date,
    )
    # Use SHA-256 as the deduplication key because SHA-1 is vulnerable to collision attacks.
    captures_df = captures_df.withColumn("content", sha2("payload", 256))
    with ScratchDir(spark, "archiving") as scratch:
        payload_groups = captures_df.filter(
            F.length("payload") >= min_revisit_bytes
        ).groupBy("content")
        canonical_page = F.max(struct("page_id", "url")).alias("last")
        duplicates_df = payload_groups.agg(
            canonical_page, F.count("*").alias("copies")
        ).filter("copies > 1")
        joined_df = captures_df.join(scratch.stage(duplicates_df), "content", "left")
        original = when(~col("last.page_id").eqNullSafe(col("page_id")), col("last"))
        records_df = joined_df.select(
            "page_id", "url", "payload", original.alias("original")
        )
        return (
            map_batches(records_df, write_fn, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _train_dictionary(captures_df: DataFrame, max_pages: int, date: str) -> bytes:
    truncated_df = captures_df.withColumn(
        "payload", substring("payload", 1, DICTIONARY_BYTES_PER_PAGE)
    )
    sample = collect_sample(truncated_df, max_pages, "page_id", "url").to_pylist()
    records = [_serialize_page(date, **page) for page in sample]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_page(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = format_digest_header(hashlib.sha1(payload).digest())

    def make_record_id(page_id: int | None, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(**original),
            "WARC-Refers-To-Target-URI": _percent_encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    return serialize_record(
        headers, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, date: str
) -> Iterator[ColumnArrays]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_texts(batch["payload"])
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    first_page = next(pages, None)
    if first_page is None:
        return
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    task, (fs, path) = TaskContext.get(), _resolve_filesystem(folder)
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=READ_CHUNK_BYTES
    ) as archive:
        archive.write(build_dictionary_frame(dictionary) if dictionary else b"")
        for count, page in enumerate(chain([first_page], pages), start=1):
            archive.write(compressor.compress(_serialize_page(date, **page)))
    fs.move(temp_path, f"{path}/pages-{task.partitionId():06d}.warc.zst")
    yield {"records": [count]}


def _read_partition(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[ColumnArrays]:
    archive_uris = chain.from_iterable(
        batch["file_path"].to_pylist() for batch in batches
    )
    for rows in _batch_rows(
        row for uri in archive_uris for row in _read_archive_rows(uri, strict)
    ):
        yield {name: [row.get(name) for row in rows] for name in RECORD_COLUMNS}


def _read_archive_rows(archive_uri: str, strict: bool) -> Iterator[dict]:
    fs, path = _resolve_filesystem(archive_uri)
    with io.BufferedReader(fs.open_input_file(path), READ_CHUNK_BYTES) as stream:
        for offset, record_or_error in read_records(stream):
            if isinstance(record_or_error, Record):
                yield {
                    "archive": archive_uri,
                    "offset": offset,
                    **_record_to_row(record_or_error),
                }
            elif strict:
                raise WarcError(f"{archive_uri} at byte {offset}: {record_or_error}")
            else:
                yield {
                    "archive": archive_uri,
                    "offset": offset,
                    "error": str(record_or_error),
                }


def _record_to_row(record: Record) -> dict:
    size = len(record.payload)
    digest = hashlib.sha1(record.payload).digest()
    if record.headers["warc-type"] == "revisit":
        length = record.http_headers.get("content-length", "")
        size = (
            int(length)
            if HEADER_VALUE_PATTERNS["content-length"].fullmatch(length)
            else None
        )
        digest = parse_digest_header(record.headers.get("warc-payload-digest", ""))
    return {
        **record._asdict(),
        "record_type": record.headers["warc-type"],
        "url": record.headers.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest.hex() if digest else None,
    }


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += len(row.get("payload", b"")) + 1024
        if estimated_bytes >= BATCH_BYTES:
            yield batch
            batch, estimated_bytes = [], 0
    yield batch


def _percent_encode_uri(uri: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters."""
    return quote(uri, safe=string.punctuation)


def _resolve_filesystem(hadoop_uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = _percent_encode_uri(hadoop_uri).partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
