"""Round-trip tests for WARC archives. The corrupt archives are synthetic."""

import io
import random

import pytest
import zstandard

from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import (
    assert_agrees_with_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm import queries, queries_sql
from tillbook.llm.tables import load_corpus
from tillbook.llm.warc import read_archives, write_archives
from tillbook.llm.warc_format import (
    DICTIONARY_MAGIC,
    Record,
    build_dictionary_frame,
    read_records,
)

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2011-01-01T00:00:00Z\r\nwarc-target-uri:\r\n http://a.example/\r\n"
    b"WARC-Block-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def read_payloads_and_errors(archive: bytes) -> list:
    results = [result for _, result in read_records(io.BytesIO(archive))]
    return [
        result.payload if isinstance(result, Record) else str(result)
        for result in results
    ]


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def test_dictionary_may_be_raw_or_compressed_but_not_missing():
    samples = [RECORD.replace(b"hello", str(index).encode()) for index in range(300)]
    dictionary = zstandard.train_dictionary(1024, samples)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frame = compressor.compress(RECORD)
    frames = frame + make_skippable_frame(0x184D2A50, b"an extension") + frame
    assert (
        read_payloads_and_errors(
            make_skippable_frame(DICTIONARY_MAGIC, dictionary.as_bytes()) + frames
        )
        == [b"hello"] * 2
    )
    assert (
        read_payloads_and_errors(build_dictionary_frame(dictionary.as_bytes()) + frames)
        == [b"hello"] * 2
    )
    assert all("damaged frame" in result for result in read_payloads_and_errors(frames))


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"WARC/9", "no WARC version line"),
        (b"Length: 5", b"Length: 4", "content-length does not match the frame"),
        (b"Length: 5", b"Length: -5", "content-length is malformed"),
        (b"WARC-Date: 2011", b"WARC-Date: x", "warc-date is malformed"),
        (b"WARC-Date", b"Date", "warc-date is missing or repeated"),
        (b"WARC-Type:", b"WARC Type:", "malformed header line"),
        (b"hello", b"jello", "warc-block-digest does not match"),
        (
            b"hello\r\n\r\n",
            b"hello\r\n\r\n" + RECORD,
            "content-length does not match the frame",
        ),
    ],
    ids=[
        "version",
        "length",
        "sign",
        "date",
        "no date",
        "name",
        "digest",
        "two records",
    ],
)
def test_reader_reports_invalid_record_and_continues(old, new, error):
    assert read_payloads_and_errors(
        zstandard.compress(RECORD.replace(old, new)) + ZSTD_FRAME
    ) == [error, b"hello"]


def test_corrupt_bytes_never_yield_incorrect_payload():
    assert read_payloads_and_errors(ZSTD_FRAME + ZSTD_FRAME[:-1]) == [
        b"hello",
        "the archive is cut off",
    ]
    rng = random.Random(1)
    for _ in range(2_000):
        archive = bytearray(ZSTD_FRAME * 2)
        archive[rng.randrange(len(archive))] = rng.randrange(256)
        assert all(
            isinstance(result, str) or result == b"hello"
            for result in read_payloads_and_errors(bytes(archive))
        )


def test_round_trip_preserves_page_bytes(spark, medium_dir, tmp_path):
    archive_dir = tmp_path / "crawl é 100%"
    records = queries.archived_pages(spark, medium_dir, str(archive_dir))
    assert_agrees_with_sql(records, medium_dir, queries_sql.ARCHIVED_PAGES)
    pages = load_corpus(spark, medium_dir, "pages").collect()
    stored = read_archives(spark, str(archive_dir)).select("url", "payload")
    assert_rows_equal(stored, [(page.url, page.html.encode()) for page in pages])
    for archive in archive_dir.iterdir():
        assert archive.name.endswith(".warc.zst")
        assert archive.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"


def test_duplicates_of_at_least_1000_bytes_become_revisits_of_last_copy(
    spark, tmp_path
):
    bodies = ["é" * 500, "x" * 999, None, "", "\r\n\r\n" * 500_000] * 3
    data_dir = write_corpus(
        tmp_path, pages=[(n, None, body) for n, body in enumerate(bodies)]
    )
    records = queries.archived_pages(spark, data_dir)
    assert_agrees_with_sql(records, data_dir, queries_sql.ARCHIVED_PAGES)
    revisits = records.select("page_id", "refers_to").dropna()
    assert_rows_equal(revisits, [(0, 10), (5, 10), (4, 14), (9, 14)])


def test_write_archives_handles_edge_case_rows_and_directories(spark, tmp_path):
    body = "x" * 1_000
    input_rows = [(1, "a b\r\nWARC-Type: x", body)] * 2 + [(None, None, body)]
    pages = with_conflicting_columns(
        table(spark, "pages", input_rows), "payload content original last copies"
    )
    assert write_archives(pages, str(tmp_path / "odd")) == 3
    records = read_archives(spark, str(tmp_path / "odd"))
    first, second, revisit = records.sort("record_type").collect()
    assert (
        first.url == second.url == "a%20b%0D%0AWARC-Type:%20x"
        and revisit.url == "about:blank"
    )
    assert revisit.headers["warc-refers-to"] == first.headers["warc-record-id"]

    assert write_archives(pages.limit(0), str(tmp_path / "empty")) == 0
    assert read_archives(spark, str(tmp_path / "empty")).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "odd"))


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(ZSTD_FRAME + b"junk")
    records = read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "url", "error"
    )
    expected = [
        (0, "http://a.example/", None),
        (len(ZSTD_FRAME), None, "not a Zstandard frame"),
    ]
    assert rows(records) == expected
    with pytest.raises(Exception, match="not a Zstandard frame"):
        read_archives(spark, str(tmp_path)).collect()
