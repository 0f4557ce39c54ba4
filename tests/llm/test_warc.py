"""Tests for WARC reading and writing. All data is synthetic, and some is deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from cohortflow.llm import queries
from cohortflow.llm.warc import read_archives, resolve_revisits, write_archives
from cohortflow.llm.warc_format import encode_record, read_records
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
HTML_WITH_WARC_HEADERS = "<p>é\x00</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 3
PAGES = [
    (5, "http://a.example/5", HTML_WITH_WARC_HEADERS),
    (3, "http://a.example/x y\r\nWARC-Type: revisit", HTML_WITH_WARC_HEADERS),
    (10, None, HTML_WITH_WARC_HEADERS),
    (1, "http://a.example/é", None),
    (2, "", ""),
    (11, "http://b.example", "x" * 99),
    (12, "http://b.example", "x" * 99),
    (-13, "http://b.example", "é" * 50),
    (14, "http://b.example", "é" * 50),
    (15, "http://c.example", random.Random(0).randbytes(1_500_000).hex()),
    (16, "http://c.example", "a" * 5_000_000),
]


def compute_expected_records(pages):
    first_ids = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        original_id = (
            first_ids.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields


def record(block=b"content", **headers):
    return encode_record({"WARC-Type": "resource"} | headers, block)


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(record()).replace(old, new))


def problems(archive):
    return [rec.problem for rec in read_records(io.BytesIO(archive))]


def test_archived_pages_matches_reference_implementation(spark, sample_dir, tmp_path):
    sample = [
        (100 + page_id, *rest)
        for page_id, *rest in read_table_rows(sample_dir, "pages")
    ]
    hot_key_pages = [(1000 + i, "http://d.example", sample[0][2]) for i in range(300)]
    pages = [
        *PAGES,
        *PAGES[:2],
        (None, None, HTML_WITH_WARC_HEADERS),
        *sample,
        *hot_key_pages,
    ]
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)), compute_expected_records(pages)
    )


def test_payloads_round_trip_through_standard_gzip_archives(spark, tmp_path):
    output_dir = tmp_path / "with space and 100%"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(PAGES, SCHEMA), "digest", "payload", "original"
    )
    manifest = write_archives(
        pages_df.coalesce(1), str(output_dir), archive_bytes=1000
    ).collect()
    assert len(manifest) == len(list(output_dir.glob("*.warc.gz"))) > 1
    assert sum(archive.records for archive in manifest) == len(PAGES)
    assert all(
        gzip.decompress(path.read_bytes())[:8] == b"WARC/1.1"
        for path in output_dir.iterdir()
    )

    records_df = resolve_revisits(read_archives(spark, str(output_dir)), "payload")
    restored_df = records_df.selectExpr(
        "page_id", "problem", "coalesce(payload, original.payload)"
    )
    assert_same_rows(
        restored_df, [(str(i), None, (html or "").encode()) for i, _, html in PAGES]
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_task_retry_writes_identical_bytes(spark, tmp_path):
    for name, pages in {"first": PAGES[:9], "again": PAGES[8::-1]}.items():
        pages_df = spark.createDataFrame(pages, SCHEMA).coalesce(1)
        write_archives(pages_df, f"{tmp_path}/{name}", datetime(2020, 1, 1, tzinfo=UTC))
    archive_counts = Counter(
        (path.name, path.read_bytes()) for path in tmp_path.glob("*/*")
    )
    assert set(archive_counts.values()) == {2}


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_modified_record(b"\ncontent", b"\nCONTENT"), "bad_block_digest"),
        (make_modified_record(b"Length: 7", b"Length: 6"), "bad_length"),
        (make_modified_record(b"Length: 7", b"Length: 8"), "bad_length"),
        (
            make_modified_record(b"\ncontent", b"\ncontent" + bytes(5_000_000)),
            "bad_length",
        ),
        (make_modified_record(b"Length: 7", b"Length: -7"), "bad_header"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "bad_header"),
        (gzip.compress(b""), "bad_header"),
        (record(**{"WARC-Payload-Digest": "sha1:AAAA"}), "bad_payload_digest"),
        (record(**{"WARC-Payload-Digest": "crc:1"}), "unknown_digest"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_invalid_record_and_continues(damaged, problem):
    assert problems(record() + damaged + record()) == [None, problem, None]


def test_reader_reports_corrupt_gzip_and_resumes_at_next_member():
    assert problems(record() + record()[:-3]) == [None, "truncated"]
    assert problems(record() + b"not gzip" + record()) == [None, "bad_gzip", None]
    assert problems(b"x" + gzip.compress(b"no record") + record()) == ["bad_gzip", None]
    assert problems(b"") == []
    for padding_size in range(2**14 - 4, 2**14 + 4):
        assert problems(bytes(padding_size) + record()) == ["bad_gzip", None]


def test_corruption_at_any_offset_does_not_affect_other_records():
    member = record(random.Random(0).randbytes(200))
    for offset in range(len(member)):
        flipped = (
            member[:offset] + bytes([member[offset] ^ 0xFF]) + member[offset + 1 :]
        )
        for damaged in (flipped, member[:offset]):
            archive = io.BytesIO(
                record(b"first") + damaged + record(b"next") + record(b"last")
            )
            valid_payloads = [
                rec.payload for rec in read_records(archive) if not rec.problem
            ]
            assert [valid_payloads[0], *valid_payloads[-2:]] == [
                b"first",
                b"next",
                b"last",
            ]


def test_read_archives_resumes_after_truncated_record(spark, tmp_path):
    truncated = record(random.Random(0).randbytes(3_000_000))[:-1000]
    (tmp_path / "damaged.warc.gz").write_bytes(truncated + record(b"last"))
    records_df = read_archives(spark, str(tmp_path)).select(
        "offset", "payload", "problem"
    )
    assert_same_rows(
        records_df, [(0, None, "truncated"), (len(truncated), b"last", None)]
    )


def test_reader_accepts_third_party_headers_and_reports_record_offsets():
    digest = base64.b32encode(hashlib.sha1(b"content").digest())
    header = b"WARC/1.0\r\nwarc-payload-digest:\r\n sha1:" + digest
    archive = record() + make_modified_record(b"WARC/1.1", header) + record(b"last")
    records = list(read_records(io.BytesIO(archive)))
    assert [rec.problem for rec in records] == [None] * 3
    assert (
        next(read_records(io.BytesIO(archive[records[2].offset :]))).payload == b"last"
    )


def test_strict_mode_raises_on_truncated_record(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(record()[:-1])
    assert read_archives(spark, str(tmp_path)).first().problem == "truncated"
    with pytest.raises(PySparkException, match="truncated at byte 0"):
        read_archives(spark, str(tmp_path), strict=True).collect()


def test_empty_table_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
