"""Tests for writing WARC archives and reading them back through the index, using synthetic pages."""

import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.warc import WarcArchive, coalesce_ranges
from loadloom.llm.warc_records import compress_record, parse_record
from tests.llm.support import generate_prose, create_df
from tests.support import assert_same_rows, data_dir, run_sql, to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
HUNDRED_BYTES = "é" * 50
ROWS = [
    (None, None, HUNDRED_BYTES),
    (None, "http://h/nameless", "n" * 200),
    (0, "http://h/0", None),
    (1, "http://h/ü 1\r\nWARC-Type: forged", ""),
    (2, "http://h/2", "s" * 99),
    (3, "http://h/3", "s" * 99),
    (4, "http://h/4", HUNDRED_BYTES),
    (4, "http://h/4", HUNDRED_BYTES),
    (5, "http://h/5", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (6, "http://h/6", generate_prose(0, 300_000)),
    *((page_id, f"http://h/{page_id}", HUNDRED_BYTES) for page_id in range(7, 60)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_archive = WarcArchive(
        spark, str(tmp_path_factory.mktemp("warc") / "an archive"), max_read=2_000
    )
    pages_df = create_df(spark, ROWS, PAGE_SCHEMA).withColumns(
        dict.fromkeys(("digest", "offset", "payload"), F.lit(1))
    )
    warc_archive.write(
        pages_df, datetime(2025, 3, 10, tzinfo=UTC), max_file_bytes=5_000
    )
    return warc_archive


def test_duplicate_payloads_are_revisits_of_lowest_page_id(archive):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        is_revisit = html == HUNDRED_BYTES and page_id != 4
        record_fields = (
            ("revisit", 4, b"") if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    records_df = archive.read(archive.index())
    assert (
        to_sorted_tuples(
            records_df,
            "page_id",
            "content_length",
            "digest",
            "record_type",
            "refers_to",
            "payload",
        )
        == expected
    )


def test_pages_round_trip_even_when_only_revisits_are_selected(archive):
    assert to_sorted_tuples(archive.read_pages(archive.index())) == [
        (page_id, url, html or "") for page_id, url, html in ROWS
    ]
    assert (
        to_sorted_tuples(archive.read_pages(archive.index().filter("page_id >= 58")))
        == ROWS[-2:]
    )


def test_files_are_standard_warc_and_index_points_to_complete_records(archive):
    records_dir = Path(archive.folder, "records")
    headers = {}
    assert len(list(records_dir.iterdir())) > 2
    for file in records_dir.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
    for page_id, file_name, offset, length in to_sorted_tuples(
        archive.index(), "page_id", "file", "offset", "length"
    ):
        headers[page_id] = parse_record(
            (records_dir / file_name).read_bytes()[offset : offset + length]
        ).headers
    assert headers[7]["WARC-Refers-To"] == headers[4]["WARC-Record-ID"]
    assert (
        headers[1]["WARC-Type"] == "response"
        and headers[1]["WARC-Date"] == "2025-03-10T00:00:00Z"
    )


def test_coalesce_ranges_respects_max_gap_and_max_read():
    def get_grouped_offsets(*spans):
        byte_ranges = [{"offset": offset, "length": length} for offset, length in spans]
        return [
            [byte_range["offset"] for byte_range in group]
            for group in coalesce_ranges(byte_ranges, max_gap=5, max_read=100)
        ]

    assert get_grouped_offsets() == []
    assert get_grouped_offsets(
        (0, 10), (10, 10), (25, 10), (41, 10), (51, 95), (146, 500)
    ) == [[0, 10, 25], [41], [51], [146]]
    assert get_grouped_offsets(*[(0, 40)] * 5) == [[0, 0], [0, 0], [0]]


def test_parse_record_rejects_corrupt_records():
    member = compress_record(
        {"WARC-Type": "response"}, b"HTTP/1.1 200 OK\r\n\r\nbody", 1
    )
    assert parse_record(member).payload == b"body"
    for corrupt_member in (
        member[:-3],
        member[1:],
        gzip.compress(gzip.decompress(member)[:-5]),
    ):
        with pytest.raises(ValueError, match="WARC record"):
            parse_record(corrupt_member)


def test_empty_archive_ignores_orphan_file_and_rejects_overwrite(spark, tmp_path):
    empty_archive = WarcArchive(spark, str(tmp_path))
    empty_archive.write(create_df(spark, [], PAGE_SCHEMA))
    (tmp_path / "records" / "lost.warc.gz").write_bytes(b"\x1f\x8b")
    assert empty_archive.read(empty_archive.index()).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        empty_archive.write(create_df(spark, ROWS[:1], PAGE_SCHEMA))


def test_warc_round_trip_query_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        queries.warc_round_trip(spark, folder),
        run_sql(queries.WARC_ROUND_TRIP_SQL, folder),
    )
