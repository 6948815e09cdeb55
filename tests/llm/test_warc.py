"""Tests for WARC archives: lossless round trips and capture assembly from third-party records."""

import gzip
import hashlib
import zlib
from base64 import b32encode
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from junctionflow.llm import warc
from junctionflow.llm.queries import archived_pages
from tests.llm.corpora import with_conflicting_columns, prose, table
from tests.support import collect_dicts, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 3, 14, 12, tzinfo=UTC)

# Synthetic adversarial pages.
EDGE_CASE_PAGES = [
    (
        1,
        "https://a.example/x?q=é#top",
        "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
    ),
    (2, "https://a.example/\r\nWARC-Type: revisit", "same"),
    (3, "https://b.example", "same"),
    (3, "https://b.example", "same"),
    (None, "https://c.example/", "same"),
    (4, None, None),
    (5, "", ""),
    *[(6 + n, "https://long.example/", prose(n, 250_000)) for n in range(3)],
]


def sha1(html: str | None) -> str:
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_round_trip_through_archives(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA))
    warc.write_archives(
        pages_df, str(archive_dir), NOON, min_revisit_bytes=1, file_megabytes=1
    )
    archives = sorted(archive_dir.glob("*.warc.gz"))
    assert len(archives) > 1
    for archive in archives:
        first_member = zlib.decompressobj(wbits=31).decompress(archive.read_bytes())
        assert (
            first_member.startswith(b"WARC/1.1\r\n")
            and first_member.count(b"WARC/1.1") == 1
        )
        assert gzip.decompress(archive.read_bytes()).endswith(b"\r\n\r\n")

    rows = collect_dicts(
        warc.assemble_captures(warc.read_records(spark, str(archive_dir)))
    )
    captures = {
        row["metadata"][0][1] if row["metadata"] else "None": row for row in rows
    }
    assert len(rows) == len(captures) == len(set(EDGE_CASE_PAGES))
    for page_id, _, html in EDGE_CASE_PAGES:
        response, original = (
            captures[str(page_id)][field] for field in ("response", "original")
        )
        assert (response["payload_digest"], response["date"]) == (sha1(html), NOON)
        if page_id in (2, None):
            assert (response["type"], response["payload"]) == ("revisit", None)
            assert original["record_id"] == captures["3"]["capture_id"]
        else:
            assert (response["payload"], original) == ((html or "").encode(), None)
    request = captures["1"]["request"]
    assert request["first_line"] == "GET /x?q=é HTTP/1.1"
    assert request["fields"] == [("host", "a.example")]


def test_payload_deduplication_keeps_largest_id_as_response(spark, tmp_path):
    rows = [(1, "u", "é"), (9, "v", "é"), (5, "w", "é"), (2, "x", None), (3, "y", "")]
    table(spark, [*rows, (4, "z", "a")], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert sorted(collect_tuples(archived_pages(spark, str(tmp_path)))) == [
        (1, 2, sha1("é"), "revisit", 9, "u"),
        (2, 0, sha1(""), "revisit", 3, "x"),
        (3, 0, sha1(""), "response", None, "y"),
        (4, 1, sha1("a"), "response", None, "z"),
        (5, 2, sha1("é"), "revisit", 9, "w"),
        (9, 2, sha1("é"), "response", None, "v"),
    ]


def make_warc_record(
    record_type: str, record_id: str, block: str, *concurrent_ids: str
) -> bytes:
    subtype = "warc-fields" if record_type in ("metadata", "warcinfo") else "http"
    lines = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Target-URI: <http://same>",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    lines += [
        f"Content-Type: application/{subtype};\r\n\tfolded",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", block, "", ""]).encode()


def test_links_concurrent_records_across_files_in_either_direction(spark, tmp_path):
    first_records = [
        make_warc_record("warcinfo", "info", "software: x"),
        make_warc_record("request", "q1", "GET /1 HTTP/1.1\r\n\r\n"),
        make_warc_record("metadata", "m1", "via: a\r\nvia: b\r\n", "q1"),
        make_warc_record("response", "r2", "HTTP/1.1 404 No\n\ntwo", "q2", "m3"),
        make_warc_record("request", "lost", "GET /lost HTTP/1.1\r\n\r\n", "nowhere"),
    ]
    second_records = [
        make_warc_record("response", "r1", "HTTP/1.1 200 OK\r\n\r\none", "q1"),
        make_warc_record("metadata", "m2", "ms: 5\r\nvia: c\r\n", "r1"),
        make_warc_record("request", "q2", "GET /2 HTTP/1.1\r\n\r\n", "r2"),
        make_warc_record("metadata", "m3", "ms: 7\r\n"),
        make_warc_record("response", "r3", "HTTP/1.1 200 OK\r\n\r\nthree"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first_records + second_records[:1]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))
    captures_df = warc.assemble_captures(
        with_conflicting_columns(warc.read_records(spark, str(tmp_path)))
    )
    actual_df = captures_df.select(
        "capture_id", "request.first_line", "response.payload", "metadata"
    )
    assert sorted(collect_tuples(actual_df)) == [
        ("lost", "GET /lost HTTP/1.1", None, []),
        ("r1", "GET /1 HTTP/1.1", b"one", [("ms", "5"), ("via", "a, b")]),
        ("r2", "GET /2 HTTP/1.1", b"two", [("ms", "7")]),
        ("r3", None, b"three", None),
    ]


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "r", "HTTP/1.1 200 OK")[:-9]
    )
    with pytest.raises(PySparkException, match="cut.warc is damaged"):
        warc.read_records(spark, str(tmp_path)).count()
