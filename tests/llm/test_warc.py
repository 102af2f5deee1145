"""Tests for writing and reading WARC archives, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
import io
from pathlib import Path
from random import Random

import duckdb
import pytest
from pyspark.errors import AnalysisException

from sensorlake.llm import queries, warc
from sensorlake.operators.joins import BROADCAST_LIMIT_SETTING
from sensorlake.session import settings
from tests.building import values
from tests.llm.corpus import create_table_df

ADVERSARIAL_HTML = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 9
HTMLS = [
    ADVERSARIAL_HTML,
    None,
    "",
    "x" * 99,
    "x" * 99,
    "é" * 50,
    ADVERSARIAL_HTML,
    "é" * 50,
    ADVERSARIAL_HTML,
]
PAGES = [
    {"page_id": 20 - i, "url": "http://a.example/", "html": html}
    for i, html in enumerate(HTMLS)
]


def make_warc_record(block: bytes, *headers: str, length: int | None = None) -> bytes:
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *headers,
        f"content-length: {length or len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read(*members: bytes) -> list[tuple]:
    records = warc.read_records(io.BytesIO(b"".join(members)))
    return [(record["fault"], record.get("payload")) for record in records]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_round_trip_matches_reference_sql(spark, tmp_path, broadcast_bytes):
    create_table_df(spark, "pages", PAGES).coalesce(2).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = sorted(connection.sql(queries.WARC_ROUND_TRIP_SQL).fetchall())
    assert [row[4] for row in expected if row[3] == "revisit"] == [12, 13, 12]
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        assert values(queries.warc_round_trip(spark, str(tmp_path))) == expected


def test_payloads_and_edge_case_rows_round_trip_through_standard_gzip(spark, tmp_path):
    large_html = "é" * 9_000_000
    archive_dir = f"{tmp_path}/with space"
    rows = [
        {"page_id": -(2**63), "url": "a b\r\nWARC-Type: x", "html": large_html},
        {"html": ADVERSARIAL_HTML},
    ]
    pages_df = create_table_df(spark, "pages", [*rows, PAGES[0], PAGES[0]]).selectExpr(
        "*", "1 AS digest"
    )
    warc.write_archives(pages_df.coalesce(1), archive_dir, records_per_archive=3)
    archives = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive_dir).glob("*.warc.gz")
    ]
    assert [archive[:10] for archive in archives] == [b"WARC/1.1\r\n"] * 2
    for streamed in (False, True):
        records_df = warc.read_archives(spark, archive_dir, streamed)
        assert values(records_df, "page_id", "url", "fault", "md5(payload)") == [
            (
                None,
                "about:blank",
                None,
                hashlib.md5(ADVERSARIAL_HTML.encode()).hexdigest(),
            ),
            (
                -(2**63),
                "a%20b%0D%0AWARC-Type:%20x",
                None,
                hashlib.md5(large_html.encode()).hexdigest(),
            ),
            *[
                (
                    20,
                    "http://a.example/",
                    None,
                    hashlib.md5(ADVERSARIAL_HTML.encode()).hexdigest(),
                )
            ]
            * 2,
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df.limit(0), archive_dir)


def test_reader_reports_each_corruption_type_and_resumes_at_next_record():
    random_bytes = Random(0).randbytes(50_000)
    valid_member = gzip.compress(make_warc_record(b"fine"))
    large_member = gzip.compress(make_warc_record(random_bytes))
    sha1 = base64.b32encode(hashlib.sha1(b"signed").digest()).decode()
    cases = {
        gzip.compress(make_warc_record(b"signed", f"WARC-Block-Digest: sha1:{sha1}")): (
            None,
            b"signed",
        ),
        gzip.compress(make_warc_record(b"fake", f"WARC-Block-Digest: sha1:{sha1}")): (
            "bad_digest",
            b"fake",
        ),
        gzip.compress(make_warc_record(b"x", "WARC-Payload-Digest: sha256:00")): (
            "bad_digest",
            b"x",
        ),
        gzip.compress(make_warc_record(b"short", length=99)): ("bad_length", None),
        gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n"): ("bad_header", None),
        large_member: (None, random_bytes),
        large_member[:30_000] + b"\x00\x01" + large_member[30_002:]: ("bad_gzip", None),
        large_member[:30_000]: ("bad_gzip", None),
    }
    for member, expected in cases.items():
        assert read(valid_member, member, valid_member) == [
            (None, b"fine"),
            expected,
            (None, b"fine"),
        ]


def test_records_report_offset_of_their_enclosing_gzip_member():
    members = [
        gzip.compress(make_warc_record(b"a")),
        gzip.compress(make_warc_record(b"b") + make_warc_record(b"c")),
    ]
    records = warc.read_records(io.BytesIO(b"".join(members)))
    second_offset = len(members[0])
    assert [record["archive_offset"] for record in records] == [
        0,
        second_offset,
        second_offset,
    ]
