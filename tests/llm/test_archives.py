"""Tests for ZIP-packaged web archives: round trips, third-party packages and corrupt input."""

import gzip
import io
import json
import zipfile
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from feedgauge.llm import archives, queries, zips
from feedgauge.llm.queries_sql import ARCHIVE_ROUND_TRIP_SQL
from feedgauge.llm.warc import parse_records
from tests.llm.corpus import row_multiset, generate_text, run_sql
from tests.support import assert_same_rows

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9)

# All pages are synthetic, including those that mimic record boundaries and headers.
COMMON = "é" * 50
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nPK\x05\x06" * 4
PAGES = [
    *(
        (n, f"https://example.com/{n}", COMMON if n % 3 == 0 else generate_text(n, 200))
        for n in range(3, 300)
    ),
    *((n, "https://example.com/short", "x" * 99) for n in (400, 401)),
    *[(402, "https://example.com/a b\r\nWARC-Type: revisit", TRICKY)] * 2,
    (402, None, "another page under this id"),
    (403, "", None),
    (None, "https://example.com/ü", COMMON),
    (-(2**62), "urn:example", generate_text(1, 50_000)),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(("key", "digest", "payload", "original"), lit("extra"))
    )


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (data, method) in members.items():
            package.writestr(name, data, method)
    return buffer.getvalue()


def build_uncompressed_record(url, body):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri:\r\n {url}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    packages = archives.write_archives(
        pages(spark, PAGES), str(tmp_path), CAPTURE_TIME, package_bytes=20_000
    )
    files = list((tmp_path / "packages").iterdir())
    assert len(files) > 5 and all(
        zipfile.ZipFile(file).testzip() is None for file in files
    )
    warc_bytes = b"".join(
        gzip.decompress(zipfile.ZipFile(file).read("archive/data.warc.gz"))
        for file in files
    )
    assert warc_bytes.count(COMMON.encode()) == 1 and warc_bytes.count(
        b"WARC-Date: 2024-05-06T07:08:09Z"
    ) == len(PAGES)
    (tmp_path / "packages" / "left-by-a-lost-executor.zip").write_bytes(b"half a file")

    ranges = archives.list_record_ranges(packages)
    actual = archives.resolve_revisits(archives.read_records(ranges, range_bytes=5000))
    expected = Counter(
        (n, (html or "").encode(), 3 if html == COMMON and n != 3 else None)
        for n, _, html in PAGES
    )
    expected.update({(402, TRICKY.encode(), None): -1, (402, TRICKY.encode(), 402): 1})
    assert row_multiset(actual, "page_id", "payload", "original_page_id") == expected
    assert len(row_multiset(actual, "record_id")) == len(PAGES)

    selected = ranges.where(
        col("url").isin("https://example.com/7", "https://example.com/%C3%BC")
    )
    assert row_multiset(archives.read_records(selected), "page_id", "record_type") == {
        (7, "response"): 1,
        (None, "revisit"): 1,
    }


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_central_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    members = {
        "a": (b"12", zips.STORED),
        "ü/b": (b"x" * 300, zips.STORED),
        "empty": (b"", zips.DEFLATED),
    }
    members["large"] = (generate_text(1, 99).encode() * 9000, zips.DEFLATED)
    content = build_zip(
        members,
        comment=b"a comment with PK\x05\x06 and more than enough bytes after it",
    )
    assert (zips.ZIP64_END.signature in content) == zip64
    if zip64:
        end = (
            content.index(zips.ZIP64_LOCATOR.signature) + zips.ZIP64_LOCATOR.layout.size
        )
        content = content[: end + 8] + b"\xff" * 12 + content[end + 20 :]
    file = pa.BufferReader(content)
    actual = {
        m.name: (zips.open_range(file, m.offset, m.length, m.method).read(), m.method)
        for m in zips.members(file)
    }
    assert actual == members


def test_reads_third_party_package_with_plain_compressed_and_unindexed_members(
    spark, tmp_path
):
    first, second, third, fourth = (
        build_uncompressed_record(f"urn:{n}", b"body %d" % n) for n in range(4)
    )
    entries = [
        {"offset": "0", "length": str(len(first))},
        {"offset": len(first), "length": len(second)},
    ]
    index = "!meta 0 {}\n" + "".join(
        f"key 2024 {json.dumps(entry | {'filename': 'a.warc'})}\n" for entry in entries
    )
    members = {
        "indexes/index.cdx.gz": (gzip.compress(index.encode()), zips.STORED),
        "archive/a.warc": (first + second, zips.STORED),
        "archive/b.warc.gz": (gzip.compress(third), zips.STORED),
        "archive/c.warc": (fourth, zips.DEFLATED),
    }
    (tmp_path / "other.wacz").write_bytes(build_zip(members))
    packages = spark.createDataFrame(
        [((tmp_path / "other.wacz").as_uri(),)] * 2 + [(None,)], "package string"
    )
    actual = archives.read_records(archives.list_record_ranges(packages))
    assert row_multiset(actual, "url", "payload", "page_id") == {
        (f"urn:{n}", b"body %d" % n, None): 1 for n in range(4)
    }


def test_truncated_input_raises():
    # These files are intentionally truncated.
    for content in (b"", build_zip({"a": (b"12345", zips.STORED)})[:-3]):
        with pytest.raises(ValueError, match="not a complete ZIP"):
            list(zips.members(pa.BufferReader(content)))
    with pytest.raises(ValueError, match="cut off"):
        list(
            parse_records(
                io.BytesIO(build_uncompressed_record("urn:1", b"a whole body")[:-8])
            )
        )


def test_empty_input(spark, tmp_path):
    packages = archives.write_archives(pages(spark, []), str(tmp_path), CAPTURE_TIME)
    assert (
        archives.resolve_revisits(
            archives.read_records(archives.list_record_ranges(packages))
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.archive_round_trip(spark, sample),
        run_sql(sample, ARCHIVE_ROUND_TRIP_SQL),
    )
