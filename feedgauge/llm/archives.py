"""Web archives packaged as ZIP files, laid out like WACZ: WARC files in ``archive/`` and indexes in ``indexes/``.

Packages are read in place, without extraction, in two distributed steps. The first parses each package's central
directory and index into a DataFrame of byte ranges, which can be filtered or joined. The second reads only those
ranges, so a large package is split across many tasks and fetching a single record takes a single read.
"""

from __future__ import annotations

import gzip
import json
import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from feedgauge.cluster import Spill, salted_join
from feedgauge.llm import zips
from feedgauge.llm.arrays import SLICE_BYTES
from feedgauge.llm.tasks import Batches, map_batches, create_unique_file, open_file
from feedgauge.llm.warc import REVISIT, Capture, Record, index_entries, parse_records
from feedgauge.sources.folders import Folder

MIN_REVISIT_BYTES = 100

# Roll over to a new package at this size. Its index is sorted in memory, which takes at most about this much again.
PACKAGE_BYTES = 128 << 20

# Input split size: records that start in the same split of a package are read by the same task.
RANGE_BYTES = 16 << 20

GZIP_LEVEL = 1
ROWS_PER_BATCH = 1000
WARC_SUFFIXES = (".warc", ".warc.gz")
INDEX_SUFFIXES = (".cdxj", ".cdxj.gz", ".cdx", ".cdx.gz")

_RANGE_SCHEMA = pa.schema(
    {"package": pa.string(), "member": pa.string(), "method": pa.int32()}
    | {"offset": pa.int64(), "length": pa.int64(), "url": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(Record._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, ROWS_PER_BATCH))
            )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _fill_package(
    package: zipfile.ZipFile, rows: Iterable[tuple], date: datetime, package_bytes: int
) -> int:
    """Write rows until the package reaches ``package_bytes``, and return the number of records written."""
    warc_path = "archive/data.warc.gz"
    index_path = "indexes/index.cdxj"
    index_lines = []
    offset = 0
    with package.open(warc_path, "w", force_zip64=True) as member:
        for *fields, duplicate_index in rows:
            capture = Capture(*fields)
            length = member.write(
                gzip.compress(
                    capture.record(date, duplicate_index), GZIP_LEVEL, mtime=0
                )
            )
            index_lines.append(
                capture.index_line(date, posixpath.basename(warc_path), offset, length)
            )
            offset += length
            if offset >= package_bytes:
                break
    package.writestr(
        index_path, "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED, GZIP_LEVEL
    )
    resources = [
        {"name": posixpath.basename(path), "path": path}
        for path in (warc_path, index_path)
    ]
    package.writestr(
        "datapackage.json",
        json.dumps({"profile": "data-package", "resources": resources}),
    )
    return len(index_lines)


def _write_packages(
    batches: Batches, folder: str, date: datetime, package_bytes: int
) -> Batches:
    rows = _rows(batches)
    for first_row in rows:
        name, stream = create_unique_file(folder, ".zip")
        with stream, zipfile.ZipFile(stream, "w") as package:
            record_count = _fill_package(
                package, chain([first_row], rows), date, package_bytes
            )
        yield pa.record_batch({"name": [name], "records": [record_count]})


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``Capture`` fields and its zero-based index among rows with the same ID and payload."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    key = struct(
        col("page_id").cast("long").alias("page_id"), sha2(payload, 256).alias("digest")
    )
    keyed_pages = pages.select(key.alias("key"), "url", payload.alias("payload"))
    is_large = F.length("payload") >= min_revisit_bytes
    digests = Spill(
        keyed_pages.where(is_large).select("key", "key.digest").distinct()
    ).rows
    digest_groups = digests.groupBy("digest").agg(
        F.min("key.page_id").alias("original"), count("*").alias("pages")
    )
    originals = salted_join(
        digests, digest_groups.where(col("pages") > 1), "digest", spread_by="key"
    )

    duplicate_index = row_number().over(Window.partitionBy("key").orderBy("url")) - 1
    captures = keyed_pages.join(
        originals.select("key", "original").hint("merge"), "key", "left"
    ).withColumns(
        {"original": coalesce("original", "key.page_id"), "repeat": duplicate_index}
    )
    is_original = col("key.page_id").eqNullSafe(col("original")) & (col("repeat") == 0)
    stored_payload = when(is_original | ~is_large, col("payload")).alias("payload")
    return captures.select(
        "key.page_id",
        "url",
        "key.digest",
        F.length("payload"),
        "original",
        stored_payload,
        "repeat",
    )


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new location, and return the packages.

    Payloads of at least ``min_revisit_bytes`` are deduplicated across packages: the page with the smallest ID becomes
    a response record and the others become revisit records that refer to it. ``captured_at`` is in UTC.

    Null ``html`` is written as an empty payload and a missing URL as ``about:blank``. Invalid URI characters are
    percent-encoded. Null page IDs sort last, and a duplicate row is a revisit of its first occurrence. A page is never
    split across records, even if it exceeds ``package_bytes``. Other columns are ignored. Empty input writes no packages.
    """
    folder = Folder(pages.sparkSession, f"{location}/packages").uri()
    captures = _build_captures(pages, min_revisit_bytes)
    schema = "name string, records long"
    manifest = map_batches(
        captures,
        _write_packages,
        schema,
        folder=folder,
        date=captured_at,
        package_bytes=package_bytes,
    )
    manifest.write.parquet(f"{location}/manifest")
    return list_committed_packages(pages.sparkSession, location)


def list_committed_packages(spark: SparkSession, location: str) -> DataFrame:
    """Return the URI of each ``package`` that ``write_archives`` committed at ``location``."""
    folder = Folder(spark, f"{location}/packages").uri()
    return spark.read.parquet(f"{location}/manifest").select(
        concat(lit(f"{folder}/"), "name").alias("package")
    )


def _open(file: pa.NativeFile, member: zips.Member) -> BinaryIO:
    stream = zips.open_range(file, member.offset, member.length, member.method)
    return gzip.open(stream) if member.name.endswith(".gz") else stream


def _iter_package_ranges(package: str) -> Iterator[tuple]:
    with open_file(package) as file:
        members = list(zips.members(file))
        warcs = [member for member in members if member.name.endswith(WARC_SUFFIXES)]
        seekable_warcs = {
            posixpath.basename(warc.name): warc
            for warc in warcs
            if warc.method == zips.STORED
        }
        indexed_warcs = set()
        for index in (
            member for member in members if member.name.endswith(INDEX_SUFFIXES)
        ):
            for entry in index_entries(_open(file, index)):
                if warc := seekable_warcs.get(posixpath.basename(entry["filename"])):
                    offset, length = int(entry["offset"]), int(entry["length"])
                    if offset < 0 or offset + length > warc.length:
                        raise ValueError(
                            f"{package}: {index.name} points outside {warc.name}"
                        )
                    indexed_warcs.add(warc)
                    yield package, warc.name, warc.method, warc.offset + offset, length, entry.get(
                        "url"
                    )
        yield from (
            (package, *warc, None) for warc in warcs if warc not in indexed_warcs
        )


def _index_packages(batches: Batches) -> Batches:
    ranges = chain.from_iterable(
        _iter_package_ranges(package) for (package,) in _rows(batches)
    )
    while rows := list(islice(ranges, ROWS_PER_BATCH)):
        yield _to_record_batch(rows, _RANGE_SCHEMA)


def list_record_ranges(packages: DataFrame) -> DataFrame:
    """List the record byte ranges of each ``package``: ``member``, ZIP ``method``, ``offset``, ``length`` and ``url``.

    A WARC file that is not indexed, or that is compressed at the ZIP level, is a single range with a null ``url``.
    Null and duplicate packages are skipped, and a corrupt package fails the job.
    """
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_packages = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    schema = "package string, member string, method int, offset long, length long, url string"
    return map_batches(distinct_packages, _index_packages, schema)


def _merge_adjacent_ranges(ranges: Iterable[zips.Member]) -> Iterator[zips.Member]:
    """Merge contiguous byte ranges of the same member. The input must be sorted by offset."""
    merged_range = None
    for byte_range in ranges:
        if merged_range and (
            merged_range.name,
            merged_range.offset + merged_range.length,
        ) == (byte_range.name, byte_range.offset):
            merged_range = merged_range._replace(
                length=merged_range.length + byte_range.length
            )
        else:
            if merged_range:
                yield merged_range
            merged_range = byte_range
    if merged_range:
        yield merged_range


def _read_ranges(batches: Batches) -> Batches:
    records, batch_bytes = [], 0
    for package, rows in groupby(_rows(batches), key=lambda row: row[0]):
        with open_file(package) as file:
            for byte_range in _merge_adjacent_ranges(
                zips.Member(*row[1:]) for row in rows
            ):
                for record in parse_records(_open(file, byte_range)):
                    records.append(record)
                    batch_bytes += len(record.payload or b"")
                    if batch_bytes >= SLICE_BYTES or len(records) == ROWS_PER_BATCH:
                        yield _to_record_batch(records, _RECORD_SCHEMA)
                        records, batch_bytes = [], 0
    if records:
        yield _to_record_batch(records, _RECORD_SCHEMA)


def read_records(ranges: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records for any subset of ``list_record_ranges`` rows, with one column per ``warc.Record`` field."""
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each small row represents a much larger read, so adaptive query execution must not coalesce these partitions.
    partitioned_ranges = ranges.select(
        "package", "member", "method", "offset", "length"
    ).repartition(num_partitions, "package", floor(col("offset") / range_bytes))
    schema = "page_id long, url string, record_type string, record_id string, refers_to string, payload binary"
    return map_batches(
        partitioned_ranges.sortWithinPartitions("package", "offset"),
        _read_ranges,
        schema,
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Iterable[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``inherited_cols`` and ``original_page_id`` from the record it refers to.

    These columns are null if that record is not in ``records``. Any number of revisits may refer to the same record.
    """
    records = Spill(records).rows
    inherited_cols = list(inherited_cols)
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    originals = records.where(~is_revisit)
    targets = originals.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *inherited_cols,
    ).dropDuplicates(["refers_to"])
    revisits = salted_join(
        records.where(is_revisit).drop(*inherited_cols),
        targets,
        "refers_to",
        "record_id",
        how="left",
    )
    return originals.unionByName(revisits, allowMissingColumns=True)
