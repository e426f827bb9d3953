"""Utilities for Python tasks: code distribution, memory management and file access on shared storage."""

from __future__ import annotations

import io
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import new_scratch_path
from feedgauge.sources.folders import Folder

PACKAGE_NAME = __name__.partition(".")[0]

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those that join later."""
    if spark.sparkContext not in _contexts_with_library:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(PACKAGE_NAME), PACKAGE_NAME)
        folder = Folder(spark, new_scratch_path(spark, "code"))
        spark.sparkContext.addPyFile(
            folder.put(f"{PACKAGE_NAME}-{uuid.uuid4().hex}.zip", buffer.getvalue())
        )
        _contexts_with_library.add(spark.sparkContext)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BATCH_BYTES``, unless a size is already configured.

    An executor holds several off-heap copies of each batch, and 10,000 documents take tens of megabytes.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


@contextmanager
def lean_memory() -> Iterator[None]:
    """Use the system allocator so Arrow and NumPy can reuse each other's freed memory, and release it on exit.

    Spark reuses its Python workers, so each would otherwise retain the peak memory of the tasks it has run.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


def _run_task(task: Callable[[Batches], Batches], batches: Batches) -> Batches:
    with lean_memory():
        yield from task(batches)


def map_batches(
    df: DataFrame, task: Callable[..., Batches], schema: str, **kwargs: object
) -> DataFrame:
    """Run ``task(batches, **kwargs)`` on the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(_run_task, partial(task, **kwargs)), schema)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def create_unique_file(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file unique to this task attempt and return its name and output stream.

    A task emits the name once the file is complete, and Spark commits the output of successful attempts as a
    manifest. Readers use the manifest, so they never see orphaned files from a lost executor.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, fs.open_output_stream(
        posixpath.join(folder, name), compression=None, buffer_size=1 << 20
    )
