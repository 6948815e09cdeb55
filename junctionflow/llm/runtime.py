"""Spark helpers for the corpus operators: running code on executors and materializing tables."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from junctionflow.sources.files import Location
from junctionflow.sources.scratch import materialize, create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]

_ARCHIVE_NAME = "junctionflow-workers.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHUNK_BYTES = 2**20

_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable by the executors' Python workers, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        is_shipped = any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if is_shipped or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as zf:
            for source in sorted(package_dir.rglob("*.py")):
                zf.write(source, source.relative_to(package_dir.parent))
        archive = Location(
            spark, f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
        )
        archive.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(archive))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship the library to the executors and apply `func` with `mapInArrow`."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Ship the library and apply `func` with `applyInArrow`. The caller must bound group sizes."""
    ship_library(rows.sparkSession)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    return rows.groupBy(*keys).applyInArrow(apply_to_group, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    text_column: str,
    return_type: str,
) -> Column:
    """Apply `func` to `text_column` as an Arrow UDF, in chunks of about 1 MiB of whole texts."""
    ship_library(spark)

    @F.arrow_udf(return_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic, or Spark inlines and recomputes it in each filter on its result.
    return apply_to_texts.asNondeterministic()(to_utf8_bytes(text_column))


def to_utf8_bytes(text_column: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text_column, F.lit("")).cast("binary")


def chunk_slices(values: pa.Array, size: int = _CHUNK_BYTES) -> list[slice]:
    """Return slices of about `size` bytes over a string or binary array, to bound worker memory."""
    chunk_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
        // size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def chunk_batches(batches: Batches, column: str, size: int = _CHUNK_BYTES) -> Batches:
    """Split batches into chunks that each hold about `size` bytes of `column`."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in chunk_slices(batch[column], size)
            if batch.num_rows
        )


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` to shared storage and read them back, cleaning up their shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, folder)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a version of `stored` whose tables are deleted when the context exits."""
    with Location(
        spark, create_scratch_folder(spark, "tables")
    ).working_folder() as folder:
        yield partial(stored, folder=folder)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes, not at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
