"""Working space under `spark.checkpoint.dir`, which outlives any single executor."""

import re
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from junctionflow.sources.files import Location


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in a single JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="junctionflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that lasts until the application exits."""
    folder = f"{_get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    Location(spark, folder).make_temporary_folder()
    return folder


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether a path is inside this application's scratch storage."""
    root = spark.sparkContext.getCheckpointDir()
    return root is not None and str(Location(spark, path)).startswith(
        f"{Location(spark, root)}/"
    )


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back, truncating its lineage.

    Downstream queries benefit from column pruning and are planned with accurate size statistics.
    The data lasts as long as `folder`, which defaults to a new scratch folder.
    """
    path = f"{folder or create_scratch_folder(rows.sparkSession, 'table')}/rows-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def split[V](
    rows: DataFrame, partition_key: Column, values: Iterable[V]
) -> dict[V, DataFrame]:
    """Materialize rows partitioned by a numeric or date key and return one DataFrame per value."""
    path = f"{create_scratch_folder(rows.sparkSession, 'slices')}/rows"
    rebalanced_df = rows.withColumn("slice", partition_key).hint("rebalance", "slice")
    rebalanced_df.write.partitionBy("slice").parquet(path)
    reader = rows.sparkSession.read.schema(rows.schema)
    return {value: reader.parquet(f"{path}/slice={value}") for value in values}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `materialize`, but preserve partitioning and ordering."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
