"""Increase parallelism for inputs that are small on disk but expensive to parse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Spark's file splits are at least a few megabytes. Finer partitioning is not worth the overhead.
_MAX_TASKS_PER_SPLIT = 8


def spread(
    df: DataFrame, keys: Iterable[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by the unique `keys` if the input splits would leave most cores idle.

    Large inputs already have enough splits and are not shuffled. A stream's size is unknown, so it
    is estimated from `sized_like`, a batch read of the same files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    if not 0 < 2 * num_splits < num_cores:
        return df
    return df.repartition(min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT), *keys)
