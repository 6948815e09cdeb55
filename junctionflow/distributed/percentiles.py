"""Exact nearest-rank percentiles: the p-th is the value at ascending rank ceil(p * n / 100)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value: Column | str
) -> DataFrame:
    """Add cumulative `rank` and group `total` to a histogram with counts in `readings`.

    Intended for low-cardinality values. A stored speed has fewer than 200,000 possible values,
    which bounds the rows per key regardless of the number of readings.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "rank": F.sum("readings").over(running_frame),
            "total": F.sum("readings").over(full_frame),
        }
    )


def percentile(value: Column, percent: int) -> Column:
    """Return a percentile aggregate over rows that have `rank` and group `total` columns."""
    return F.min(F.when(F.col("rank") * 100 >= F.col("total") * percent, value))
