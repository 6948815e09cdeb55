"""Window functions that stay parallel when keys are skewed.

`Window.partitionBy("sensor_id")` sends a hot key's entire history to one task. This module splits
such keys into slices of consecutive rows. The window runs within each slice, and the state carried
over from other slices (their sum, min, max or last value) is joined in from a table with one row
per slice. Slice boundaries affect only load balancing, never the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from junctionflow.functions.clock import JSON_TIMESTAMP_OPTIONS
from junctionflow.sources.scratch import checkpoint

# A key is split if it exceeds one task's share of the rows. Capping tasks limits the number of
# boundaries (16,384), and so the size of the only broadcast table (at most two rows per boundary).
_MAX_TASKS = 4096
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32

# Minimum rows per task when planning more than one task per core.
_ROWS_PER_TASK = 20_000

_SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window aggregate over rows with the same key.

    Created by `previous_non_null`, `aggregate_preceding` and `aggregate_all`.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    last_row: int

    def over(self, value: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.aggregate(value).over(frame)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


_SLICE_COMBINERS = {
    _last_non_null: F.coalesce,
    F.sum: _null_safe_add,
    F.max: F.greatest,
    F.min: F.least,
}


def previous_non_null(value: Column) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return Scan(_last_non_null, value, -1)


def aggregate_preceding(aggregate: Callable[[Column], Column], value: Column) -> Scan:
    """Apply `F.sum`, `F.min` or `F.max` over the preceding rows; null if there are none."""
    return Scan(aggregate, value, -1)


def aggregate_all(aggregate: Callable[[Column], Column], value: Column) -> Scan:
    """Apply `F.sum`, `F.min` or `F.max` over all rows with the same key."""
    return Scan(aggregate, value, Window.unboundedFollowing)


def position() -> Scan:
    """Return a scan for the 1-based row number within each key."""
    return Scan(F.sum, F.lit(1), Window.currentRow)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries as a sorted constant array, with a predicate matching the split keys."""

    size: int
    places: Column
    concern_row: Column


class SlicedOrdering:
    """Ascending per-key ordering that splits keys too large for one task into slices.

    Computing boundaries reads the key and sort columns of `rows` twice, so materialize expensive
    inputs first. End `order_by` with a unique column: tied rows are never split across slices.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._place = F.struct(*keys, *order_by)
        self._key_hash = F.xxhash64(F.lit(0), *keys)
        self._cuts = self._find_cuts(rows.select(*keys, *order_by))

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add a column for each scan. The result may be filtered and scanned again."""
        if self._keys and not self._cuts.size:
            key_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return rows.withColumns(
                {name: s.over(s.value, key_window) for name, s in scans.items()}
            )

        # The input is read twice below, so checkpoint to avoid recomputing an earlier scan.
        rows = (
            checkpoint(rows)
            if _SLICE in rows.columns
            else self._with_slice_number(rows)
        )
        slice_window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        merged_cols = {}
        for name, scan in scans.items():
            local = F.col(name)
            carried = F.col("_carried")[name]
            if scan.last_row == Window.unboundedFollowing:
                merged_cols[name] = F.coalesce(carried, local)
            else:
                merged_cols[name] = _SLICE_COMBINERS[scan.aggregate](local, carried)
        return (
            rows.withColumns(
                {name: s.over(s.value, slice_window) for name, s in scans.items()}
            )
            .join(
                F.broadcast(self._carried(rows, scans)),
                F.struct(*self._keys, _SLICE) == F.col("_into"),
                "left",
            )
            .withColumns(merged_cols)
            .drop("_into", "_carried")
        )

    def _find_cuts(self, df: DataFrame) -> _SliceBoundaries:
        """Compute evenly spaced slice boundaries for the hot keys in a bounded sample."""
        spark = df.sparkSession
        num_rows = max(df.count(), 1)
        target_tasks = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            num_rows // _ROWS_PER_TASK,
        )
        num_tasks = min(
            max(target_tasks, spark.sparkContext.defaultParallelism, 4), _MAX_TASKS
        )
        num_slices = num_tasks * _SLICES_PER_TASK

        sample_size = min(num_rows, num_slices * _SAMPLES_PER_SLICE)
        stride = math.ceil(sample_size / num_slices)
        key_window = Window.partitionBy(self._key_hash)
        num_boundaries, boundaries_json, hot_key_hashes = (
            df.sample(sample_size / num_rows, seed=0)
            .withColumns(
                {
                    "_number": F.row_number().over(key_window.orderBy(*self._order)),
                    "_probes": F.count("*").over(key_window),
                }
            )
            .filter(
                (F.col("_probes") * num_tasks > sample_size)
                & (F.col("_number") % stride == 0)
            )
            .agg(
                F.count("*"),
                F.to_json(
                    F.sort_array(F.collect_list(self._place)), JSON_TIMESTAMP_OPTIONS
                ),
                F.collect_set(self._key_hash),
            )
            .first()
        )
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(df.schema), JSON_TIMESTAMP_OPTIONS
        )
        return _SliceBoundaries(
            num_boundaries, boundaries, self._key_hash.isin(hot_key_hashes)
        )

    def _with_slice_number(self, rows: DataFrame) -> DataFrame:
        """Count the boundaries at or before each row by binary search; null for unsplit keys."""
        rows = rows.withColumn(_SLICE, F.when(self._cuts.concern_row, 0))
        slice_number = F.col(_SLICE)
        for bit in reversed(range(self._cuts.size.bit_length())):
            candidate = slice_number + (1 << bit)
            can_advance = F.get(self._cuts.places, candidate - 1) <= self._place
            rows = rows.withColumn(
                _SLICE, F.when(can_advance, candidate).otherwise(slice_number)
            )
        # explode stops the optimizer inlining the steps, each of which would triple the expression.
        return rows.withColumn(_SLICE, F.explode(F.array(slice_number)))

    def _carried(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute the state each slice of a split key carries over from the key's other slices."""

        def aggregate_slice(scan: Scan) -> Column:
            if scan.aggregate is _last_non_null:
                return F.max_by(
                    scan.value, F.when(scan.value.isNotNull(), F.struct(*self._order))
                )
            return scan.aggregate(scan.value)

        def combine_slices(name: str, scan: Scan) -> Column:
            window = Window.partitionBy(*self._keys or [F.lit(0)]).orderBy(_SLICE)
            frame_end = -1 if scan.last_row == Window.currentRow else scan.last_row
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return scan.aggregate(F.col(name)).over(frame).alias(name)

        return (
            rows.filter(self._cuts.concern_row)
            .groupBy(_SLICE, *self._keys)
            .agg(*[aggregate_slice(scan).alias(name) for name, scan in scans.items()])
            .select(
                F.struct(*self._keys, _SLICE).alias("_into"),
                F.struct(*[combine_slices(*item) for item in scans.items()]).alias(
                    "_carried"
                ),
            )
        )


def add_scan_columns(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each scan, partitioned by `keys` and sorted ascending by `order_by`."""
    return SlicedOrdering(rows, keys, order_by).scan(rows, **scans).drop(_SLICE)
