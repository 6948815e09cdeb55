"""Process a micro-batch in chunks ordered by event time, recording progress after each chunk."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow.functions.clock import HOUR, floor_timestamp
from junctionflow.sources.scratch import cached, split
from junctionflow.sources.snapshots import SnapshotTable
from junctionflow.streaming.runner import Batch, Sink

_PORTION_ROWS_PER_CORE = 2_000_000


def make_time_ordered_sink(
    process_chunk: Callable[[DataFrame, str], None], state: SnapshotTable
) -> Sink:
    """Build a sink that processes chunks of whole hours, sized for the cluster, oldest first.

    `process_chunk` receives each chunk and its ID, and must finish by replacing `state` under that
    ID. The ID includes the chunk's last hour, so a replayed batch resumes after that hour.
    """

    def sink(rows: DataFrame, batch: Batch) -> None:
        hour = F.unix_seconds(floor_timestamp("event_time", HOUR))
        last_batch, _, last_hour = (state.last_batch() or "").partition("_until_")
        if last_batch == str(batch):
            rows = rows.filter(hour > int(last_hour))
        size = (
            rows.sparkSession.sparkContext.defaultParallelism * _PORTION_ROWS_PER_CORE
        )
        end_hours = _compute_chunk_boundaries(
            sorted(rows.groupBy(hour).count().collect()), size
        )
        if len(end_hours) > 1:
            chunks = split(rows, _find_chunk_end(hour, end_hours), end_hours)
        else:
            chunks = dict.fromkeys(end_hours, rows)
        for end_hour, chunk in chunks.items():
            with cached(chunk):
                process_chunk(chunk, f"{batch}_until_{end_hour}")

    return sink


def require_in_order(
    rows: DataFrame, last_seen: DataFrame, order_by: Sequence[str]
) -> None:
    """Raise ValueError if a row precedes its sensor's last seen row when sorted by `order_by`."""
    earliest = rows.groupBy("sensor_id").agg(F.min(F.struct(*order_by)).alias("first"))
    out_of_order = earliest.join(last_seen, "sensor_id").filter(
        F.col("first") < F.struct(*order_by)
    )
    if sensor := out_of_order.select("sensor_id").first():
        raise ValueError(
            f"the readings of {sensor.sensor_id} are not in order of event time"
        )


def _find_chunk_end(hour: Column, end_hours: list[int]) -> Column:
    """Binary search the sorted `end_hours` for the first value at or after `hour`."""
    if len(end_hours) == 1:
        return F.lit(end_hours[0])
    left = end_hours[: len(end_hours) // 2]
    right = end_hours[len(end_hours) // 2 :]
    left_branch = F.when(hour <= left[-1], _find_chunk_end(hour, left))
    return left_branch.otherwise(_find_chunk_end(hour, right))


def _compute_chunk_boundaries(
    hourly_counts: list[tuple[int, int]], size: int
) -> list[int]:
    """Return the last hour of each chunk. All chunks but the last have at least `size` rows."""
    end_hours, chunk_row_count = [], 0
    for hour, count in hourly_counts:
        chunk_row_count += count
        if chunk_row_count >= size or hour == hourly_counts[-1][0]:
            end_hours.append(hour)
            chunk_row_count = 0
    return end_hours
