"""Start streaming queries and await their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from junctionflow.config import EVENT_TRIGGER
from junctionflow.functions.clock import to_interval_string
from junctionflow.sources.scratch import is_local_mode

_POLL_SECONDS = 1
_QUERY_START_LOCK = Lock()
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Batch(NamedTuple):
    """A micro-batch ID that is stable across replays but changes with a new checkpoint."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}_{self.number}"


def parse_batch_number(name: Column) -> Column:
    """Extract the zero-based batch number from the string form of a `Batch`."""
    return F.substring_index(name, "_", -1).cast("int")


type Sink = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Runner:
    """Starts queries, each with its own checkpoint under `checkpoints`.

    A `live` query runs until it is stopped. Otherwise it processes the available data and exits,
    which suits a backlog or a scheduled run. Either mode can resume from the other's checkpoints.
    """

    checkpoints: str
    live: bool = False

    def start(
        self, name: str, writer: DataStreamWriter, every: timedelta = EVENT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the query `name`. In live mode, `every` is the trigger interval."""
        trigger = (
            {"processingTime": to_interval_string(every)}
            if self.live
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.checkpoints}/{name}")
        return writer.trigger(**trigger).start()

    def start_batches(
        self,
        name: str,
        stream: DataFrame,
        sink: Sink,
        mode: str = "append",
        every: timedelta = EVENT_TRIGGER,
    ) -> StreamingQuery:
        """Start a `foreachBatch` query that calls `sink`. A batch may be replayed after a crash."""

        def write_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            sink(batch_df, Batch(query_id, batch_number))

        with _QUERY_START_LOCK, _use_state_store_defaults(stream.sparkSession):
            return self.start(
                name,
                stream.writeStream.outputMode(mode).foreachBatch(write_batch),
                every,
            )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set local or cluster defaults for the settings that a new checkpoint locks in.

    By default, Spark keeps state on the executor heaps in 200 partitions. On a cluster a large
    backlog exhausts the heaps, and in local mode that many partitions add overhead. Settings
    already configured on the session are not overridden.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        defaults = {_SHUFFLE_PARTITIONS_KEY: cores}
    else:
        defaults = {
            _SHUFFLE_PARTITIONS_KEY: max(cores, 200),
            _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
