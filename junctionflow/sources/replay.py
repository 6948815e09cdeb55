"""Replay an archived topic as a stream, one arrival-time interval at a time."""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from junctionflow.config import TIME_ZONE
from junctionflow.functions.clock import DAY, local_interval_index
from junctionflow.schemas import MESSAGES
from junctionflow.sources.files import Location
from junctionflow.sources.scratch import create_scratch_folder


class MessageReplay:
    """Replays archived messages through `stream` to simulate live ingestion.

    The archive is partitioned by local-time interval in a single pass. Each interval is then
    delivered by moving all of its files into the stream's source folder.
    """

    def __init__(
        self, messages: DataFrame, interval: timedelta = DAY, zone: str = TIME_ZONE
    ):
        self._spark = messages.sparkSession
        self._span = interval
        folder = create_scratch_folder(self._spark, "replay")
        self._waiting = f"{folder}/waiting"
        self._delivered = f"{folder}/delivered"
        indexed_df = messages.withColumn(
            "span", local_interval_index("msg_time", interval, zone)
        )
        indexed_df.write.partitionBy("span").parquet(self._waiting)
        Location(self._spark, self._delivered).make_folder()
        reader = self._spark.readStream.schema(MESSAGES.ddl).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._delivered)

    def deliver(self) -> Iterator[datetime]:
        """Deliver the intervals in order, yielding each one's local start time after delivery."""
        names = Location(self._spark, self._waiting).children()
        indices = [
            name.removeprefix("span=") for name in names if name.startswith("span=")
        ]
        for index in sorted(map(int, indices)):
            staged_partition = Location(self._spark, f"{self._waiting}/span={index}")
            staged_partition.move_to(
                Location(self._spark, f"{self._delivered}/{index}")
            )
            yield datetime(1970, 1, 1) + index * self._span

    def feed(self, query: StreamingQuery) -> None:
        """Feed a running query one micro-batch per interval, then stop it."""
        try:
            for batch_index, _ in enumerate(self.deliver()):
                # processAllAvailable can return early if a file listing began before the delivery.
                while _count_completed_batches(query) <= batch_index:
                    query.processAllAvailable()
        finally:
            query.stop()


def _count_completed_batches(query: StreamingQuery) -> int:
    progress = query.lastProgress
    offset = progress and json.loads(progress.json)["sources"][0]["endOffset"]
    return offset["logOffset"] + 1 if offset else 0
