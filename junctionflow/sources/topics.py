"""Message topics backed by Kafka, or by folders when no broker is available.

Both backends use the `schemas.MESSAGES` schema. Kafka requires Spark's `spark-sql-kafka-0-10`
package on the classpath.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from junctionflow.schemas import MESSAGES
from junctionflow.sources.files import Location

# Maps Kafka source columns to their names in the message schema.
_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_time",
}

# Sized so that one core can decode a task's messages in a few seconds.
_MESSAGES_PER_TASK = 250_000


class Broker(Protocol):
    """Interface for publishing and subscribing to message topics."""

    def subscribe(
        self, topic: str, checkpoints: str, from_latest: bool = True
    ) -> DataFrame:
        """Read a topic as a stream, without failing if messages have expired.

        `from_latest` skips messages already present when a job first starts with these checkpoints.
        """

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Append a batch of messages to a topic."""

    def publisher(self, messages: DataFrame, topic: str) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of messages to a topic."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster, with at-least-once publishing.

    Hot topic partitions are split across tasks, so skew from one sensor cannot stall a batch.
    `options` are passed to the connector and override the defaults. Use them for `kafka.*` client
    settings, or for `maxOffsetsPerTrigger` to rate-limit a backlog.
    """

    spark: SparkSession
    servers: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, topic: str, checkpoints: str, from_latest: bool = True
    ) -> DataFrame:
        reader_options = self._settings(
            subscribe=topic,
            startingOffsets="latest" if from_latest else "earliest",
            failOnDataLoss="false",
            maxRecordsPerPartition=str(_MESSAGES_PER_TASK),
        )
        records = self.spark.readStream.format("kafka").options(**reader_options).load()
        return records.withColumnsRenamed(_KAFKA_COLUMNS).select(*MESSAGES.columns)

    def publish(self, messages: DataFrame, topic: str) -> None:
        writer = _to_kafka_records(messages).write.format("kafka").mode("append")
        writer.options(**self._settings(topic=topic)).save()

    def publisher(self, messages: DataFrame, topic: str) -> DataStreamWriter:
        writer = _to_kafka_records(messages).writeStream.format("kafka")
        return writer.options(**self._settings(topic=topic))

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores each topic as Parquet files under `<root>/<topic>/`.

    Messages retain the partition, offset and timestamp assigned by their publisher. A topic must
    be written either in batches or by a single stream, not both.
    """

    spark: SparkSession
    root: str

    def subscribe(
        self, topic: str, checkpoints: str, from_latest: bool = True
    ) -> DataFrame:
        Location(self.spark, self._folder(topic)).make_folder()
        reader = self.spark.readStream.schema(MESSAGES.ddl).option(
            "ignoreMissingFiles", "true"
        )
        messages = reader.parquet(self._folder(topic))
        if not from_latest:
            return messages
        offsets_json = F.lit(self._ends_at_first_start(topic, checkpoints))
        initial_offsets = F.from_json(offsets_json, "map<string,bigint>")
        initial_offset = F.try_element_at(
            initial_offsets, F.col("msg_partition").cast("string")
        )
        return messages.filter(
            initial_offset.isNull() | (F.col("msg_offset") > initial_offset)
        )

    def publish(self, messages: DataFrame, topic: str) -> None:
        messages.select(*MESSAGES.columns).write.parquet(
            self._folder(topic), mode="append"
        )

    def publisher(self, messages: DataFrame, topic: str) -> DataStreamWriter:
        writer = messages.select(*MESSAGES.columns).writeStream.format("parquet")
        return writer.option("path", self._folder(topic))

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in a topic."""
        return self.spark.read.schema(MESSAGES.ddl).parquet(self._folder(topic))

    def _folder(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def _ends_at_first_start(self, topic: str, checkpoints: str) -> str:
        """Return each partition's latest offset at first startup, as JSON.

        The offsets are persisted so that restarts do not skip any further messages.
        """
        offsets_file = Location(self.spark, f"{checkpoints}/{topic}.start.json")
        if not offsets_file.exists():
            df = (
                self.read(topic)
                .groupBy("msg_partition")
                .agg(F.max("msg_offset").alias("end"))
            )
            offset_map = F.map_from_entries(
                F.collect_list(F.struct("msg_partition", "end"))
            )
            offsets_file.create_text(df.agg(F.to_json(offset_map)).first()[0])
        return offsets_file.read_text()
