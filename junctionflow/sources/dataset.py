"""Reader for a folder of plain Parquet tables, such as a dump of the database and raw topic."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from junctionflow.config import TIME_ZONE
from junctionflow.distributed.balancing import spread
from junctionflow.functions.clock import within_days
from junctionflow.schemas import EXPORT_LINES, MESSAGES, ORIGIN_FIELDS, TableSpec
from junctionflow.sources.history import History

_PORTION_BYTES_PER_CORE = 128 * 2**20


@dataclass(frozen=True)
class Dataset(History):
    """Tables stored at `<folder>/<name>.parquet`, each a single file or a folder of files."""

    spark: SparkSession
    folder: str
    zone: str = TIME_ZONE

    def read(
        self,
        table: TableSpec,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )
        if first_day is None and last_day is None:
            return df
        return df.filter(within_days(table.time_column, first_day, last_day, self.zone))

    def stream(self, table: TableSpec, in_portions: bool = True) -> DataFrame:
        """Read a table as a file stream that processes each file once.

        With `in_portions`, a backlog is split into micro-batches sized for the cluster, so a
        failure replays only one. Files are not ordered by event time, so jobs that need that
        ordering must do their own batching.
        """
        reader = self.spark.readStream.schema(table.ddl)
        if in_portions:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", cores * _PORTION_BYTES_PER_CORE
            )
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    def messages(self) -> DataFrame:
        """Read archived messages with enough partitions to decode them on all cores."""
        return spread(self.read(MESSAGES), ORIGIN_FIELDS)

    def message_stream(self) -> DataFrame:
        """Stream archived messages with enough partitions to decode them on all cores."""
        return spread(
            self.stream(MESSAGES), ORIGIN_FIELDS, sized_like=self.read(MESSAGES)
        )

    def export_lines(self) -> DataFrame:
        """Read historical CSV export lines with enough partitions to parse them on all cores."""
        return spread(self.read(EXPORT_LINES), ["file_path", "line_no"])
