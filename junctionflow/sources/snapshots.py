"""Snapshot tables that each batch overwrites in full, such as per-sensor state."""

import json
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.schemas import TableSpec
from junctionflow.sources.files import Location

_VERSION_MARKER_PREFIX = "_version."


class _Version(NamedTuple):
    number: int
    batch: str


class SnapshotTable:
    """A double-buffered table whose versions become visible once their commit marker is written.

    Writes alternate between two folders, so the version being read is never the one being written,
    a crash leaves the previous version intact, and storage is at most twice the table size.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self._spark, self._spec = spark, spec
        self._path = f"{root}/{spec.name}"

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        latest = self._newest()
        folders = [self._folder(latest.number)] if latest else []
        return self._spark.read.schema(self._spec.ddl).parquet(*folders)

    def last_batch(self) -> str | None:
        """Return the batch that committed the latest version, if any."""
        latest = self._newest()
        return latest.batch if latest else None

    def includes(self, batch: str) -> bool:
        """Return whether `batch` committed the latest version, meaning it is being replayed."""
        return self.last_batch() == batch

    def replace(
        self, df: DataFrame, batch: str, partitions: Sequence[str] = ()
    ) -> None:
        """Commit `df` as the next version. It may safely be derived from `read`."""
        latest = self._newest()
        version = latest.number + 1 if latest else 0
        writer = df.select(*self._spec.columns).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self._folder(version), "overwrite", list(partitions) or None)
        Location(
            self._spark,
            f"{self._folder(version)}/{_VERSION_MARKER_PREFIX}{version}.{batch}",
        ).create_text("")

    def _folder(self, version: int) -> str:
        return f"{self._path}/{'odd' if version % 2 else 'even'}"

    def _newest(self) -> _Version | None:
        markers = [
            name.removeprefix(_VERSION_MARKER_PREFIX).split(".", 1)
            for parity in (0, 1)
            for name in Location(self._spark, self._folder(parity)).children()
            if name.startswith(_VERSION_MARKER_PREFIX)
        ]
        return max(
            (_Version(int(version), batch) for version, batch in markers), default=None
        )


class JsonSnapshot(SnapshotTable):
    """A snapshot of a single small JSON value, replaced atomically."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        super().__init__(spark, root, TableSpec(name, {"note": "string"}))

    def value(self) -> Any:
        """Return the latest committed value, or None if nothing has been committed."""
        return (
            None if self.last_batch() is None else json.loads(self.read().first().note)
        )

    def replace_value(self, value: Any, batch: str) -> None:
        single_row_df = self._spark.range(1, numPartitions=1)
        self.replace(single_row_df.withColumn("note", F.lit(json.dumps(value))), batch)
