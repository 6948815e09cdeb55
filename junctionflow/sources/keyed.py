"""A keyed table with atomic batch merges whose cost scales with the size of the batch."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.schemas import TableSpec
from junctionflow.sources.scratch import cached
from junctionflow.sources.snapshots import JsonSnapshot
from junctionflow.sources.tables import LogTable

type Combine = Callable[[DataFrame], DataFrame]


class _Part(NamedTuple):
    slot: str
    changes: int


def keep_latest_by(keys: Sequence[str]) -> Combine:
    """Return a combine function that deduplicates on `keys`, keeping the latest version."""

    def deduplicate(df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max_by(name, "version").alias(name) for name in df.drop(*keys).columns
        ]
        return df.groupBy(*keys).agg(*agg_exprs)

    return deduplicate


class KeyedTable:
    """A table that merges all its changes using `combine`, which must not move rows between days.

    Each batch adds one part to every affected day, compacting the day's most recent parts into it
    while they are at most twice its size. This keeps the number of parts low and the write
    amplification logarithmic. A part is written to an unused slot and becomes visible only once
    the manifest lists it, so a batch is applied either fully or not at all, even after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        combine: Combine,
        zone: str = TIME_ZONE,
    ):
        self.spec = spec
        self.zone = zone
        self._combine = combine
        versioned_spec = replace(spec, types={**spec.types, "version": "bigint"})
        self._slots = LogTable(spark, root, versioned_spec, zone)
        self._contents = JsonSnapshot(spark, root, f"{spec.name}.parts")

    def days(self) -> list[str]:
        """Return the days that contain data, as sorted ISO dates."""
        return sorted(self._parts()[1])

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct local days in a DataFrame with this table's schema."""
        return self._slots.days_of(df)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given days, or all by default. Only multi-part days are merged on read."""
        _, manifest = self._parts()
        selected_days = manifest.keys() if days is None else manifest.keys() & set(days)
        single_part_df = self._scan(
            {d: manifest[d] for d in selected_days if len(manifest[d]) == 1}
        )
        df = single_part_df.select(*self.spec.columns)
        if parts_to_merge := {
            d: manifest[d] for d in selected_days if len(manifest[d]) > 1
        }:
            df = df.union(self._typed(self._combine(self._scan(parts_to_merge))))
        return df

    def fold(self, changes: DataFrame, batch: str) -> None:
        """Merge a batch of changes into the table, skipping a replay of the last committed one."""
        if self._contents.includes(batch):
            return
        version, manifest = self._parts()
        version_column = {"version": F.lit(version + 1)}
        with cached(self._typed(changes).withColumns(version_column)) as batch_df:
            parts_to_compact = defaultdict(list)
            target_slots = {}
            for day, size in (
                batch_df.groupBy(self._slots.day().cast("string")).count().collect()
            ):
                parts = manifest.setdefault(day, [])
                used_slots = {part.slot for part in parts}
                target_slots[day] = next(
                    s for s in map(str, count()) if s not in used_slots
                )
                while parts and parts[-1].changes <= 2 * size:
                    size += parts[-1].changes
                    parts_to_compact[day].append(parts.pop())
                parts.append(_Part(target_slots[day], size))
            if target_slots:
                merged_df = self._combine(
                    self._scan(parts_to_compact).unionByName(batch_df)
                )
                self._slots.load(merged_df.withColumns(version_column), target_slots)
                self._contents.replace_value([version + 1, manifest], batch)

    def _parts(self) -> tuple[int, dict[str, list[_Part]]]:
        """Return the committed batch count and the manifest of each day's parts, oldest first."""
        version, manifest = self._contents.value() or (0, {})
        return version, {
            day: [_Part(*part) for part in parts] for day, parts in manifest.items()
        }

    def _scan(self, parts_by_day: dict[str, list[_Part]]) -> DataFrame:
        slots_by_day = {
            day: [part.slot for part in parts] for day, parts in parts_by_day.items()
        }
        return self._slots.scan_batches(slots_by_day).select(*self._slots.spec.columns)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(name).cast(dtype) for name, dtype in self.spec.types.items()]
        )
