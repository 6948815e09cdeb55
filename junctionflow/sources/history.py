"""Storage-independent interface for the historical data that batch jobs read."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.functions.clock import local_day
from junctionflow.schemas import TableSpec


class History(ABC):
    """A source of historical tables, such as a traffic store, a dump folder or a database."""

    spark: SparkSession
    zone: str

    @abstractmethod
    def read(
        self,
        table: TableSpec,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        """Read a table over an inclusive local date range. None leaves that end unbounded."""

    def read_days(self, table: TableSpec, days: Sequence[str]) -> DataFrame:
        """Read a table for the given local days (ISO dates), which need not be contiguous."""
        date_literals = [F.lit(day).cast("date") for day in days]
        day_filter = local_day(table.time_column, self.zone).isin(*date_literals)
        return self.read(table, *_get_pruning_bounds(days)).filter(day_filter)


def _get_pruning_bounds(days: Sequence[str]) -> tuple[date | None, date | None]:
    """Return the minimum and maximum dates for scan pruning.

    Both are None if `days` is empty or contains an extreme year, as a faulty clock can produce.
    """
    if not days or not all("1000" < day < "9999" for day in days):
        return None, None
    return date.fromisoformat(min(days)), date.fromisoformat(max(days))
