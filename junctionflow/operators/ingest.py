"""Transform decoded measurements into rows for the stored tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow import config
from junctionflow.distributed.numbering import number_rows
from junctionflow.functions.traffic import is_critical, to_stored_speed
from junctionflow.schemas import TableSpec
from junctionflow.sources.scratch import materialize

ARRIVAL_ORDER = ("ingested_at", "msg_partition", "msg_offset")


def _audit_time(now: datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now)


def to_readings(measurements: DataFrame, now: datetime | None = None) -> DataFrame:
    """Round each measurement's speed for storage and add `processing_time`."""
    return measurements.withColumns(
        {
            "avg_speed": to_stored_speed(F.col("avg_speed")),
            "processing_time": _audit_time(now),
        }
    )


def to_alerts(
    measurements: DataFrame,
    critical_threshold: float = config.CRITICAL_SPEED_THRESHOLD,
    now: datetime | None = None,
) -> DataFrame:
    """Create an alert for each measurement with a speed below `critical_threshold`.

    The filter runs before rounding, so 9.997 km/h raises an alert that is stored as 10.00.
    """
    return measurements.filter(
        is_critical(F.col("avg_speed"), critical_threshold)
    ).withColumns(
        {
            "avg_speed": to_stored_speed(F.col("avg_speed")),
            "alert_type": F.lit(f"SPEED_BELOW_{critical_threshold:g}"),
            "alerted_at": _audit_time(now),
        }
    )


def assign_ids(measurements: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign consecutive ids in arrival order, starting after the highest stored id."""
    max_id = stored.agg(F.max("id")).first()[0]
    start_id = 1 if max_id is None else max_id + 1
    # Materialize first: a sort reads its input twice, and decoding is expensive.
    return number_rows(materialize(measurements), ARRIVAL_ORDER, "id", start_id)


def check_constraints(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add `violation`, the name of the first column that fails the table's constraints.

    Values must be non-null and castable to the column type, and strings have a length limit.
    `violation` is null for valid rows.
    """

    def check_column(column: str, sql_type: str) -> Column:
        is_valid = F.col(column).try_cast(sql_type).isNotNull()
        if sql_type == "string":
            is_valid &= F.length(column) <= config.MAX_ID_LENGTH
        return F.when(~is_valid, column)

    return df.withColumn(
        "violation",
        F.coalesce(*[check_column(*field) for field in table.types.items()]),
    )
