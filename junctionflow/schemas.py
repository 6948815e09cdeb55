"""Schema definitions for messages and stored tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, SQL column types, and the timestamp column that determines a row's date."""

    name: str
    types: dict[str, str]
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    @property
    def text_ddl(self) -> str:
        """The DDL schema with every column typed as string."""
        return ", ".join(f"{column} string" for column in self.types)


# A message's topic partition and offset. Streamed rows retain these for lineage.
ORIGIN_FIELDS = {"msg_partition": "int", "msg_offset": "bigint"}

MESSAGES = TableSpec(
    "traffic_messages",
    {
        **ORIGIN_FIELDS,
        "msg_key": "binary",
        "msg_value": "binary",
        "msg_time": "timestamp",
    },
    "msg_time",
)

# JSON payload schemas for sensor messages and for alerts forwarded to the critical topic.
PAYLOAD = TableSpec(
    "payload",
    {
        "sensor_id": "string",
        "timestamp": "string",
        "vehicle_count": "int",
        "avg_speed_kmh": "double",
    },
)
ALERT_PAYLOAD = TableSpec(
    "alert_payload",
    {
        "sensor_id": "string",
        "event_time": "timestamp",
        "vehicle_count": "int",
        "avg_speed": "double",
    },
)

REJECTS = TableSpec(
    "rejected_messages", {**MESSAGES.types, "reason": "string"}, "msg_time"
)

READINGS = TableSpec(
    "sensor_readings",
    {
        "id": "bigint",
        "sensor_id": "string",
        "event_time": "timestamp",
        "processing_time": "timestamp",
        "vehicle_count": "int",
        "avg_speed": "decimal(5,2)",
        "ingested_at": "timestamp",
    },
    "event_time",
)

# Changelog table: each batch that updates a window appends a row with the running totals.
WINDOWS = TableSpec(
    "congestion_windows",
    {
        "id": "bigint",
        "sensor_id": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "total_vehicle_count": "bigint",
        "avg_speed_window": "decimal(5,2)",
        "congestion_index": "decimal(18,4)",
        "is_congested": "boolean",
        "computed_at": "timestamp",
    },
    "window_start",
)

# The window changelog with an existing database's narrower types, which busy windows overflow.
NARROW_WINDOWS = TableSpec(
    WINDOWS.name,
    {**WINDOWS.types, "total_vehicle_count": "int", "congestion_index": "decimal(5,4)"},
    WINDOWS.time_column,
)

ALERTS = TableSpec(
    "critical_alerts",
    {
        "id": "bigint",
        "sensor_id": "string",
        "event_time": "timestamp",
        "vehicle_count": "int",
        "avg_speed": "decimal(5,2)",
        "alert_type": "string",
        "alerted_at": "timestamp",
    },
    "event_time",
)

HISTORY_TABLES = (READINGS, WINDOWS, ALERTS)

JUNCTIONS = TableSpec(
    "junctions",
    {
        "sensor_id": "string",
        "district": "string",
        "max_vehicle_count": "int",
        "speed_limit": "int",
    },
)

EXPORT_LINES = TableSpec(
    "reading_export_lines",
    {"file_path": "string", "line_no": "bigint", "line_text": "string"},
)
