"""Decode, validate, encode and route sensor messages, on batch or streaming DataFrames.

A payload is a single UTF-8 JSON object:

    {"sensor_id": "J2_B", "timestamp": "2026-05-09T06:34:59.999999+00:00",
     "vehicle_count": 90, "avg_speed_kmh": 30.0}

Timestamps use the ISO-8601 extended calendar format: `YYYY-MM-DDThh:mm:ss`, optional fractional
seconds after a `.`, then `Z`, `+hh`, `+hhmm` or `+hh:mm` (or a negative offset). Timestamps without
seconds, with a decimal comma, or in basic, week or ordinal format are rejected. Speeds are parsed
as doubles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow import config
from junctionflow.functions.clock import JSON_TIMESTAMP_OPTIONS
from junctionflow.functions.traffic import is_critical
from junctionflow.schemas import ALERT_PAYLOAD, ORIGIN_FIELDS, PAYLOAD, REJECTS

MEASUREMENT_COLUMNS = ("sensor_id", "event_time", "vehicle_count", "avg_speed")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
_INTEGER = r"\A-?\d+\z"
_JSON_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_NON_STRING_JSON_PREFIX = r"\A([-\d\[{\"]|true|false|NaN|Infinity)"


def decode(messages: DataFrame) -> DataFrame:
    """Add `is_object` and the measurement columns to messages, tolerating malformed payloads.

    A measurement column is null if its field is missing or has the wrong type, and all are null if
    the payload is not exactly one complete JSON object. The speed is not rounded.
    """
    json_text = F.col("msg_value").cast("string")
    payload = F.col("_payload")
    parsed = F.when(
        F.is_valid_utf8(json_text),
        F.from_json(json_text, PAYLOAD.ddl, _STRICT_JSON_OPTIONS),
    )
    # The generator blocks predicate pushdown, which would otherwise re-parse the JSON per filter.
    return (
        messages.withColumn("_payload", parsed)
        .withColumn("_payload", _enforce_strict_json(payload, json_text))
        .select(*messages.columns, F.inline(F.array(_typed(payload))))
    )


def _enforce_strict_json(payload: Column, json_text: Column) -> Column:
    """Null out payloads and sensor ids that parsed only because `from_json` is lenient.

    `from_json` ignores trailing content, skips unparseable fields and coerces any id to a string.
    The few payloads where that could hide an error are re-parsed as `[<payload>, <sentinel>]`. The
    parser reaches the sentinel only if the payload ends where it should. The sentinel contains the
    payload's hash, so a payload cannot spoof it.
    """
    sensor_id = payload["sensor_id"]
    payload_hash = F.hash(json_text)
    is_complete = F.least(*[payload[field].isNotNull() for field in PAYLOAD.columns])
    closing_brace_pos = F.octet_length(F.substring_index(json_text, "}", 1)) + 1
    ends_at_first_brace = closing_brace_pos == F.octet_length(json_text)
    can_skip_reparse = (
        is_complete & ends_at_first_brace & ~sensor_id.rlike(_NON_STRING_JSON_PREFIX)
    )

    def validate_reparsed(items: Column) -> Column:
        record = F.get(items, 0)
        sentinel = F.get(items, 1)
        is_valid_id = sensor_id.rlike(_INTEGER) | (
            F.schema_of_variant(record["sensor_id"]) == "STRING"
        )
        is_well_formed = (
            (F.size(items) == 2)
            & record.isNotNull()
            & (sentinel["seal"] == payload_hash)
        )
        return F.when(
            is_well_formed,
            payload.withField("sensor_id", F.when(is_valid_id, sensor_id)),
        )

    wrapped_json = F.concat(
        F.lit("["), json_text, F.format_string(', {"seal": %d}]', payload_hash)
    )
    reparsed = F.from_json(
        wrapped_json, "array<struct<sensor_id variant, seal int>>", _STRICT_JSON_OPTIONS
    )
    return F.when(can_skip_reparse, payload).otherwise(
        F.transform(F.array(reparsed), validate_reparsed)[0]
    )


def _typed(payload: Column) -> Column:
    speed = payload["avg_speed_kmh"]
    return F.struct(
        payload.isNotNull().alias("is_object"),
        payload["sensor_id"].alias("sensor_id"),
        _parse_iso_timestamp(payload["timestamp"]).alias("event_time"),
        payload["vehicle_count"].alias("vehicle_count"),
        F.when(F.abs(speed) < float("inf"), speed).alias("avg_speed"),
    )


def _parse_iso_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def _first_validation_error() -> Column:
    checks = {
        "malformed": F.col("is_object"),
        "sensor_id": F.length("sensor_id") <= config.MAX_ID_LENGTH,
        "timestamp": F.col("event_time").isNotNull(),
        "vehicle_count": F.col("vehicle_count").isNotNull(),
        "avg_speed_kmh": F.abs("avg_speed") < config.SPEED_OVERFLOW,
    }
    return F.coalesce(
        *[
            F.when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in checks.items()
        ]
    )


def validate(messages: DataFrame) -> DataFrame:
    """Decode messages and add a rejection `reason`, which is null for valid messages.

    The reason is `malformed` or the name of the first invalid field. Only the limits of the storage
    types are checked, so negative and implausible values pass. The raw bytes of valid messages are
    set to null because nothing downstream needs them.
    """
    is_rejected = F.col("reason").isNotNull()
    return (
        decode(messages)
        .withColumn("reason", _first_validation_error())
        .withColumns(
            {
                column: F.when(is_rejected, F.col(column))
                for column in ("msg_key", "msg_value")
            }
        )
        .drop("is_object")
    )


def get_valid_measurements(validated: DataFrame) -> DataFrame:
    """Return valid messages as measurements, with their origin fields and ingestion time."""
    valid = validated.filter(F.col("reason").isNull())
    return valid.select(
        *ORIGIN_FIELDS, *MEASUREMENT_COLUMNS, F.col("msg_time").alias("ingested_at")
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return invalid messages with their raw bytes and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(*REJECTS.columns)


def parse_measurements(messages: DataFrame) -> DataFrame:
    """Parse messages into measurements and drop invalid ones, for jobs without a quarantine."""
    return get_valid_measurements(validate(messages))


def recover_rejects(rejects: DataFrame) -> DataFrame:
    """Try to repair rejected messages, adding a `recovered` flag and, on success, the measurement.

    Only complete JSON objects are repaired. A missing or null id falls back to the message key, a
    timestamp to the `event_time` field, and a speed to the `avg_speed` field. A quoted count or
    speed is cast if the whole string is a valid number. The speed is not rounded.
    """
    string_schema = f"{PAYLOAD.text_ddl}, event_time string, avg_speed string"
    raw_fields = F.col("_text")
    key = F.col("msg_key").cast("string")
    valid_key = F.when(F.is_valid_utf8(key) & (key != ""), key)
    count = raw_fields["vehicle_count"]
    speed = F.coalesce(raw_fields["avg_speed_kmh"], raw_fields["avg_speed"])
    is_valid_count = count.rlike(_JSON_NUMBER) & count.rlike(_INTEGER)
    repaired_columns = {
        "sensor_id": F.when(raw_fields["sensor_id"].isNull(), valid_key).otherwise(
            F.col("sensor_id")
        ),
        "event_time": _parse_iso_timestamp(
            F.coalesce(raw_fields["timestamp"], raw_fields["event_time"])
        ),
        "vehicle_count": F.when(is_valid_count, count.try_cast("int")),
        "avg_speed": F.when(speed.rlike(_JSON_NUMBER), speed.try_cast("double")),
    }
    parsed = F.from_json(
        F.col("msg_value").cast("string"), string_schema, _STRICT_JSON_OPTIONS
    )
    return (
        decode(rejects)
        .withColumn("_text", F.when(F.col("is_object"), parsed))
        .withColumns(repaired_columns)
        .withColumn("recovered", _first_validation_error().isNull())
        .withColumns(
            {
                name: F.when(F.col("recovered"), F.col(name))
                for name in MEASUREMENT_COLUMNS
            }
        )
        .drop("is_object", "_text")
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading to `msg_key` and `msg_value` in the sensor message format."""
    payload = F.struct(
        "sensor_id",
        F.col("event_time").alias("timestamp"),
        "vehicle_count",
        F.col("avg_speed").alias("avg_speed_kmh"),
    )
    return readings.withColumns(
        {
            "msg_key": F.col("sensor_id").cast("binary"),
            "msg_value": F.to_json(payload, JSON_TIMESTAMP_OPTIONS).cast("binary"),
        }
    )


def route_readings(
    readings: DataFrame, critical_threshold: float = config.CRITICAL_SPEED_THRESHOLD
) -> dict[str, DataFrame]:
    """Return messages by topic: all readings go to the raw topic, and critical ones to both."""
    critical = readings.filter(is_critical(F.col("avg_speed"), critical_threshold))
    return {
        config.RAW_TOPIC: encode_readings(readings),
        config.CRITICAL_TOPIC: encode_readings(critical),
    }


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize each alert to `msg_value`, with a null `msg_key`."""
    return alerts.withColumns(
        {
            "msg_key": F.lit(None).cast("binary"),
            "msg_value": F.to_json(
                F.struct(*MEASUREMENT_COLUMNS), JSON_TIMESTAMP_OPTIONS
            ).cast("binary"),
        }
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Deserialize messages from `encode_alerts` into the raw `alert_json` and its parsed fields."""
    json_df = messages.select(F.col("msg_value").cast("string").alias("alert_json"))
    alert = F.from_json("alert_json", ALERT_PAYLOAD.ddl, JSON_TIMESTAMP_OPTIONS)
    return json_df.select("alert_json", F.inline(F.array(alert)))
