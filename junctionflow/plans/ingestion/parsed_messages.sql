-- Every message with its fields decoded one by one, and the reason why it cannot be stored.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM traffic_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload FROM texts
), fields AS (
    SELECT msg_partition, msg_offset, msg_time, msg_value, payload,
        CASE WHEN json_type(payload, '$.sensor_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN payload ->> '$.sensor_id' END AS sensor_id,
        CASE WHEN regexp_full_match(
                payload ->> '$.timestamp',
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(payload ->> '$.timestamp' AS TIMESTAMPTZ) END AS event_time,
        CASE WHEN json_type(payload, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.vehicle_count' AS INTEGER) END AS vehicle_count,
        CASE WHEN json_type(payload, '$.avg_speed_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND isfinite(try_cast(payload ->> '$.avg_speed_kmh' AS DOUBLE))
            THEN payload ->> '$.avg_speed_kmh' END AS speed_text
    FROM objects
)
SELECT *,
    CASE
        WHEN payload IS NULL THEN 'malformed'
        WHEN sensor_id IS NULL OR length(sensor_id) > 50 THEN 'sensor_id'
        WHEN event_time IS NULL THEN 'timestamp'
        WHEN vehicle_count IS NULL THEN 'vehicle_count'
        WHEN speed_text IS NULL OR abs(speed_text::DOUBLE) >= 999.995 THEN 'avg_speed_kmh'
    END AS reason
FROM fields
