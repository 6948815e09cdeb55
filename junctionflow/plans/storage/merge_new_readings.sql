WITH kept AS (
    SELECT * FROM sensor_readings QUALIFY id = max(id) OVER (PARTITION BY sensor_id, event_time)
), arrived AS (
    SELECT * FROM $valid_messages
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, event_time
        ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT sensor_id, event_time, coalesce(arrived.vehicle_count, kept.vehicle_count) AS vehicle_count,
    coalesce(arrived.avg_speed, kept.avg_speed) AS avg_speed,
    CASE
        WHEN kept.id IS NULL THEN 'inserted'
        WHEN arrived.vehicle_count <> kept.vehicle_count OR arrived.avg_speed <> kept.avg_speed
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM kept FULL JOIN arrived USING (sensor_id, event_time)
