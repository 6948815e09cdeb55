SELECT msg_partition, msg_offset,
    (SELECT coalesce(max(id), 0) FROM sensor_readings)
        + row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS id,
    sensor_id, event_time
FROM $valid_messages
