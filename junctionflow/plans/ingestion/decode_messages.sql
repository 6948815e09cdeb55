SELECT msg_partition, msg_offset, sensor_id, event_time, vehicle_count,
    speed_text::DOUBLE AS avg_speed, msg_time AS ingested_at
FROM $parsed_messages
