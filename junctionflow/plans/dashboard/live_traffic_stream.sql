SELECT sensor_id, event_time, vehicle_count, avg_speed, avg_speed < 15 AS is_slow
FROM $valid_messages
QUALIFY row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY event_time DESC, msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
