-- The measurements in the valid messages, with the speed as written and as stored.
-- `exact_speed` is in units of 1e-17 km/h, which holds every digit of a double from 0.1 up.
SELECT msg_partition, msg_offset, msg_time, sensor_id, event_time, vehicle_count,
    speed_text::DOUBLE AS speed,
    replace(try_cast(speed_text AS DECIMAL(20, 17))::VARCHAR, '.', '')::HUGEINT AS exact_speed,
    try_cast(speed_text AS DECIMAL(5, 2)) AS avg_speed,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    timezone('Asia/Colombo', msg_time)::DATE AS arrival_day
FROM $parsed_messages
WHERE reason IS NULL
