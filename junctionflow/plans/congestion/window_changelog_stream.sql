SELECT arrival_day AS batch_day, sensor_id, window_start,
    sum(count(*)) OVER so_far::BIGINT AS readings,
    sum(sum(vehicle_count)) OVER so_far::BIGINT AS total_vehicle_count
FROM $valid_messages
GROUP BY arrival_day, sensor_id, window_start
WINDOW so_far AS (PARTITION BY sensor_id, window_start ORDER BY arrival_day)
