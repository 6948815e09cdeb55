WITH counted AS (
    SELECT sensor_id, event_time AS moment, vehicle_count AS by_event, 0 AS by_processing
    FROM sensor_readings
    UNION ALL
    SELECT sensor_id, processing_time, 0, vehicle_count FROM sensor_readings
)
SELECT sensor_id,
    timezone('Asia/Colombo', date_trunc('hour', timezone('Asia/Colombo', moment))) AS hour_start,
    sum(by_event)::BIGINT AS event_vehicles, sum(by_processing)::BIGINT AS processing_vehicles,
    processing_vehicles - event_vehicles AS difference
FROM counted
GROUP BY sensor_id, hour_start
HAVING difference <> 0
