SELECT sensor_id, sum(readings)::BIGINT AS readings, sum(alerts)::BIGINT AS alerts,
    count(*) AS windows, count(*) FILTER (is_congested) AS congested_windows,
    sum(total_vehicle_count)::BIGINT AS vehicles,
    sum(total_vehicle_count)::BIGINT AS window_vehicles
FROM $message_windows
GROUP BY sensor_id
