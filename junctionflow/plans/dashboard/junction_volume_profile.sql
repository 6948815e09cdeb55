WITH slots AS (
    SELECT sensor_id, unnest(range(24))::INTEGER AS hour
    FROM (VALUES ('J1_GRAND_ORLEVANE'), ('J0_UNKNOWN')) AS picked (sensor_id)
)
SELECT sensor_id, hour, hour || ':00' AS hour_label, coalesce(total_vehicles, 0) AS total_vehicles
FROM slots LEFT JOIN $hourly_analytics USING (sensor_id, hour)
