WITH centred AS (
    SELECT *, quantile_disc(avg_speed, 0.5) OVER (PARTITION BY sensor_id, hour) AS usual_speed,
        abs(avg_speed - usual_speed)::DECIMAL(6, 2) AS distance
    FROM $local_readings
)
SELECT id, sensor_id, event_time, avg_speed, usual_speed,
    quantile_disc(distance, 0.5) OVER same_hour AS usual_deviation
FROM centred
WINDOW same_hour AS (PARTITION BY sensor_id, hour)
QUALIFY count(*) OVER same_hour >= 10 AND usual_deviation > 0 AND distance > 5 * usual_deviation
