WITH sums AS (
    SELECT sensor_id, count(*) AS readings, sum(x) AS sx, sum(y) AS sy,
        readings * sum(x * x) - sx * sx AS sxx, readings * sum(y * y) - sy * sy AS syy,
        readings * sum(x * y) - sx * sy AS sxy
    FROM (SELECT *, vehicle_count::BIGINT AS x, (avg_speed * 100)::BIGINT AS y FROM sensor_readings)
    WHERE vehicle_count BETWEEN 0 AND 150 AND avg_speed BETWEEN 0 AND 150
    GROUP BY sensor_id
)
SELECT sensor_id, readings, (sy - sxy / nullif(sxx, 0) * sx) / readings / 100 AS free_flow_speed,
    sxy / nullif(sxx, 0) / 100 AS slope,
    (sxy / nullif(sxx, 0)) * (sxy / nullif(syy, 0)) AS r_squared
FROM sums
