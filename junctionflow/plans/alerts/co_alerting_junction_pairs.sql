WITH alerting AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_id) AS windows
    FROM (
        SELECT DISTINCT sensor_id, district, time_bucket(INTERVAL 5 MINUTE, event_time) AS span
        FROM critical_alerts JOIN junctions USING (sensor_id)
    )
)
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, a.district, count(*) AS shared_windows,
    a.windows AS windows_a, b.windows AS windows_b,
    count(*) / (a.windows + b.windows - count(*)) AS overlap
FROM alerting AS a
JOIN alerting AS b ON a.district = b.district AND a.span = b.span AND a.sensor_id < b.sensor_id
GROUP BY a.sensor_id, b.sensor_id, a.district, a.windows, b.windows
HAVING count(*) >= 2
