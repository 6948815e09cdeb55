WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([sensor_a, sensor_b]) AS sensor_id, unnest([sensor_b, sensor_a]) AS neighbour
    FROM $co_alerting_junction_pairs
), reach AS (
    SELECT DISTINCT sensor_id, sensor_id AS reached FROM critical_alerts
    UNION
    SELECT reach.sensor_id, neighbour FROM reach JOIN edges ON edges.sensor_id = reached
)
SELECT sensor_id, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE edges.sensor_id = reach.sensor_id) AS links
FROM reach
GROUP BY sensor_id
