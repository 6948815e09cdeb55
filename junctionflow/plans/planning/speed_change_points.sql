WITH medians AS (
    SELECT sensor_id, local_day,
        (list(avg_speed ORDER BY avg_speed)[(count(*) + 1) // 2] * 100)::BIGINT AS speed
    FROM $local_readings
    GROUP BY ALL
), splits AS (
    SELECT cut.sensor_id, cut.local_day AS change_day,
        count(*) FILTER (other.local_day < cut.local_day) AS early_days,
        count(*) FILTER (other.local_day >= cut.local_day) AS late_days,
        sum(other.speed) FILTER (other.local_day < cut.local_day) AS early,
        sum(other.speed) FILTER (other.local_day >= cut.local_day) AS late,
        early * early * late_days + late * late * early_days AS n, early_days * late_days AS d
    FROM medians AS cut JOIN medians AS other USING (sensor_id)
    GROUP BY cut.sensor_id, cut.local_day
    HAVING early_days >= 3 AND late_days >= 3
)
SELECT sensor_id, early_days + late_days AS days, change_day,
    early / early_days / 100 AS speed_before, late / late_days / 100 AS speed_after
FROM splits
WHERE NOT EXISTS (
    SELECT 1 FROM splits AS rival
    WHERE rival.sensor_id = splits.sensor_id
        AND (rival.n * splits.d, splits.change_day) > (splits.n * rival.d, rival.change_day)
)
