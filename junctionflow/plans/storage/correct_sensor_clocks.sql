WITH medians AS (
    SELECT sensor_id, count(*) AS readings,
        list_sort(list(epoch_us(event_time) - epoch_us(ingested_at)))[(readings + 1) // 2] AS lead
    FROM sensor_readings
    GROUP BY sensor_id
), shifts AS (
    SELECT *, CASE WHEN readings >= 20 AND abs(lead) > 1000000 THEN lead ELSE 0 END AS offset_us,
        event_time - to_microseconds(offset_us) AS shifted,
        shifted BETWEEN ingested_at - INTERVAL 720 HOUR AND ingested_at + INTERVAL 1 MINUTE AS fits,
        CASE WHEN fits THEN shifted ELSE ingested_at END AS corrected_time
    FROM sensor_readings JOIN medians USING (sensor_id)
)
SELECT id, sensor_id, event_time, offset_us, corrected_time,
    CASE WHEN NOT fits THEN 'arrival' WHEN offset_us = 0 THEN 'none' ELSE 'shifted' END
        AS correction,
    time_bucket(INTERVAL 5 MINUTE, event_time) <> time_bucket(INTERVAL 5 MINUTE, corrected_time)
        AS window_changed
FROM shifts
