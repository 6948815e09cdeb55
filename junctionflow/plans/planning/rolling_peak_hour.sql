WITH spans AS (
    SELECT sensor_id, local_day, event_time AS peak_start,
        sum(vehicle_count) OVER ahead::BIGINT AS vehicles, count(*) OVER ahead AS readings,
        avg(avg_speed) OVER ahead AS mean_speed
    FROM $local_readings
    WINDOW ahead AS (
        PARTITION BY sensor_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY sensor_id, local_day ORDER BY vehicles DESC, peak_start) = 1
