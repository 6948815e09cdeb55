WITH fronts AS (
    SELECT processing_time, window_start, vehicle_count,
        max(CASE WHEN event_time <= processing_time THEN event_time END) OVER (
            ORDER BY epoch_us(processing_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front
    FROM $local_readings
), judged AS (
    SELECT *, window_start + to_minutes(5 + bound_minutes) <= front AS is_late
    FROM (SELECT *, unnest([1, 5, 10, 15, 30, 60, 240]) AS bound_minutes FROM fronts)
)
SELECT timezone('Asia/Colombo', processing_time)::DATE AS local_day, bound_minutes,
    count(*) AS readings, count(*) FILTER (is_late) AS dropped,
    coalesce(sum(vehicle_count) FILTER (is_late), 0)::BIGINT AS dropped_vehicles
FROM judged
GROUP BY ALL
