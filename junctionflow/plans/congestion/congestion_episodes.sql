WITH marked AS (
    SELECT *,
        CASE WHEN lag(is_congested) OVER series
                AND lag(window_start) OVER series + INTERVAL 5 MINUTE = window_start
            THEN NULL ELSE window_start END AS opening
    FROM $current_windows
    WINDOW series AS (PARTITION BY sensor_id ORDER BY window_start)
), labelled AS (
    SELECT *, max(opening) OVER (PARTITION BY sensor_id ORDER BY window_start) AS episode_start
    FROM marked
)
SELECT sensor_id, episode_start, last(window_end ORDER BY window_start) AS episode_end,
    count(*) AS windows, sum(total_vehicle_count)::BIGINT AS vehicles,
    max(congestion_index) AS peak_index,
    first(window_start ORDER BY congestion_index DESC, window_start) AS peak_start
FROM labelled
WHERE is_congested
GROUP BY sensor_id, episode_start
