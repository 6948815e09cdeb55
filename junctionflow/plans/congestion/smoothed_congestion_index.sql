WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT sensor_id, window_start, greatest(congestion_index, 0)::DOUBLE AS x,
        row_number() OVER series AS number,
        coalesce(window_start > lag(window_start) OVER series + INTERVAL 60 MINUTE, true) AS afresh
    FROM $current_windows
    WINDOW series AS (PARTITION BY sensor_id ORDER BY window_start)
), chain AS (
    SELECT sensor_id, window_start, x AS smoothed_index, 1::BIGINT AS run_length, number
    FROM numbered
    WHERE afresh
    UNION ALL
    SELECT later.sensor_id, later.window_start, 0.3 * x + 0.7 * smoothed_index, run_length + 1,
        later.number
    FROM chain
    JOIN numbered AS later ON later.sensor_id = chain.sensor_id AND later.number = chain.number + 1
    WHERE NOT afresh
)
SELECT * EXCLUDE (number) FROM chain
