WITH neighbours AS (
    SELECT sensor_id, window_start AS before_start, lead(window_start) OVER series AS after_start,
        (avg_speed_window * 100)::HUGEINT AS before_speed,
        (lead(avg_speed_window) OVER series * 100)::HUGEINT AS after_speed
    FROM $current_windows
    WINDOW series AS (PARTITION BY sensor_id ORDER BY window_start)
), steps AS (
    SELECT *, unnest(range(1, 6)) * 300000000 AS elapsed
    FROM neighbours
    WHERE after_start <= before_start + INTERVAL 30 MINUTE
), ratios AS (
    SELECT *, epoch_us(after_start) - epoch_us(before_start) AS d,
        before_speed * d + (after_speed - before_speed) * elapsed AS n
    FROM steps
)
SELECT sensor_id, before_start + to_microseconds(elapsed) AS window_start,
    before_start, after_start,
    ((sign(n) * ((2 * abs(n) + d) // (2 * d)))::INTEGER * 0.01)::DECIMAL(5, 2) AS estimated_speed
FROM ratios
WHERE elapsed < d
