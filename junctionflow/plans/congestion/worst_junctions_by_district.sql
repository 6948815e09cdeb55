WITH weekly AS (
    SELECT district, date_trunc('week', timezone('Asia/Colombo', window_start))::DATE AS week_start,
        sensor_id, count(*) AS congested_windows, max(congestion_index) AS peak_index
    FROM $current_windows JOIN junctions USING (sensor_id)
    WHERE is_congested AND district IS NOT NULL
    GROUP BY ALL
)
SELECT district, week_start,
    row_number() OVER (
        PARTITION BY district, week_start
        ORDER BY congested_windows DESC, peak_index DESC, sensor_id
    )::INTEGER AS place,
    sensor_id, congested_windows, peak_index
FROM weekly
QUALIFY place <= 3
