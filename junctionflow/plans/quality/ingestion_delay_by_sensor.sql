WITH sensors AS (
    SELECT sensor_id, count(*) AS readings,
        list_sort(list(epoch_us(ingested_at) - epoch_us(event_time))) AS transits,
        list_sort(list(epoch_us(processing_time) - epoch_us(ingested_at))) AS waits,
        count(*) FILTER (event_time < time_before) AS out_of_order
    FROM (
        SELECT *, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY id) AS time_before
        FROM sensor_readings
    )
    GROUP BY sensor_id
)
SELECT sensor_id, readings,
    transits[(50 * readings + 99) // 100] AS transit_p50_us,
    transits[(95 * readings + 99) // 100] AS transit_p95_us,
    waits[(50 * readings + 99) // 100] AS wait_p50_us,
    waits[(95 * readings + 99) // 100] AS wait_p95_us,
    out_of_order
FROM sensors
