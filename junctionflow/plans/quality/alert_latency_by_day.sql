WITH days AS (
    SELECT timezone('Asia/Colombo', alerted_at)::DATE AS local_day, count(*) AS alerts,
        count(*) FILTER (alerted_at > event_time + INTERVAL 10 SECOND) AS over_10_seconds,
        list_sort(list(epoch_us(alerted_at) - epoch_us(event_time))) AS latencies
    FROM critical_alerts
    GROUP BY ALL
)
SELECT local_day, alerts, over_10_seconds, latencies[1] AS min_us,
    latencies[(50 * alerts + 99) // 100] AS p50_us, latencies[(95 * alerts + 99) // 100] AS p95_us,
    latencies[(99 * alerts + 99) // 100] AS p99_us, latencies[alerts] AS max_us
FROM days
