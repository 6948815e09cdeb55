WITH exports AS (
    SELECT id, min(event_time) AS event_time, list(DISTINCT (
        sensor_id, event_time, processing_time, vehicle_count, avg_speed, ingested_at
    )) AS editions
    FROM $exported_readings
    GROUP BY id
), readings AS (
    SELECT coalesce(s.event_time, e.event_time) AS measured_at, len(editions) AS versions,
        s.id IS NOT NULL AS stored, e.id IS NOT NULL AS exported,
        coalesce(list_contains(editions, (
            sensor_id, s.event_time, processing_time, vehicle_count, avg_speed, ingested_at
        )), false) AS saved
    FROM sensor_readings s FULL JOIN exports e ON s.id = e.id
)
SELECT timezone('Asia/Colombo', measured_at)::DATE AS local_day,
    count(*) FILTER (NOT exported) AS only_stored, count(*) FILTER (NOT stored) AS only_exported,
    count(*) FILTER (stored AND exported) AS in_both,
    count(*) FILTER (stored AND exported AND NOT saved) AS differing,
    count(*) FILTER (versions > 1) AS exports_conflict,
    bool_and(saved OR NOT stored) AS safe_to_purge
FROM readings
GROUP BY ALL
