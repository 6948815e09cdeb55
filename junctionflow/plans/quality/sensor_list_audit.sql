WITH reports AS (
    SELECT sensor_id, count(*) AS readings, max(event_time) AS last_event_time
    FROM sensor_readings
    GROUP BY sensor_id
), every_id AS (
    SELECT *
    FROM reports FULL JOIN (SELECT sensor_id, true AS listed FROM junctions) USING (sensor_id)
), matched AS (
    SELECT *, (
        SELECT min(junctions.sensor_id) FROM junctions
        WHERE lower(trim(junctions.sensor_id, ' ')) = lower(trim(every_id.sensor_id, ' '))
    ) AS resembles
    FROM every_id
)
SELECT sensor_id,
    CASE
        WHEN listed AND readings > 0 THEN 'reporting'
        WHEN listed THEN 'never_reported'
        WHEN resembles IS NOT NULL THEN 'misspelt'
        ELSE 'unlisted'
    END AS status,
    CASE WHEN listed THEN sensor_id ELSE resembles END AS listed_as,
    coalesce(readings, 0) AS readings, last_event_time
FROM matched
