-- The readings in the well-formed lines of the old CSV exports.
WITH fields AS (
    SELECT file_path, line_no,
        unnest(regexp_extract(
            line_text,
            replace(
                '^"?(-?\d+)"?,([^",]+|"(?:[^"]|"")+"),TIME,TIME,"?(-?\d+)"?,'
                    || '"?(-?\d{1,3}\.\d\d)"?,TIME\z',
                'TIME', '"?(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?[+-]\d\d:\d\d)"?'),
            ['id', 'sensor', 'event', 'processing', 'vehicles', 'speed', 'ingested']))
    FROM reading_export_lines
), typed AS (
    SELECT file_path, line_no, try_cast(id AS BIGINT) AS id,
        CASE WHEN sensor LIKE '"%' THEN replace(sensor[2:-2], '""', '"') ELSE sensor END
            AS sensor_id,
        try_cast(event AS TIMESTAMPTZ) AS event_time,
        try_cast(processing AS TIMESTAMPTZ) AS processing_time,
        try_cast(vehicles AS INTEGER) AS vehicle_count,
        try_cast(speed AS DECIMAL(5, 2)) AS avg_speed,
        try_cast(ingested AS TIMESTAMPTZ) AS ingested_at
    FROM fields
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL AND length(sensor_id) <= 50
