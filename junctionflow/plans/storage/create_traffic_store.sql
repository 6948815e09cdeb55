SELECT table_name, local_day, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    sum(vehicle_count)::BIGINT AS vehicles
FROM $stored_rows
GROUP BY ALL
