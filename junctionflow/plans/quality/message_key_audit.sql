SELECT sensor_id, count(*) AS messages, count(*) FILTER (msg_key IS NULL) AS keyless,
    count(*) FILTER (msg_key <> encode(sensor_id)) AS wrong_key,
    count(DISTINCT msg_partition) AS partitions
FROM $parsed_messages AS parsed JOIN traffic_messages USING (msg_partition, msg_offset)
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
