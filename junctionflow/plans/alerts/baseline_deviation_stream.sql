WITH usual AS (
    SELECT sensor_id, hour, count(*) AS readings, sum(avg_speed) AS speeds
    FROM $local_readings
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT msg_partition, msg_offset, sensor_id, event_time, speed AS avg_speed,
    speeds::DOUBLE / readings AS usual_speed
FROM $valid_messages JOIN usual USING (sensor_id)
WHERE hour = hour(timezone('Asia/Colombo', event_time))
    AND exact_speed * 2 * readings < (speeds * 100)::HUGEINT * 1e15::HUGEINT
