WITH judged AS (
    SELECT *,
        msg_offset - 1 - lag(msg_offset, 1, msg_offset - 1) OVER (
            PARTITION BY msg_partition ORDER BY msg_offset) AS gap,
        row_number() OVER (PARTITION BY msg_partition, msg_value ORDER BY msg_offset) AS attempt
    FROM traffic_messages
)
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
    count(msg_value) FILTER (attempt > 1) AS resent, count(*) FILTER (msg_key IS NULL) AS keyless
FROM judged
GROUP BY msg_partition
