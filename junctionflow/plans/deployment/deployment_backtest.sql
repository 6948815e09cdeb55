SELECT scores.local_day, action, count(*) AS junctions, count(alerts) AS alerting_next_day,
    coalesce(sum(alerts), 0)::BIGINT AS next_day_alerts, count(alerts) / count(*) AS hit_rate
FROM $daily_scores AS scores
LEFT JOIN $daily_alerts AS later
    ON later.junction = scores.junction AND later.local_day = scores.local_day + 1
GROUP BY ALL
