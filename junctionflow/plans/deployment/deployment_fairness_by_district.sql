WITH rates AS (
    SELECT district, count(*) AS junction_days,
        count(*) FILTER (deployment_score >= 6) AS deploy_days
    FROM $daily_scores LEFT JOIN junctions ON junction = sensor_id
    GROUP BY district
), nights AS (
    SELECT district, avg(avg_speed) FILTER (hour <= 4) AS night_speed
    FROM $local_readings LEFT JOIN junctions USING (sensor_id)
    GROUP BY district
)
SELECT rates.*, deploy_days / junction_days AS deploy_rate,
    deploy_rate / nullif(sum(deploy_days) OVER () / sum(junction_days) OVER (), 0) AS rate_ratio,
    night_speed
FROM rates JOIN nights ON rates.district IS NOT DISTINCT FROM nights.district
