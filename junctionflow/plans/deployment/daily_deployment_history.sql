WITH marked AS (
    SELECT *,
        CASE WHEN lag(action) OVER days = action AND lag(local_day) OVER days = local_day - 1
            THEN NULL ELSE local_day END AS streak_start
    FROM $daily_scores
    WINDOW days AS (PARTITION BY junction ORDER BY local_day)
)
SELECT * EXCLUDE (streak_start),
    row_number() OVER (
        PARTITION BY local_day ORDER BY deployment_score DESC NULLS FIRST, junction
    )::INTEGER AS place,
    CASE WHEN action = 'MONITOR' THEN 0
        ELSE 1 + (local_day - max(streak_start) OVER (PARTITION BY junction ORDER BY local_day))
    END::INTEGER AS deploy_streak
FROM marked
