WITH weekly AS (
    SELECT driver_name, week_start, count(*) AS n,
        week_start - 7 IS DISTINCT FROM
            lag(week_start) OVER (PARTITION BY driver_name ORDER BY week_start) AS opens
    FROM counted
    WHERE driver_name IS NOT NULL AND event_ts IS NOT NULL AND duration_s >= 30
    GROUP BY driver_name, week_start
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY driver_name ORDER BY week_start) AS streak
    FROM weekly
)
SELECT driver_name, min(week_start) AS first_week, max(week_start) AS last_week,
    count(*)::INT AS weeks, sum(n)::BIGINT AS violation_count,
    first(week_start ORDER BY n DESC, week_start) AS worst_week
FROM numbered
GROUP BY driver_name, streak
HAVING count(*) >= 3
