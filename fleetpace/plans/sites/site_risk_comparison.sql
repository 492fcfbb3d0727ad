WITH listed AS (
    SELECT DISTINCT ON (week_start, plate)
        date_trunc('week', snapshot_date)::DATE AS week_start, plate, category, site
    FROM snapshots
    WHERE plate <> '' AND snapshot_date IS NOT NULL
    ORDER BY category NULLS LAST, site NULLS LAST
),
offences AS (
    SELECT DISTINCT event_id, week_start, plate, site FROM violating WHERE event_ts IS NOT NULL
),
per_vehicle AS (
    SELECT week_start, plate, category, listed.site, count(event_id) AS n
    FROM listed
    LEFT JOIN offences USING (week_start, plate)
    GROUP BY ALL
)
SELECT week_start, site, count(n) AS vehicles, coalesce(sum(n), 0)::BIGINT AS violations,
    count(event_id) AS unlisted, coalesce(sum(mean), 0) AS expected,
    violations / nullif(expected, 0) AS ratio
FROM (
    SELECT *, avg(n) OVER (PARTITION BY week_start, category) AS mean FROM per_vehicle
    UNION ALL BY NAME
    FROM offences ANTI JOIN listed USING (week_start, plate)
)
GROUP BY week_start, site
