WITH kept AS (
    FROM snapshots
    WHERE plate <> '' AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY plate, snapshot_date ORDER BY category NULLS LAST, site NULLS LAST
    ) = 1
),
marked AS (
    SELECT *,
        row_number() OVER by_date = 1
            OR category IS DISTINCT FROM lag(category) OVER by_date
            OR site IS DISTINCT FROM lag(site) OVER by_date AS opens
    FROM kept
    WINDOW by_date AS (PARTITION BY plate ORDER BY snapshot_date)
),
dated AS (
    SELECT *,
        max(snapshot_date) FILTER (opens) OVER (PARTITION BY plate ORDER BY snapshot_date)
            AS valid_from
    FROM marked
)
SELECT plate, valid_from,
    lead(valid_from) OVER (PARTITION BY plate ORDER BY valid_from) AS valid_to,
    category, site, count(*) AS snapshots
FROM dated
GROUP BY plate, valid_from, category, site
