WITH ranked AS (
    SELECT run_date = DATE '2024-01-15' AS is_current, driver_name, site, count(*) AS n,
        row_number() OVER (
            PARTITION BY run_date ORDER BY count(*) DESC, driver_name, site NULLS FIRST
        ) AS place
    FROM counted
    WHERE run_date IN (DATE '2024-01-08', DATE '2024-01-15')
        AND driver_name IS NOT NULL AND duration_s >= 30
    GROUP BY run_date, driver_name, site
)
SELECT driver_name, site,
    coalesce(max(n) FILTER (is_current), 0) AS violation_count,
    max(place) FILTER (is_current) AS position,
    coalesce(max(n) FILTER (NOT is_current), 0) AS previous_count,
    max(place) FILTER (NOT is_current) AS previous_position,
    CASE
        WHEN position <= 20 AND previous_position <= 20 THEN 'stayed'
        WHEN position <= 20 THEN 'entered'
        ELSE 'left'
    END AS movement
FROM ranked
GROUP BY driver_name, site
HAVING min(place) <= 20
