WITH sent AS (
    SELECT run_date, site, count(DISTINCT event_id) AS episodes, count(*) AS event_rows
    FROM violating
    GROUP BY ALL
)
SELECT c.run_date, c.site, episodes, event_rows - episodes AS repeat_rows,
    count(*) - event_rows AS session_copies,
    count(*) AS site_rows,
    count(*) FILTER (duration_s IS NULL OR duration_s < 30) AS short_rows,
    count(*) FILTER (duration_s >= 30) AS fleet_rows,
    count(*) FILTER (duration_s >= 30 AND driver_name IS NULL) AS unnamed_rows
FROM counted c
JOIN sent ON c.run_date = sent.run_date AND c.site IS NOT DISTINCT FROM sent.site
GROUP BY c.run_date, c.site, episodes, event_rows
