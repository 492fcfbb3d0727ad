WITH entries AS (
    SELECT run_date, NULL::VARCHAR AS report_site, driver_name, site
    FROM counted
    WHERE duration_s >= 30
    UNION ALL
    SELECT run_date, report_site, driver_name, site
    FROM counted
    JOIN addressed_sites ON site = site_key
)
SELECT run_date, report_site,
    row_number() OVER (
        PARTITION BY run_date, report_site ORDER BY count(*) DESC, driver_name, site NULLS FIRST
    )::INT AS position,
    driver_name, site, count(*) AS violation_count
FROM entries
WHERE run_date IS NOT NULL AND driver_name IS NOT NULL
GROUP BY run_date, report_site, driver_name, site
QUALIFY position <= 20
