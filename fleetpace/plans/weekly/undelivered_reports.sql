WITH due AS (
    SELECT run_date, NULL::VARCHAR AS report_site, count(*) AS detail_rows
    FROM counted
    WHERE duration_s >= 30
    GROUP BY run_date
    UNION ALL
    SELECT run_date, report_site, count(*)
    FROM counted
    JOIN addressed_sites ON site = site_key
    GROUP BY run_date, report_site
)
SELECT due.*, count(attempt_id) AS attempts,
    first(outcome ORDER BY attempted_at DESC, attempt_id DESC) AS last_outcome
FROM due
LEFT JOIN delivery_log log
    ON due.run_date = log.run_date AND due.report_site IS NOT DISTINCT FROM log.report_site
WHERE due.run_date <= DATE '2024-01-15'
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'sent') = 0
