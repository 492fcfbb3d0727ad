SELECT run_date, site,
    row_number() OVER (PARTITION BY run_date, site ORDER BY count(*) DESC, driver_name)::INT
        AS position,
    driver_name, count(*) AS violation_count
FROM counted
WHERE driver_name IS NOT NULL AND event_ts IS NOT NULL AND site IS NOT NULL
GROUP BY run_date, site, driver_name
QUALIFY position <= 20
