SELECT event_id, site, speed, speed_limit,
    if(speed >= speed_limit, 'EXCESSO', 'AVALIAR') AS status, duration_s,
    CASE
        WHEN speed IS NULL OR speed < 88 THEN 'too_slow'
        WHEN speed_limit IS NULL THEN 'no_limit'
        WHEN speed < speed_limit THEN 'under_limit'
        WHEN duration_s IS NULL OR duration_s < 30 THEN 'too_short'
        WHEN event_id IN (SELECT event_id FROM counted WHERE driver_name IS NOT NULL) THEN 'counted'
        ELSE 'unnamed'
    END AS outcome,
    (
        SELECT count(*) FROM report_week w WHERE w.event_id = e.event_id AND w.duration_s >= 30
    ) AS fleet_rows,
    (
        SELECT count(*)
        FROM report_week w
        JOIN addressed_sites ON upper(rtrim(w.site)) = site_key
        WHERE w.event_id = e.event_id
    ) AS site_rows
FROM (SELECT DISTINCT * FROM raw_episodes WHERE run_date = DATE '2024-01-15') e
