SELECT DISTINCT event_id, plate, event_ts, speed, speed_limit, site,
    coalesce(spellings, []) AS report_sites
FROM raw_violations
LEFT JOIN (
    SELECT site_key, list(report_site ORDER BY report_site) AS spellings
    FROM addressed_sites
    GROUP BY site_key
) ON upper(rtrim(site)) = site_key
