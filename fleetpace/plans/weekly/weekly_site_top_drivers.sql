SELECT report_site, min(driver_name) AS driver_name, min(site) AS site, count(*) AS violation_count
FROM (SELECT *, upper(rtrim(driver_name)) AS name_key FROM report_week)
JOIN addressed_sites ON upper(rtrim(site)) = site_key
WHERE name_key <> ''
GROUP BY report_site, name_key
QUALIFY row_number() OVER (PARTITION BY report_site ORDER BY count(*) DESC, name_key) <= 20
