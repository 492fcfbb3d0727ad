SELECT min(driver_name) AS driver_name, min(site) AS site, count(*) AS violation_count
FROM report_week w
WHERE duration_s >= 30 AND rtrim(w.driver_name) <> ''
GROUP BY upper(rtrim(w.driver_name)), upper(rtrim(w.site))
ORDER BY violation_count DESC, upper(rtrim(w.driver_name)), upper(rtrim(w.site)) NULLS FIRST
LIMIT 20
