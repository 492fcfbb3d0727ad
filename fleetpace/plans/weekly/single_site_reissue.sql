SELECT row_number() OVER (ORDER BY count(*) DESC, name_key)::INT AS position,
    min(driver_name) AS driver_name, count(*) AS violation_count
FROM (SELECT *, upper(rtrim(driver_name)) AS name_key FROM raw_counted)
WHERE run_date = DATE '2024-01-08' AND upper(rtrim(site)) = 'PONTE D''ARVELA' AND name_key <> ''
GROUP BY name_key
QUALIFY position <= 20
