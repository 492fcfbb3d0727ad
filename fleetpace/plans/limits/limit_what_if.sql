WITH scenarios AS (
    SELECT *, unnest([0, 30, 60]) AS min_duration_s
    FROM (
        SELECT *, unnest([80, 88, 96]) AS heavy_limit
        FROM (SELECT unnest([111, 121, 131]) AS light_limit)
    )
)
SELECT light_limit, heavy_limit, min_duration_s, count(event_id) AS violations,
    count(DISTINCT plate) AS vehicles, count(DISTINCT site) AS sites
FROM scenarios
LEFT JOIN episodes
    ON speed >= CASE speed_limit WHEN 121 THEN light_limit WHEN 88 THEN heavy_limit END
    AND (min_duration_s = 0 OR duration_s >= min_duration_s)
GROUP BY ALL
