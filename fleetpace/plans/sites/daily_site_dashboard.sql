WITH dated AS (FROM counted WHERE event_ts IS NOT NULL),
calendar AS (
    SELECT site,
        unnest(generate_series(
            (SELECT min(event_date) FROM dated), (SELECT max(event_date) FROM dated), INTERVAL 1 DAY
        ))::DATE AS today
    FROM (SELECT DISTINCT site FROM dated)
)
SELECT c.site, today AS event_date,
    count(*) FILTER (d.event_date = today) AS violation_count,
    count(DISTINCT driver_name) FILTER (d.event_date = today) AS drivers,
    count(DISTINCT plate) FILTER (d.event_date = today) AS vehicles,
    max(speed) FILTER (d.event_date = today) AS top_speed,
    count(event_id) AS violations_7d,
    count(DISTINCT driver_name) AS drivers_7d
FROM calendar c
LEFT JOIN dated d ON c.site IS NOT DISTINCT FROM d.site AND d.event_date BETWEEN today - 6 AND today
GROUP BY c.site, today
