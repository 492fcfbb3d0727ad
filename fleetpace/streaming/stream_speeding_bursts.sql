WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER unit + INTERVAL 600 SECOND, true) AS opens
    FROM (SELECT DISTINCT * FROM timely WHERE plate IS NOT NULL AND tracker_id IS NOT NULL)
    WINDOW unit AS (PARTITION BY plate, tracker_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY plate, tracker_id ORDER BY event_ts) AS burst
    FROM marked
)
SELECT plate, tracker_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    count(*) AS violations, max(speed) AS top_speed
FROM numbered
GROUP BY plate, tracker_id, burst
