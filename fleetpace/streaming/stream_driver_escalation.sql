WITH RECURSIVE numbered AS (
    SELECT DISTINCT event_id, driver_id, event_ts, supervisor_id FROM timely WHERE driver_id <> ''
),
eligible AS (
    SELECT v.*, count(*) AS recent_violations
    FROM numbered v
    JOIN numbered earlier
        ON earlier.driver_id = v.driver_id
        AND earlier.event_ts BETWEEN v.event_ts - INTERVAL 24 HOUR AND v.event_ts
        AND (earlier.event_ts < v.event_ts OR earlier.event_id <= v.event_id)
    GROUP BY ALL
    HAVING count(*) >= 3
),
escalations AS (
    (SELECT DISTINCT ON (driver_id) * FROM eligible ORDER BY event_ts, event_id)
    UNION ALL
    SELECT e.*
    FROM escalations previous
    JOIN eligible e
        ON e.driver_id = previous.driver_id AND e.event_ts > previous.event_ts + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY e.driver_id ORDER BY e.event_ts, e.event_id) = 1
)
FROM escalations
