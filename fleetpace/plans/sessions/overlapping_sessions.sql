WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY plate, start_ts, end_ts, driver_name NULLS FIRST) AS n
    FROM (SELECT DISTINCT plate, start_ts, end_ts, driver_name FROM spells WHERE start_ts <= end_ts)
),
pairs AS (
    SELECT a.plate, a.start_ts AS start_a, a.end_ts AS end_a, a.driver_name AS driver_a,
        b.start_ts AS start_b, b.end_ts AS end_b, b.driver_name AS driver_b
    FROM numbered a
    JOIN numbered b ON a.plate = b.plate AND a.n < b.n AND b.start_ts <= a.end_ts
)
SELECT p.*, date_diff('microsecond', start_b, least(end_a, end_b)) / 1e6 AS overlap_s,
    count(DISTINCT event_id) AS events_affected
FROM pairs p
LEFT JOIN episodes e ON p.plate = e.plate AND event_ts BETWEEN start_b AND least(end_a, end_b)
GROUP BY ALL
