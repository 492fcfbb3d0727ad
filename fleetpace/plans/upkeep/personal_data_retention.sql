WITH aged AS (
    SELECT *, coalesce(event_ts, loaded_at) < TIMESTAMP '2023-12-18' AS expired FROM speed_events
),
remaining AS (
    SELECT 'speed_events' AS table_name, * FROM aged WHERE NOT expired
    UNION ALL BY NAME
    SELECT 'speed_events' AS table_name, event_id, plate, event_ts, speed, site
    FROM aged
    WHERE expired
    UNION ALL BY NAME
    SELECT 'driver_sessions' AS table_name, *
    FROM driver_sessions
    WHERE start_ts >= TIMESTAMP '2023-12-18' OR end_ts >= TIMESTAMP '2023-12-18'
    UNION ALL BY NAME
    SELECT 'event_feed' AS table_name, event_id, line_id
    FROM feed_lines
    ANTI JOIN (SELECT event_id FROM aged WHERE expired) USING (event_id)
    WHERE coalesce(event_ts, sent_at) >= TIMESTAMP '2023-12-18'
)
SELECT table_name, event_id, line_id, plate, event_ts, speed, site, driver_name, key_id, driver_id,
    supervisor_id, manager_name, start_ts, end_ts
FROM remaining
