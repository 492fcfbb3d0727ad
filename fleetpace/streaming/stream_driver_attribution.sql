SELECT event_id, e.plate, event_ts,
    if(rtrim(e.driver_name) <> '', e.driver_name, s.driver_name) AS driver_name,
    if(rtrim(e.key_id) <> '', e.key_id, s.key_id) AS key_id,
    start_ts AS session_start, end_ts AS session_end
FROM speed_events e
LEFT JOIN driver_sessions s
    ON upper(rtrim(e.plate)) = upper(rtrim(s.plate)) AND event_ts BETWEEN start_ts AND end_ts
WHERE speed >= 88
