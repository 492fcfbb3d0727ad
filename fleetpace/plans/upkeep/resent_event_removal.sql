SELECT event_id, plate, tracker_id, event_ts, speed, loaded_at, count(*) OVER episode AS copies,
    count(DISTINCT event_id) OVER episode AS event_ids
FROM speed_events
WINDOW episode AS (
    PARTITION BY upper(rtrim(plate)), upper(rtrim(tracker_id)), event_ts,
        if(plate IS NULL OR tracker_id IS NULL OR event_ts IS NULL, event_id, NULL)
)
QUALIFY row_number() OVER (episode ORDER BY loaded_at, event_id) = 1
