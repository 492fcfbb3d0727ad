SELECT driver_name, plate, site, tracker_id, key_id, event_ts, duration_s, distance, speed,
    address, city, state, category, weekday
FROM report_week
WHERE duration_s >= 30
