SELECT event_id, event_ts, run_date, plate, site, category, speed, speed_limit, duration_s,
    driver_name, key_id, session_start,
    coalesce(duration_s >= 30 AND event_ts IS NOT NULL, false) AS in_fleet_report
FROM raw_counted
