SELECT report_site, driver_name, plate, site, tracker_id, key_id, event_ts, duration_s, distance,
    speed, address, city, state, category, weekday
FROM report_week
JOIN addressed_sites ON upper(rtrim(site)) = site_key
