SELECT event_id, line_id, sent_at, plate, event_ts, speed, duration_s, category, driver_name, site,
    count(*) OVER (PARTITION BY event_id) AS versions
FROM feed_lines
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at DESC, line_id DESC) = 1
