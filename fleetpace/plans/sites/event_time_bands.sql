SELECT DISTINCT event_id, event_date, weekday,
    date_diff('microsecond', event_date::TIMESTAMP, event_ts) / 1e6 AS seconds_of_day,
    CASE
        WHEN event_ts::TIME BETWEEN '00:00:00' AND '03:00:00' THEN '00:00 - 03:00'
        WHEN event_ts::TIME BETWEEN '03:01:00' AND '06:00:00' THEN '03:00 - 06:00'
        WHEN event_ts::TIME BETWEEN '06:01:00' AND '09:00:00' THEN '06:00 - 09:00'
        WHEN event_ts::TIME BETWEEN '09:01:00' AND '12:00:00' THEN '09:00 - 12:00'
        WHEN event_ts::TIME BETWEEN '12:00:00' AND '15:00:00' THEN '12:00 - 15:00'
        WHEN event_ts::TIME BETWEEN '15:01:00' AND '18:00:00' THEN '15:00 - 18:00'
        WHEN event_ts::TIME BETWEEN '18:01:00' AND '21:00:00' THEN '18:00 - 21:00'
        WHEN event_ts::TIME BETWEEN '21:01:00' AND '23:59:00' THEN '21:00 - 00:00'
        ELSE '0'
    END AS time_band
FROM episodes
