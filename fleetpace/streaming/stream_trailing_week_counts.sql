SELECT event_date + days_later AS run_date, plate, count(*) AS violations,
    sum(coalesce(duration_s, 0))::BIGINT AS total_duration_s, max(speed) AS top_speed
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_later FROM timely WHERE plate IS NOT NULL)
GROUP BY 1, 2
