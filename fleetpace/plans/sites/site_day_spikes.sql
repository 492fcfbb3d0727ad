WITH placed AS (FROM violating WHERE event_ts IS NOT NULL AND site IS NOT NULL),
calendar AS (
    SELECT site,
        unnest(generate_series(
            (SELECT min(event_date) FROM placed),
            (SELECT max(event_date) FROM placed),
            INTERVAL 1 DAY
        ))::DATE AS event_date
    FROM (SELECT DISTINCT site FROM placed)
),
daily AS (
    SELECT site, event_date, count(event_id) AS violations,
        median(count(event_id)) OVER (PARTITION BY site, dayofweek(event_date)) AS usual
    FROM calendar
    LEFT JOIN placed USING (site, event_date)
    GROUP BY site, event_date
)
SELECT *, median(abs(violations - usual)) OVER (PARTITION BY site, dayofweek(event_date)) AS spread,
    (violations - usual) / greatest(spread, 1) AS score
FROM daily
QUALIFY score >= 5
