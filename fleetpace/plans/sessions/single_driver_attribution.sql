WITH chosen AS (
    SELECT event_id, nullif(e.driver_name, '') AS own,
        first(s.driver_name ORDER BY start_ts DESC, s.driver_name)
            FILTER (event_ts <= end_ts) AS spanning,
        first(s.driver_name ORDER BY end_ts DESC, s.driver_name)
            FILTER (event_ts > end_ts) AS recent,
        count(DISTINCT s.driver_name) FILTER (event_ts <= end_ts) AS candidates
    FROM episodes e
    LEFT JOIN spells s
        ON e.plate = s.plate AND s.driver_name IS NOT NULL AND start_ts <= end_ts
        AND event_ts BETWEEN start_ts AND end_ts + INTERVAL 30 MINUTE
    GROUP BY 1, 2
)
SELECT event_id, coalesce(own, spanning, recent) AS driver_name,
    CASE
        WHEN own IS NOT NULL THEN 'own'
        WHEN spanning IS NOT NULL THEN 'session'
        WHEN recent IS NOT NULL THEN 'recent'
        ELSE 'none'
    END AS basis,
    candidates
FROM chosen
