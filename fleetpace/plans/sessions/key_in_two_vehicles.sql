WITH usable AS (FROM spells WHERE key_id <> '' AND plate <> '' AND start_ts < end_ts),
slices AS (
    SELECT *, lead(from_ts) OVER (PARTITION BY key_id ORDER BY from_ts) AS to_ts
    FROM (SELECT key_id, start_ts AS from_ts FROM usable UNION SELECT key_id, end_ts FROM usable)
),
doubled AS (
    SELECT s.key_id, from_ts, to_ts, list(DISTINCT plate) AS plates,
        from_ts IS DISTINCT FROM lag(to_ts) OVER (PARTITION BY s.key_id ORDER BY from_ts) AS opens
    FROM slices s
    JOIN usable u ON s.key_id = u.key_id AND start_ts <= from_ts AND from_ts < end_ts
    GROUP BY s.key_id, from_ts, to_ts
    HAVING count(DISTINCT plate) > 1
)
SELECT key_id, min(from_ts) AS from_ts, max(to_ts) AS to_ts, max(len(plates))::INT AS peak_vehicles,
    list_sort(list_distinct(flatten(list(plates)))) AS plates
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY key_id ORDER BY from_ts) AS period FROM doubled)
GROUP BY key_id, period
