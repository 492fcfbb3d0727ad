WITH RECURSIVE links AS (
    SELECT driver_name, nullif(key_id, '') AS key_id FROM episodes WHERE driver_name <> ''
    UNION
    SELECT driver_name, nullif(key_id, '') FROM spells WHERE driver_name IS NOT NULL
),
reachable AS (
    SELECT driver_name, driver_name AS other FROM links
    UNION
    SELECT r.driver_name, b.driver_name
    FROM reachable r
    JOIN links a ON a.driver_name = r.other
    JOIN links b ON b.key_id = a.key_id
)
SELECT r.driver_name, min(other) AS group_name, count(DISTINCT other) AS group_names,
    count(DISTINCT key_id) AS group_keys
FROM reachable r
JOIN links ON links.driver_name = r.other
GROUP BY r.driver_name
