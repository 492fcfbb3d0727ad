WITH key_uses AS (
    SELECT key_id, event_ts, arg_max(driver_id, event_id) AS driver_id
    FROM episodes
    WHERE key_id <> '' AND driver_id <> '' AND event_ts IS NOT NULL
    GROUP BY key_id, event_ts
),
resolved AS (
    SELECT site, nullif(v.driver_name, '') AS own_name, nullif(v.driver_id, '') AS own_id,
        coalesce(own_id, arg_max(u.driver_id, u.event_ts)) AS employee
    FROM violating v
    LEFT JOIN key_uses u ON v.key_id = u.key_id AND u.event_ts <= v.event_ts
    GROUP BY event_id, site, v.driver_name, v.driver_id
)
SELECT employee AS driver_id, first(own_name ORDER BY uses DESC, own_name) AS driver_name,
    count(*) AS violations, count(employee) FILTER (own_id IS NULL) AS by_key,
    count(DISTINCT site) AS sites
FROM (SELECT *, count(own_name) OVER (PARTITION BY employee, own_name) AS uses FROM resolved)
GROUP BY employee
