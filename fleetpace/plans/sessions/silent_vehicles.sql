WITH signs AS (
    SELECT plate, event_ts AS seen FROM episodes
    UNION ALL
    SELECT plate, start_ts FROM spells
    UNION ALL
    SELECT plate, end_ts FROM spells
)
SELECT r.plate, min(site) AS site, max(seen) AS last_seen,
    (DATE '2024-01-15' - last_seen::DATE)::INT AS silent_days
FROM snapshots r
LEFT JOIN signs ON r.plate = signs.plate AND seen < TIMESTAMP '2024-01-15'
WHERE r.plate IS NOT NULL AND snapshot_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'
GROUP BY r.plate
HAVING last_seen IS NULL OR last_seen < TIMESTAMP '2024-01-08'
