WITH categories AS (
    SELECT category, coalesce(category IN (FROM registered_categories), false) AS in_history,
        CASE
            WHEN category LIKE '%LEVE%' OR category LIKE '%PICKUP MEDIA%' THEN 'light'
            WHEN category IN (FROM registered_categories) THEN 'heavy'
            ELSE 'unrated'
        END AS kind
    FROM (SELECT category FROM episodes UNION SELECT category FROM snapshots)
)
SELECT c.category, in_history, kind,
    CASE kind WHEN 'light' THEN 121 WHEN 'heavy' THEN 88 END AS speed_limit,
    count(*) FILTER (speed >= e.speed_limit) AS excesso,
    count(event_id) - excesso AS avaliar,
    max(speed) FILTER ((speed >= e.speed_limit) IS NOT TRUE) AS top_avaliar_speed
FROM categories c
LEFT JOIN episodes e ON c.category IS NOT DISTINCT FROM e.category
GROUP BY c.category, in_history, kind
