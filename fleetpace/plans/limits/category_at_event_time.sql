SELECT event_id, e.category, if(speed >= speed_limit, 'EXCESSO', 'AVALIAR') AS status,
    snapshot_date, s.category AS registered_category,
    CASE
        WHEN s.category LIKE '%LEVE%' OR s.category LIKE '%PICKUP MEDIA%'
            THEN if(speed >= 121, 'EXCESSO', 'AVALIAR')
        ELSE if(s.category IS NOT NULL AND speed >= 88, 'EXCESSO', 'AVALIAR')
    END AS registered_status
FROM episodes e
LEFT JOIN snapshots s
    ON e.plate = s.plate AND s.category IS NOT NULL AND snapshot_date <= event_date
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY snapshot_date DESC, s.category) = 1
