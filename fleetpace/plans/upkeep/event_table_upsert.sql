WITH stored AS (SELECT DISTINCT * FROM speed_events),
winners AS (
    FROM feed_lines
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at DESC, line_id DESC) = 1
),
applied AS (
    SELECT w.* EXCLUDE (line_id, verdict, sent_at), sent_at AS loaded_at,
        if(s.event_id IS NULL, 'inserted', 'updated') AS change
    FROM winners w
    LEFT JOIN stored s ON s.event_id = w.event_id
    WHERE s.event_id IS NULL OR sent_at > s.loaded_at
)
SELECT *, 'kept' AS change FROM stored ANTI JOIN applied USING (event_id)
UNION ALL BY NAME
FROM applied
