WITH loaded AS (SELECT DISTINCT * FROM speed_events),
applied AS (
    SELECT w.*
    FROM (
        FROM feed_lines
        WHERE verdict = 'ok'
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at DESC, line_id DESC) = 1
    ) w
    LEFT JOIN loaded s USING (event_id)
    WHERE s.loaded_at IS NULL OR sent_at > s.loaded_at
),
sides AS (
    SELECT *, false AS corrected FROM loaded
    UNION ALL BY NAME
    SELECT *, true AS corrected FROM loaded ANTI JOIN applied USING (event_id)
    UNION ALL BY NAME
    SELECT *, true AS corrected FROM applied
),
blamed AS (
    SELECT corrected, date_trunc('week', event_ts)::DATE + 7 AS run_date, duration_s,
        upper(rtrim(if(rtrim(e.driver_name) <> '', e.driver_name, s.driver_name))) AS driver_name,
        upper(rtrim(site)) AS site
    FROM sides e
    LEFT JOIN spells s ON upper(rtrim(e.plate)) = s.plate AND event_ts BETWEEN start_ts AND end_ts
    WHERE speed >= CASE
        WHEN upper(category) LIKE '%LEVE%' OR upper(category) LIKE '%PICKUP MEDIA%' THEN 121
        WHEN upper(rtrim(category)) IN (FROM registered_categories) THEN 88
    END
),
ranked AS (
    SELECT corrected, run_date, report_site, driver_name, site, count(*) AS n,
        row_number() OVER (
            PARTITION BY corrected, run_date, report_site
            ORDER BY count(*) DESC, driver_name, site NULLS FIRST
        ) AS position
    FROM (
        FROM blamed WHERE duration_s >= 30
        UNION ALL BY NAME
        FROM blamed JOIN addressed_sites ON site = site_key
    )
    WHERE run_date IS NOT NULL AND driver_name <> ''
    GROUP BY corrected, run_date, report_site, driver_name, site
),
paired AS (
    SELECT run_date, report_site, driver_name, site,
        coalesce(max(n) FILTER (NOT corrected), 0) AS count_before,
        max(position) FILTER (NOT corrected) AS position_before,
        coalesce(max(n) FILTER (corrected), 0) AS count_after,
        max(position) FILTER (corrected) AS position_after
    FROM ranked
    GROUP BY ALL
)
SELECT run_date, report_site, driver_name, site,
    CASE
        WHEN position_before <= 20 AND position_after <= 20
            THEN if(count_before <> count_after, 'recounted', NULL)
        WHEN position_before <= 20 THEN 'cleared'
        WHEN position_after <= 20 THEN 'named'
    END AS notice,
    count_before, position_before, count_after, position_after
FROM paired
WHERE notice IS NOT NULL
