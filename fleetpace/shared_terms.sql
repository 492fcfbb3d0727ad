WITH
-- The episodes with their text as stored.
registered_categories AS (
    SELECT DISTINCT upper(rtrim(category)) AS category
    FROM category_history
    WHERE category IS NOT NULL
),
raw_episodes AS (
    SELECT *,
        CASE
            WHEN upper(category) LIKE '%LEVE%' OR upper(category) LIKE '%PICKUP MEDIA%' THEN 121
            WHEN upper(rtrim(category)) IN (FROM registered_categories) THEN 88
        END AS speed_limit,
        event_ts::DATE AS event_date,
        date_trunc('week', event_ts)::DATE AS week_start,
        date_trunc('week', event_ts)::DATE + 7 AS run_date,
        ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
            'Sábado'][dayofweek(event_ts) + 1] AS weekday
    FROM speed_events
),
raw_violations AS (FROM raw_episodes WHERE speed >= speed_limit),
raw_counted AS (
    SELECT
        v.* REPLACE (
            if(rtrim(v.driver_name) <> '', v.driver_name, s.driver_name) AS driver_name,
            if(rtrim(v.key_id) <> '', v.key_id, s.key_id) AS key_id
        ),
        s.start_ts AS session_start
    FROM raw_violations v
    LEFT JOIN driver_sessions s
        ON upper(rtrim(v.plate)) = upper(rtrim(s.plate))
        AND v.event_ts BETWEEN s.start_ts AND s.end_ts
),
report_week AS (FROM raw_counted WHERE run_date = DATE '2024-01-15'),

-- The same with text in its compared form.
episodes AS (
    SELECT * REPLACE (
        upper(rtrim(plate)) AS plate, upper(rtrim(category)) AS category,
        upper(rtrim(driver_name)) AS driver_name, upper(rtrim(key_id)) AS key_id,
        upper(rtrim(site)) AS site, upper(rtrim(tracker_id)) AS tracker_id,
        upper(rtrim(address)) AS address, upper(rtrim(city)) AS city, upper(rtrim(state)) AS state,
        upper(rtrim(year_month)) AS year_month, upper(rtrim(driver_id)) AS driver_id,
        upper(rtrim(branch_code)) AS branch_code, upper(rtrim(cost_center)) AS cost_center,
        upper(rtrim(supervisor_id)) AS supervisor_id
    )
    FROM raw_episodes
),
violating AS (FROM episodes WHERE speed >= speed_limit),
timely AS (FROM violating WHERE loaded_at <= event_ts + INTERVAL 7 DAY),
counted AS (
    SELECT * REPLACE (
        upper(rtrim(plate)) AS plate, upper(rtrim(site)) AS site,
        nullif(upper(rtrim(driver_name)), '') AS driver_name
    )
    FROM raw_counted
),
spells AS (
    SELECT upper(rtrim(plate)) AS plate, start_ts, end_ts,
        nullif(upper(rtrim(driver_name)), '') AS driver_name, upper(rtrim(key_id)) AS key_id
    FROM driver_sessions
),
snapshots AS (
    SELECT upper(rtrim(plate)) AS plate, upper(rtrim(category)) AS category,
        upper(rtrim(site)) AS site, snapshot_date
    FROM category_history
),

-- Who receives reports.
address_cells AS (
    SELECT * FROM (
        SELECT site, contact_seq, unnest([1, 2, 3]) AS cell_no,
            unnest([email1, email2, email3]) AS cell
        FROM site_contacts
    )
    WHERE site IS NOT NULL AND cell IS NOT NULL
),
addressed_sites AS (
    SELECT DISTINCT site AS report_site, upper(rtrim(site)) AS site_key FROM address_cells
),

-- The feed's lines, split and typed.
feed_fields AS (
    SELECT line_id, event_id, sent_at,
        CASE WHEN regexp_full_match(payload || ';', '(("([^"]|"")*"|[^;"]*);){19}') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(payload || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)
        ] END AS f
    FROM event_feed
),
feed_verdicts AS (
    SELECT *,
        CASE
            WHEN event_id IS NULL THEN 'no_id'
            WHEN f IS NULL THEN 'bad_shape'
            WHEN f[8] IS NOT NULL AND NOT (
                regexp_full_match(
                    f[8], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                )
                AND f[8] NOT LIKE '0000%'
                AND try_cast(f[8] AS TIMESTAMP) IS NOT NULL
            ) THEN 'bad_time'
            WHEN NOT regexp_full_match(f[10], '-?\d+(\.\d+)?')
                OR NOT regexp_full_match(f[11], '-?\d+(\.\d+)?') THEN 'bad_number'
            ELSE 'ok'
        END AS verdict
    FROM feed_fields
),
feed_lines AS (
    SELECT line_id, event_id, sent_at, verdict, f[1] AS year_month, f[2] AS driver_id,
        f[3] AS driver_name, f[4] AS site, f[5] AS plate, f[6] AS tracker_id, f[7] AS key_id,
        try_cast(f[8] AS TIMESTAMP) AS event_ts,
        CASE WHEN regexp_full_match(f[9], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN epoch(try_cast(f[9][:8] AS TIME))::BIGINT
        END AS duration_s,
        try_cast(f[10] AS DOUBLE) AS distance, try_cast(f[11] AS DOUBLE) AS speed,
        f[12] AS address, f[13] AS city, f[14] AS state, f[15] AS category, f[16] AS branch_code,
        f[17] AS cost_center, f[18] AS supervisor_id, f[19] AS manager_name
    FROM (SELECT * REPLACE (if(verdict = 'ok', f, NULL) AS f) FROM feed_verdicts)
)
