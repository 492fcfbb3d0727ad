WITH event_checks AS (
    SELECT 'speed_events' AS table_name, count(*) AS total_rows,
        count(*) FILTER (coalesce(rtrim(plate), '') = '') AS no_plate,
        count(*) FILTER (event_ts IS NULL) AS no_time,
        count(*) FILTER (speed IS NULL OR speed <= 0) AS bad_speed,
        count(*) FILTER (duration_s IS NULL OR duration_s < 0) AS bad_duration,
        count(*) FILTER (coalesce(rtrim(category), '') = '') AS no_category,
        count(*) FILTER (coalesce(rtrim(site), '') = '') AS no_site,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM speed_events)) AS repeated_row
    FROM speed_events
),
session_checks AS (
    SELECT 'driver_sessions' AS table_name, count(*) AS total_rows,
        count(*) FILTER (coalesce(rtrim(plate), '') = '') AS no_plate,
        count(*) FILTER (start_ts IS NULL OR end_ts IS NULL) AS open_ended,
        count(*) FILTER (end_ts < start_ts) AS reversed,
        count(*) FILTER (coalesce(rtrim(driver_name), '') = '') AS no_driver,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_sessions)) AS repeated_row
    FROM driver_sessions
),
register_checks AS (
    SELECT 'category_history' AS table_name, count(*) AS total_rows,
        count(*) FILTER (coalesce(rtrim(category), '') = '') AS no_category
    FROM category_history
),
contact_checks AS (
    SELECT 'site_contacts' AS table_name, count(*) AS total_rows,
        count(*) FILTER (coalesce(rtrim(site), '') = '') AS no_site,
        count(*) FILTER (rtrim(concat(email1, email2, email3)) = '') AS no_address
    FROM site_contacts
),
all_checks AS (
    FROM event_checks
    UNION ALL BY NAME FROM session_checks
    UNION ALL BY NAME FROM register_checks
    UNION ALL BY NAME FROM contact_checks
)
SELECT table_name, check_name, failed_rows, total_rows
FROM all_checks
UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
