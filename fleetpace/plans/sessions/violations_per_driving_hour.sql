WITH usable AS (FROM spells WHERE driver_name IS NOT NULL AND start_ts < end_ts),
slices AS (
    SELECT *, lead(from_ts) OVER (PARTITION BY driver_name ORDER BY from_ts) AS to_ts
    FROM (
        SELECT driver_name, start_ts AS from_ts FROM usable
        UNION
        SELECT driver_name, end_ts FROM usable
    )
),
driving AS (
    SELECT driver_name, sum(date_diff('microsecond', from_ts, to_ts)) / 3600e6 AS total_h
    FROM slices s
    SEMI JOIN usable u ON s.driver_name = u.driver_name AND start_ts <= from_ts AND from_ts < end_ts
    GROUP BY driver_name
),
speeding AS (
    SELECT driver_name, count(*) AS n FROM counted WHERE driver_name IS NOT NULL GROUP BY 1
)
SELECT driver_name, coalesce(n, 0) AS violation_count, coalesce(total_h, 0) AS driving_hours,
    if(total_h >= 1, 100 * violation_count / total_h, NULL) AS per_100_hours
FROM speeding
FULL JOIN driving USING (driver_name)
