WITH usable AS (FROM spells WHERE plate IS NOT NULL AND start_ts < end_ts),
slices AS (
    SELECT *, lead(from_ts) OVER (PARTITION BY plate ORDER BY from_ts) AS to_ts
    FROM (SELECT plate, start_ts AS from_ts FROM usable UNION SELECT plate, end_ts FROM usable)
),
in_use AS (
    SELECT *, unnest(range(date_trunc('hour', from_ts), to_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM slices s
    SEMI JOIN usable u ON s.plate = u.plate AND start_ts <= from_ts AND from_ts < end_ts
),
driving AS (
    SELECT hour_start, count(DISTINCT plate) AS plates,
        sum(date_diff(
            'microsecond', greatest(from_ts, hour_start), least(to_ts, hour_start + INTERVAL 1 HOUR)
        )) / 1e6 AS total_s
    FROM in_use
    GROUP BY hour_start
),
speeding AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS n
    FROM violating
    WHERE event_ts IS NOT NULL
    GROUP BY 1
)
SELECT hour_start, coalesce(plates, 0) AS vehicles, coalesce(total_s, 0) AS driving_s,
    coalesce(n, 0) AS violations, violations * 360000 / total_s AS per_100_hours
FROM driving
FULL JOIN speeding USING (hour_start)
