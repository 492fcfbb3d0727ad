WITH counts AS (
    SELECT driver_name, count(*) AS violation_count, sum(count(*)) OVER () AS total
    FROM counted
    WHERE driver_name IS NOT NULL AND duration_s >= 30
    GROUP BY driver_name
)
SELECT driver_name, violation_count, row_number() OVER ranking AS position,
    position / count(*) OVER () AS driver_share,
    sum(violation_count) OVER ranking / total AS cumulative_share,
    (sum(violation_count) OVER ranking - violation_count) * 5 < total * 4 AS in_core
FROM counts
WINDOW ranking AS (ORDER BY violation_count DESC, driver_name)
