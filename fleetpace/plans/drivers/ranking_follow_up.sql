WITH counts AS (
    SELECT week_start, site, driver_name, count(*) AS n,
        row_number() OVER (PARTITION BY week_start, site ORDER BY count(*) DESC, driver_name) <= 20
            AS listed
    FROM counted
    WHERE driver_name IS NOT NULL AND event_ts IS NOT NULL AND site IS NOT NULL
    GROUP BY week_start, site, driver_name
),
followed AS (
    SELECT *, (
        SELECT coalesce(sum(later.n), 0)
        FROM counts later
        WHERE later.driver_name = c.driver_name AND later.week_start = c.week_start + 7
    ) AS next_n
    FROM counts c
    WHERE week_start < (SELECT max(week_start) FROM counts)
)
SELECT week_start, site, listed, count(*) AS drivers, sum(n)::BIGINT AS violation_count,
    sum(next_n)::BIGINT AS next_count, count(*) FILTER (next_n < n) AS improved
FROM followed
GROUP BY ALL
