WITH totals AS (
    SELECT (3 - bit_count(grouping(year_month, branch_code, cost_center)))::INT AS level,
        year_month, branch_code, cost_center, count(*) AS violations,
        count(DISTINCT plate) AS vehicles,
        sum(coalesce(duration_s, 0))::BIGINT AS total_duration_s,
        avg(speed - speed_limit) AS mean_excess
    FROM violating
    GROUP BY ROLLUP (year_month, branch_code, cost_center)
    HAVING count(*) > 0
)
SELECT t.*, t.violations / parent.violations AS parent_share
FROM totals t
LEFT JOIN totals parent
    ON parent.level = t.level - 1
    AND (parent.level < 1 OR parent.year_month IS NOT DISTINCT FROM t.year_month)
    AND (parent.level < 2 OR parent.branch_code IS NOT DISTINCT FROM t.branch_code)
