WITH attributes AS (
    SELECT nullif(site, '') AS site, nullif(category, '') AS category, nullif(city, '') AS city,
        (dayofweek(event_ts) + 1)::INT AS day_of_week, (hour(event_ts) // 3 * 3)::INT AS from_hour,
        coalesce(speed >= speed_limit, false) AS is_violation
    FROM episodes
)
SELECT site, category, city, day_of_week, from_hour, count(*) AS episodes,
    count(*) FILTER (is_violation) AS violations,
    avg(is_violation::INT) AS confidence,
    confidence / (SELECT nullif(avg(is_violation::INT), 0) FROM attributes) AS lift
FROM attributes
GROUP BY CUBE (site, category, city, day_of_week, from_hour)
HAVING count(*) * 200 >= (SELECT count(*) FROM attributes)
    AND grouping(site, category, city, day_of_week, from_hour) < 31
    AND (site IS NULL)::INT = grouping(site)
    AND (category IS NULL)::INT = grouping(category)
    AND (city IS NULL)::INT = grouping(city)
    AND (day_of_week IS NULL)::INT = grouping(day_of_week)
    AND (from_hour IS NULL)::INT = grouping(from_hour)
