WITH per_episode AS (
    SELECT event_id, site, e.plate, coalesce(e.driver_name <> '', false) AS own,
        count(s.driver_name) AS badges, count(*) FILTER (s.driver_name = e.driver_name) AS agreeing
    FROM episodes e
    LEFT JOIN spells s ON e.plate = s.plate AND event_ts BETWEEN start_ts AND end_ts
    GROUP BY ALL
)
SELECT site, plate, count(*) AS events,
    count(*) FILTER (own) AS own_named,
    count(*) FILTER (NOT own AND badges > 0) AS badge_named,
    count(*) FILTER (NOT own AND badges = 0) AS unnamed,
    count(*) FILTER (own AND badges > 0 AND agreeing = 0) AS conflicts,
    (own_named + badge_named) / count(*) AS identified_share
FROM per_episode
GROUP BY site, plate
