WITH RECURSIVE superiors AS (
    SELECT driver_id AS person_id,
        first(supervisor_id ORDER BY event_ts DESC NULLS LAST, event_id DESC) AS superior_id
    FROM episodes
    WHERE supervisor_id <> ''
    GROUP BY driver_id
),
people AS (
    SELECT person_id, superior_id,
        (SELECT count(*) FROM violating WHERE driver_id = person_id) AS own
    FROM (SELECT driver_id AS person_id FROM episodes UNION SELECT supervisor_id FROM episodes)
    LEFT JOIN superiors USING (person_id)
    WHERE person_id <> ''
),
walks AS (
    SELECT person_id AS reached, superior_id AS next_up, [person_id] AS path, own FROM people
    UNION ALL
    SELECT person_id, superior_id, list_append(path, person_id), walks.own
    FROM walks
    JOIN people ON person_id = next_up
    WHERE NOT list_contains(path, person_id)
)
SELECT person_id, superior_id, count(*) AS team_size, (max(len(path)) - 1)::INT AS depth,
    people.own AS own_violations, sum(walks.own)::BIGINT AS team_violations,
    count(*) FILTER (path[1] = superior_id) > 0 AS in_loop
FROM people
JOIN walks ON reached = person_id
GROUP BY person_id, superior_id, people.own
