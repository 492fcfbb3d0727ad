WITH located AS (
    SELECT *, rtrim(split_part(address, ',', 1)) AS road,
        count(*) OVER (PARTITION BY state, city, address) AS at_address
    FROM violating
    WHERE state <> '' AND road <> ''
)
SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city NULLS FIRST, road)::INT
        AS position,
    city, road, count(*) AS violations, count(DISTINCT plate) AS vehicles,
    first(address ORDER BY at_address DESC, address) AS worst_address,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share
FROM located
GROUP BY state, city, road
QUALIFY position <= 10
