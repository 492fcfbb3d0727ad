WITH pieces AS (
    SELECT upper(rtrim(site)) AS site, unnest(string_split(replace(cell, ',', ';'), ';')) AS piece
    FROM address_cells
),
mailboxes AS (
    SELECT DISTINCT site,
        lower(regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS mailbox
    FROM pieces
    WHERE contains(piece, '@')
)
SELECT mailbox, list_sort(list(DISTINCT site)) AS sites, count(*) AS violation_count,
    count(DISTINCT driver_name) AS drivers
FROM counted
JOIN mailboxes USING (site)
WHERE run_date = DATE '2024-01-15'
GROUP BY mailbox
