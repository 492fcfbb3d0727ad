WITH first_seen AS (
    FROM address_cells
    QUALIFY row_number() OVER (PARTITION BY site, cell ORDER BY contact_seq, cell_no) = 1
),
lists AS (
    SELECT site AS report_site, string_agg(cell, ';' ORDER BY contact_seq, cell_no) AS emails
    FROM first_seen
    GROUP BY site
)
SELECT *,
    [
        regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        FOR piece IN string_split(replace(emails, ',', ';'), ';')
    ] AS recipients,
    array_to_string(recipients, ', ') AS to_header
FROM lists
