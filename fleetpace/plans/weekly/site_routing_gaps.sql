WITH reported AS (
    SELECT site, count(*) AS n FROM violating WHERE run_date = DATE '2024-01-15' GROUP BY site
),
listed AS (
    SELECT upper(rtrim(c.site)) AS site, count(*) AS n,
        count(DISTINCT c.site) FILTER (coalesce(email1, email2, email3) IS NOT NULL) AS spellings
    FROM site_contacts c
    WHERE c.site IS NOT NULL
    GROUP BY 1
)
SELECT site, coalesce(reported.n, 0) AS violations, coalesce(listed.n, 0) AS contact_rows,
    coalesce(spellings, 0) AS report_spellings,
    CASE
        WHEN contact_rows = 0 THEN 'no_contact'
        WHEN report_spellings = 0 THEN 'no_address'
        WHEN violations = 0 THEN 'idle'
        WHEN report_spellings > 1 THEN 'doubled'
        ELSE 'routed'
    END AS routing
FROM reported
FULL JOIN listed USING (site)
