SELECT run_date, site,
    count(*) FILTER (loaded_at < run_date) AS published_count,
    count(*) FILTER (loaded_at >= run_date) AS late_count,
    count(*) AS restated_count,
    rank() OVER (PARTITION BY run_date ORDER BY published_count DESC)::INT AS published_rank,
    rank() OVER (PARTITION BY run_date ORDER BY restated_count DESC)::INT AS restated_rank,
    max(loaded_at) AS complete_at
FROM violating
WHERE event_ts IS NOT NULL
GROUP BY run_date, site
