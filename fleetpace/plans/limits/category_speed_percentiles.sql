SELECT category, count(*) AS violations,
    quantile_cont(speed, 0.5) AS speed_p50,
    quantile_cont(speed, 0.85) AS speed_p85,
    quantile_cont(speed, 0.99) AS speed_p99,
    max(speed) AS top_speed,
    quantile_cont(duration_s::DOUBLE, 0.5) AS duration_p50
FROM violating
GROUP BY category
