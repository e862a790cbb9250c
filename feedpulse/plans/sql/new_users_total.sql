SELECT CAST(d.date AS DATE) AS date, CAST(coalesce(sum(n.new_users), 0) AS BIGINT) AS new_users
FROM (SELECT unnest(generate_series(DATE '2025-03-12', DATE '2025-03-19', INTERVAL 1 DAY)) AS date) d
LEFT JOIN ({{new_users_by_source}}) n ON n.start_date = CAST(d.date AS DATE)
GROUP BY 1
