SELECT start_date, source, CAST(count(*) AS BIGINT) AS new_users
FROM ({{user_first_seen}}) s
GROUP BY start_date, source
