SELECT date, CAST(count(*) AS BIGINT) AS dau FROM ({{active_user_days}}) d GROUP BY date
