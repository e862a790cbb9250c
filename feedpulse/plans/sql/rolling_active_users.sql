WITH days AS (
  SELECT DISTINCT date, user_id FROM ({{active_user_days}}) a
), calendar AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM days
)
SELECT c.date,
       CAST(count(DISTINCT CASE WHEN d.date = c.date THEN d.user_id END) AS BIGINT) AS dau,
       CAST(count(DISTINCT CASE WHEN d.date > c.date - 7 THEN d.user_id END) AS BIGINT) AS wau,
       CAST(count(DISTINCT d.user_id) AS BIGINT) AS mau,
       CASE WHEN count(DISTINCT d.user_id) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN d.date = c.date THEN d.user_id END)::DOUBLE / count(DISTINCT d.user_id) END
         AS stickiness
FROM calendar c
LEFT JOIN days d ON d.date <= c.date AND d.date > c.date - 28
GROUP BY c.date
