WITH s AS (
  SELECT ts, metric, value FROM (
    SELECT ts, 'active_users_feed' AS metric, active_users_feed::DOUBLE AS value FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'active_users_messenger', active_users_messenger::DOUBLE FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'views', views::DOUBLE FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'likes', likes::DOUBLE FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'ctr', ctr FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'messages', messages::DOUBLE FROM ({{interval_metrics}}) h
  ) t
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS age FROM s
)
SELECT a.metric, a.ts, a.value, b.ts AS prev_ts, b.value AS prev_value,
       CASE WHEN a.value IS NULL OR b.value IS NULL OR b.value = 0 THEN NULL
            ELSE round_even((100 - a.value * 100 / b.value) * 100, 0) / 100 + 0.0 END AS deviation_pct
FROM ranked a LEFT JOIN ranked b ON b.metric = a.metric AND b.age = 2
WHERE a.age = 1
