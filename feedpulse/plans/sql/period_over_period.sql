WITH s AS (
{{app_metric_series}}
)
SELECT s.date, s.metric, s.value,
       CASE WHEN d1.value IS NULL OR d1.value = 0 OR s.value IS NULL THEN NULL
            ELSE round_even((s.value * 100 / d1.value - 100) * 100, 0) / 100 + 0.0 END AS pct_1d,
       CASE WHEN d7.value IS NULL OR d7.value = 0 OR s.value IS NULL THEN NULL
            ELSE round_even((s.value * 100 / d7.value - 100) * 100, 0) / 100 + 0.0 END AS pct_7d
FROM s
LEFT JOIN s d1 ON d1.metric = s.metric AND d1.date = s.date - 1
LEFT JOIN s d7 ON d7.metric = s.metric AND d7.date = s.date - 7
