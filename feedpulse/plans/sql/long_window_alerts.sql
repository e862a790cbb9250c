SELECT metric, segment, ts, value, d25 - 3 * (d75 - d25) AS day_low, d75 + 3 * (d75 - d25) AS day_up,
       w25 - 3 * (w75 - w25) AS week_low, w75 + 3 * (w75 - w25) AS week_up
FROM (
  SELECT metric, segment, ts, value, row_number() OVER (PARTITION BY metric, segment ORDER BY ts) AS n,
         quantile_cont(value, 0.25) OVER day AS d25, quantile_cont(value, 0.75) OVER day AS d75,
         quantile_cont(value, 0.25) OVER week AS w25, quantile_cont(value, 0.75) OVER week AS w75
  FROM ({{metric_points_dedup}}) p WHERE value IS NOT NULL
  WINDOW day AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING),
         week AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN 672 PRECEDING AND 1 PRECEDING)
) q
WHERE n > 672 AND (value < day_low - 1e-9 OR value > day_up + 1e-9) AND (value < week_low - 1e-9 OR value > week_up + 1e-9)
