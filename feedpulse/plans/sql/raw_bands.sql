SELECT *,
       q25 - 3 * (q75 - q25) AS iqr_raw_low, q75 + 3 * (q75 - q25) AS iqr_raw_up,
       mean - 3 * sd AS sigma_raw_low, mean + 3 * sd AS sigma_raw_up,
       lag(value) OVER (PARTITION BY metric, segment ORDER BY ts) AS prev_value
FROM (
  SELECT *,
    CASE WHEN metric = 'ctr'
         THEN CASE WHEN count(value) OVER t6 = 6 THEN quantile_cont(value, 0.25) OVER t6 END
         ELSE CASE WHEN count(value) OVER t5 = 5 THEN quantile_cont(value, 0.25) OVER t5 END END AS q25,
    CASE WHEN metric = 'ctr'
         THEN CASE WHEN count(value) OVER t6 = 6 THEN quantile_cont(value, 0.75) OVER t6 END
         ELSE CASE WHEN count(value) OVER t5 = 5 THEN quantile_cont(value, 0.75) OVER t5 END END AS q75,
    CASE WHEN metric = 'ctr'
         THEN CASE WHEN count(value) OVER t6 = 6 THEN avg(value) OVER t6 END
         ELSE CASE WHEN count(value) OVER t5 = 5 THEN avg(value) OVER t5 END END AS mean,
    CASE WHEN metric = 'ctr'
         THEN CASE WHEN count(value) OVER t6 = 6 THEN stddev_samp(value) OVER t6 END
         ELSE CASE WHEN count(value) OVER t5 = 5 THEN stddev_samp(value) OVER t5 END END AS sd
  FROM series
  WINDOW t5 AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         t6 AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
) r
