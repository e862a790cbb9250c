SELECT *,
  value IS NOT NULL AND iqr_low IS NOT NULL AND sigma_low IS NOT NULL
  AND (value < iqr_low OR value > iqr_up) AND (value < sigma_low OR value > sigma_up) AS fires,
  CASE WHEN metric = 'ctr' THEN round_even(value * 100, 0) / 100 ELSE value END AS shown_value,
  CASE WHEN value IS NULL OR prev_value IS NULL OR prev_value = 0 THEN NULL
       ELSE round_even((100 - value * 100 / prev_value) * 100, 0) / 100 + 0.0 END AS deviation_pct
FROM (
  SELECT *,
    CASE WHEN metric = 'ctr' THEN avg(iqr_raw_low) OVER p6 ELSE avg(iqr_raw_low) OVER p5 END AS iqr_low,
    CASE WHEN metric = 'ctr' THEN avg(iqr_raw_up) OVER p6 ELSE avg(iqr_raw_up) OVER p5 END AS iqr_up,
    CASE WHEN metric = 'ctr' THEN avg(sigma_raw_low) OVER p6 ELSE avg(sigma_raw_low) OVER p5 END AS sigma_low,
    CASE WHEN metric = 'ctr' THEN avg(sigma_raw_up) OVER p6 ELSE avg(sigma_raw_up) OVER p5 END AS sigma_up
  FROM ({{raw_bands}}) b
  WINDOW p5 AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         p6 AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
) v
