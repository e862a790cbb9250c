SELECT *,
  CASE WHEN metric = 'ctr' THEN avg(iqr_raw_low) OVER c6 ELSE avg(iqr_raw_low) OVER c5 END AS iqr_low,
  CASE WHEN metric = 'ctr' THEN avg(iqr_raw_up) OVER c6 ELSE avg(iqr_raw_up) OVER c5 END AS iqr_up,
  CASE WHEN metric = 'ctr' THEN avg(sigma_raw_low) OVER c6 ELSE avg(sigma_raw_low) OVER c5 END AS sigma_low,
  CASE WHEN metric = 'ctr' THEN avg(sigma_raw_up) OVER c6 ELSE avg(sigma_raw_up) OVER c5 END AS sigma_up
FROM ({{raw_bands}}) b
WINDOW c5 AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING),
       c6 AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING)
