SELECT date, CAST(rank AS INTEGER) AS rank, post_id, views, likes FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY views DESC, post_id ASC) AS rank
  FROM ({{post_daily_engagement}}) e
) r
WHERE rank <= 10
