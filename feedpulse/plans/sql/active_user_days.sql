SELECT date, user_id, bool_or(in_feed) AS in_feed, bool_or(in_messenger) AS in_messenger
FROM (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, user_id, TRUE AS in_feed, FALSE AS in_messenger FROM feed_actions
  UNION ALL
  SELECT CAST(timezone('UTC', time) AS DATE), user_id, FALSE, TRUE FROM message_actions
) t
GROUP BY date, user_id
