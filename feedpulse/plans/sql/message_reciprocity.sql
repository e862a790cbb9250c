WITH directed AS (
  SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS date, user_id, receiver_id
  FROM message_actions
  WHERE receiver_id IS NOT NULL AND receiver_id <> user_id
)
SELECT d.date,
       CAST(count(*) AS BIGINT) AS directed_pairs,
       CAST(count_if(r.user_id IS NOT NULL AND d.user_id < d.receiver_id) AS BIGINT) AS mutual_pairs,
       2.0 * count_if(r.user_id IS NOT NULL AND d.user_id < d.receiver_id) / count(*) AS mutual_share
FROM directed d
LEFT JOIN directed r ON r.date = d.date AND r.user_id = d.receiver_id AND r.receiver_id = d.user_id
GROUP BY d.date
