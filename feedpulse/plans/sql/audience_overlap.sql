SELECT DATE '2025-03-19' AS date,
       CAST(count_if(in_feed AND NOT in_messenger) AS BIGINT) AS feed_only,
       CAST(count_if(in_messenger AND NOT in_feed) AS BIGINT) AS messenger_only,
       CAST(count_if(in_feed AND in_messenger) AS BIGINT) AS both_products
FROM ({{active_user_days}}) d
WHERE date = DATE '2025-03-19'
