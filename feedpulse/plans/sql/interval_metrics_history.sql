SELECT f.ts, CAST(f.ts AS DATE) AS date, active_users_feed, active_users_messenger, views, likes, ctr, messages
FROM ({{feed_intervals}}) f JOIN ({{messenger_intervals}}) m ON f.ts = m.ts
