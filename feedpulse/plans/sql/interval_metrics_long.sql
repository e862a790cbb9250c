SELECT ts, metric, value FROM (
  SELECT ts, 'active_users_feed' AS metric, active_users_feed::DOUBLE AS value FROM ({{interval_metrics_history}}) h
  UNION ALL SELECT ts, 'active_users_messenger', active_users_messenger::DOUBLE FROM ({{interval_metrics_history}}) h
  UNION ALL SELECT ts, 'views', views::DOUBLE FROM ({{interval_metrics_history}}) h
  UNION ALL SELECT ts, 'likes', likes::DOUBLE FROM ({{interval_metrics_history}}) h
  UNION ALL SELECT ts, 'ctr', ctr FROM ({{interval_metrics_history}}) h
  UNION ALL SELECT ts, 'messages', messages::DOUBLE FROM ({{interval_metrics_history}}) h
) t
