{{interval_metrics_history}}
