{{segment_alert_backtest}}
