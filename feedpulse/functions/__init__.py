"""Column expressions shared by the operators."""

from feedpulse.functions.columns import (
    alert_deviation,
    count_action,
    day_bounds,
    in_days,
    pct_change,
    quarter_hour,
    round_half_even,
    safe_ratio,
    utc_date,
)

__all__ = [
    "alert_deviation",
    "count_action",
    "day_bounds",
    "in_days",
    "pct_change",
    "quarter_hour",
    "round_half_even",
    "safe_ratio",
    "utc_date",
]
