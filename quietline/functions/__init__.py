"""Column expressions and small helpers shared by the operators."""

from quietline.functions.dates import calendar_table, day_sequence, days_in_month, month_start
from quietline.functions.joins import broadcast_if_small
from quietline.functions.measures import activity_total, is_active, usage_measure_sums

__all__ = [
    "activity_total",
    "broadcast_if_small",
    "calendar_table",
    "day_sequence",
    "days_in_month",
    "is_active",
    "month_start",
    "usage_measure_sums",
]
