"""DataFrame -> DataFrame building blocks of the dormancy job."""

from quietline.operators.charges import align_charges, filter_invoices, monthly_charges, prorate_daily
from quietline.operators.cohort import (
    check_unique_keys,
    cohort_profile,
    filter_cohort,
    join_price_plan,
    join_subscriber,
    project_profile,
)
from quietline.operators.ledger import (
    daily_ledger,
    densify_days,
    flag_activity,
    union_periods,
    union_usage_charges,
)
from quietline.operators.streaks import idle_days, idle_streak, previous_day
from quietline.operators.usage import daily_usage, filter_usage, restrict_to_cohort

__all__ = [
    "align_charges",
    "check_unique_keys",
    "cohort_profile",
    "daily_ledger",
    "daily_usage",
    "densify_days",
    "filter_cohort",
    "filter_invoices",
    "filter_usage",
    "flag_activity",
    "idle_days",
    "idle_streak",
    "join_price_plan",
    "join_subscriber",
    "monthly_charges",
    "previous_day",
    "project_profile",
    "prorate_daily",
    "restrict_to_cohort",
    "union_periods",
    "union_usage_charges",
]
