"""Run parameters of the dormancy job and the dates derived from them.

Every date the job uses is a pure function of the run date ``D`` and the
look-back ``L``; operators receive them as arguments and never read the clock.

====================  =========================================  ==============
Name                  Definition                                 D = 2024-03-20
====================  =========================================  ==============
``cohort_month``      first day of the month of D - 3 months     2023-12-01
``as_of`` (P)         D - 5 days                                 2024-03-15
``window_start``      P - L, the first output day                2023-11-06
``loads_read``        P - L + 1 .. P, usage loads the counter    2023-11-07 ..
                      reads                                      2024-03-15
``activity_loads``    the ``activity_days`` loads ending D - 3   2023-11-07 ..
                                                                 2024-03-17
``billing_start`` (W) first day of the month of P - L            2023-11-01
``billing_end``       first day of the month of P                2024-03-01
====================  =========================================  ==============
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Snapshot status codes that put a subscriber in the cohort (exact text).
COHORT_STATUSES = ("A", "S")
# Usage source systems the daily measures accept (exact text).
USAGE_SOURCES = ("CHA", "PSA", "GPRS", "POST", "ROAM", "CHR")
# The charging-only source: its records add money but never usage.
CHARGE_ONLY_SOURCE = "CHR"
# Invoice types that are spread over days (exact text).
INVOICE_TYPES = ("B", "BN", "ET", "UB")
# Plan group given to a subscriber whose plan has no bundle group.
DEFAULT_PLAN_GROUP = "OTHER"
# Days between the run date and the as-of day, and the last usage load processed.
AS_OF_LAG_DAYS = 5
ACTIVITY_LAG_DAYS = 3
COHORT_MONTHS_BACK = 3
DEFAULT_LOOKBACK = 130
# Run date of the sample data release; jobs take any other date as an argument.
SAMPLE_RUN_DATE = dt.date(2024, 3, 20)


def parse_date(value, what: str = "date") -> dt.date:
    """Return ``value`` as a ``datetime.date``; accept ISO text. Raise on anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str) and value.strip():
        try:
            return dt.date.fromisoformat(value.strip())
        except ValueError as exc:
            raise ValueError(f"{what} {value!r} is not an ISO date (YYYY-MM-DD)") from exc
    raise ValueError(f"{what} is missing or malformed: {value!r}")


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by whole months, clamping to the month's last day like Spark's ``add_months``."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, days_in_month(dt.date(year, month, 1))))


def days_in_month(day: dt.date) -> int:
    first_next = add_months_first(day, 1)
    return (first_next - month_start(day)).days


def add_months_first(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    return dt.date(year, month + 1, 1)


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    if start > end:
        raise ValueError(f"day range is reversed: {start} > {end}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


@dataclass(frozen=True)
class RunParams:
    """Parameters of one dormancy run.

    ``run_date`` is D; ``lookback`` is L (131 = L + 1 output days);
    ``activity_days`` is how many usage loads the activity step processes,
    ending D - 3.  It defaults to L + 2 so a first run covers every load the
    idle counter reads.
    """

    run_date: dt.date = SAMPLE_RUN_DATE
    lookback: int = DEFAULT_LOOKBACK
    activity_days: int | None = None
    statuses: tuple[str, ...] = field(default=COHORT_STATUSES)
    sources: tuple[str, ...] = field(default=USAGE_SOURCES)
    invoice_types: tuple[str, ...] = field(default=INVOICE_TYPES)

    def __post_init__(self):
        object.__setattr__(self, "run_date", parse_date(self.run_date, "run date"))
        if isinstance(self.lookback, bool) or not isinstance(self.lookback, int) or self.lookback <= 0:
            raise ValueError(f"look-back must be a positive number of days, got {self.lookback!r}")
        if self.activity_days is not None and (
            not isinstance(self.activity_days, int) or self.activity_days <= 0
        ):
            raise ValueError(f"activity_days must be positive, got {self.activity_days!r}")

    # --- cohort -------------------------------------------------------------
    @property
    def cohort_month(self) -> dt.date:
        return add_months_first(self.run_date, -COHORT_MONTHS_BACK)

    @property
    def snapshot_months(self) -> tuple[dt.date, dt.date]:
        """The two snapshot months the cohort step scans (offsets -3 and -2)."""
        return (self.cohort_month, add_months_first(self.run_date, -COHORT_MONTHS_BACK + 1))

    # --- idle counter ---------------------------------------------------------
    @property
    def as_of(self) -> dt.date:
        return self.run_date - dt.timedelta(days=AS_OF_LAG_DAYS)

    @property
    def window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.lookback)

    @property
    def window_end(self) -> dt.date:
        return self.as_of

    @property
    def output_days(self) -> int:
        return self.lookback + 1

    @property
    def loads_read(self) -> tuple[dt.date, dt.date]:
        return (self.window_start + dt.timedelta(days=1), self.as_of)

    # --- usage activity -------------------------------------------------------
    @property
    def activity_loads(self) -> tuple[dt.date, dt.date]:
        end = self.run_date - dt.timedelta(days=ACTIVITY_LAG_DAYS)
        days = self.activity_days if self.activity_days is not None else self.lookback + 2
        return (end - dt.timedelta(days=days - 1), end)

    # --- invoices ---------------------------------------------------------------
    @property
    def billing_start(self) -> dt.date:
        return month_start(self.window_start)

    @property
    def billing_end(self) -> dt.date:
        """First day of the last billed month kept by the invoice filter."""
        return month_start(self.as_of)

    @property
    def prorated_months(self) -> tuple[dt.date, dt.date]:
        """First and last billed month spread over days: months starting before P."""
        return (self.billing_start, month_start(self.as_of - dt.timedelta(days=1)))

    @property
    def charge_days(self) -> tuple[dt.date, dt.date]:
        """Calendar days covered by this run's prorated charges."""
        first, last = self.prorated_months
        return (first, add_months_first(last, 1) - dt.timedelta(days=1))
