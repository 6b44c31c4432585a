"""Column expressions shared by the jobs (all built-in Spark functions)."""

from purchase_analytics.functions.scalars import (
    PAID_STATUSES, end_of_day_ts, event_order, is_paid_status,
    to_money, utc_date, utc_iso_seconds,
)
