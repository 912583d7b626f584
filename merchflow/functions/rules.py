"""Business rules shared by several jobs, with the source application's values."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)

# Statuses that take an order out of revenue reports (the legacy 'Returned' included).
DEAD_STATUSES = ("Cancelled", "Returned")

# Allowed payment methods per sales channel.
CHANNEL_METHODS = {
    "in_store": ("Cash", "Card"),
    "online": ("COD", "Bank Transfer", "Card", "Momo", "VNPay"),
    "dealer": ("Invoice", "Credit Terms", "Bank Transfer"),
    "marketplace": ("Handled_by_Platform",),
}

# The platform each orderable channel implies.
CHANNEL_PLATFORM = {"in_store": "physical_store", "online": "website", "dealer": "dealer_portal"}

# Return window in whole days since ordering, per request channel.
RETURN_WINDOW_DAYS = {"in_store": 7, "online": 14, "dealer": 30}

# Receipt-like stock movements add stock whatever their name.
RECEIPT_TYPES = ("Stock In", "Production", "Returns", "Transfer")
DEBT_ADD_TYPES = ("Invoice", "Adjustment", "Refund")
DEBT_TYPES = ("Invoice", "Payment Received", "Credit Approved", "Adjustment", "Refund")


@dataclass(frozen=True)
class Policy:
    """Thresholds of the source application, overridable per call."""

    low_stock: int = 20
    critical_stock: int = 10
    vip_points: int = 10_000
    loyal_points: int = 3_000
    points_rate: str = "0.0001"
    overdue_share: str = "0.9"
    warning_share: str = "0.6"
    large_stock_move: int = 500
    large_debt_amount: str = "100000000"
    edit_lock_days: int = 30
    return_windows: dict = field(default_factory=lambda: dict(RETURN_WINDOW_DAYS))


POLICY = Policy()


def is_live(status: Column | str = "delivery_status") -> Column:
    """Order still counts toward revenue: neither Cancelled nor the legacy Returned."""
    c = F.col(status) if isinstance(status, str) else status
    return ~c.isin(*DEAD_STATUSES)


def earn_points(total: Column, discount: Column, policy: Policy = POLICY) -> Column:
    """Points for a delivered order: max(1, floor((total - discount) * rate)), exact decimals."""
    raw = F.floor((total - discount) * F.lit(policy.points_rate).cast("decimal(10,4)"))
    return F.greatest(F.lit(1), raw.cast("int"))


def as_timestamp(value) -> Column:
    """Literal business-local timestamp."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def day_range(col: str, date_from, date_to) -> Column:
    """Inclusive calendar-date range on a timestamp, written as a half-open timestamp range
    so the parquet reader can push it down."""
    lo = dt.datetime.combine(date_from, dt.time())
    hi = dt.datetime.combine(date_to + dt.timedelta(days=1), dt.time())
    return (F.col(col) >= as_timestamp(lo)) & (F.col(col) < as_timestamp(hi))


def next_status(current: Column, requested: Column, channel: Column) -> Column:
    """Delivery state machine: the new status, or null when the move is refused."""
    return (
        F.when(current.isin("Pending", "Confirmed") & requested.isin("Processing", "Cancelled"), requested)
        .when((current == "Processing") & (requested == "Cancelled"), requested)
        .when((current == "Processing") & (requested == "Delivered") & (channel == "in_store"), requested)
        .when((current == "Processing") & (requested == "Shipping") & (channel != "in_store"), requested)
        .when((current == "Shipping") & (requested == "Delivered"), requested)
    )


def paging(position: Column, limit: int = 20) -> Column:
    """Page of a 1-based position with the page size clamped to 1..100."""
    size = max(1, min(100, int(limit)))
    return F.ceil(position / F.lit(size)).cast("long")
