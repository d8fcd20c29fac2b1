"""Per-row feature expressions: the recovery label, invoice ages and the amount bucket."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunning.schema import AMOUNT_BUCKETS, AMOUNT_EDGES, RECOVERY_DAYS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recovered_within(invoice: Column | str, payment: Column | str, days: int = RECOVERY_DAYS) -> Column:
    """True when the invoice was paid on or before day ``days`` after the invoice date.

    Payment before the invoice date also counts. A missing date on either side
    gives false, never NULL.
    """
    paid_in_time = _col(payment) <= F.date_add(_col(invoice), days)
    return F.coalesce(paid_in_time, F.lit(False))


def recovery_label(invoice: Column | str, payment: Column | str, days: int = RECOVERY_DAYS) -> Column:
    """The recovery rule as the 0/1 integer training target."""
    return recovered_within(invoice, payment, days).cast("int")


def amount_bucket(amount: Column | str, edges: tuple[float, ...] = AMOUNT_EDGES) -> Column:
    """'low' below 25, 'mid' below 100, 'high' below 500, otherwise 'very_high'.

    A NULL amount falls through to 'very_high' and negative amounts are 'low',
    as in the source view.
    """
    a = _col(amount)
    expr = None
    for edge, name in zip(edges, AMOUNT_BUCKETS):
        expr = F.when(a < edge, name) if expr is None else expr.when(a < edge, name)
    return expr.otherwise(AMOUNT_BUCKETS[len(edges)])


def prior_success_rate(successes: Column | str, total: Column | str) -> Column:
    """Share of a customer's earlier attempts that succeeded; NULL without history."""
    return F.when(_col(total) > 0, _col(successes) / _col(total))


def _time_of_day(ts: Column) -> Column:
    """Seconds since midnight of a wall-clock timestamp, microseconds included."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (timestamp_ntz), truncated
    toward zero; negative when ``end`` is earlier.

    Computed from calendar dates and wall-clock times only, so the result does
    not depend on the session time zone or its daylight-saving changes.
    """
    a, b = _col(start), _col(end)
    days = F.datediff(F.to_date(b), F.to_date(a))
    ta, tb = _time_of_day(a), _time_of_day(b)
    return (
        F.when((days > 0) & (tb < ta), days - 1)
        .when((days < 0) & (tb > ta), days + 1)
        .otherwise(days)
    )


def days_since_invoice(auth_ts: Column | str, invoice_date: Column | str) -> Column:
    """Whole days from invoice-date midnight to authorisation, truncated, at least 0.

    Either input NULL gives 0.
    """
    midnight = _col(invoice_date).cast("timestamp_ntz")
    days = whole_days_between(midnight, F.coalesce(_col(auth_ts), midnight))
    return F.coalesce(F.greatest(F.lit(0), days), F.lit(0)).cast("int")


def days_since_last_event(
    capture_ts: Column | str, auth_ts: Column | str, as_of: dt.datetime
) -> Column:
    """Whole 24-hour periods from the last payment event (capture, else
    authorisation) to ``as_of``, truncated toward zero; may be negative.
    999 when neither event is known."""
    last_event = F.coalesce(_col(capture_ts), _col(auth_ts))
    days = whole_days_between(last_event, F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    return F.coalesce(days, F.lit(999)).cast("int")
