"""Numeric helpers for scoring output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_amount(amount: Column | str, from_text: bool = False) -> Column:
    """The amount as a double; missing, NaN or non-numeric values become 0.

    Used for the expected value only: the model itself sees the fill value of a
    missing amount, while the value calculation treats it as nothing to recover.
    Set ``from_text`` when the column still holds text.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    as_double = a.try_cast("double") if from_text else a.cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(None).cast("double")), F.lit(0.0))


def round_half_even(x: Column | str, places: int) -> Column:
    """Round the double ``x * 10**places`` half to even and scale back.

    This rounds the binary double, so 0.575 (stored just below) gives 0.57,
    matching how the scores are shown and exported.
    """
    c = F.col(x) if isinstance(x, str) else x
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
