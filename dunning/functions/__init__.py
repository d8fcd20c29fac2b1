"""Column expressions used across the package. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""

from dunning.functions.features import (
    amount_bucket,
    days_since_invoice,
    days_since_last_event,
    prior_success_rate,
    recovered_within,
    recovery_label,
    whole_days_between,
)
from dunning.functions.numbers import coerce_amount, round_half_even
from dunning.functions.parsing import (
    empty_as_null,
    parse_amount,
    parse_binary_label,
    parse_decimal,
    parse_flag,
    parse_iso_date,
    parse_number,
    parse_whole,
)

__all__ = [
    "amount_bucket",
    "coerce_amount",
    "days_since_invoice",
    "days_since_last_event",
    "empty_as_null",
    "parse_amount",
    "parse_binary_label",
    "parse_decimal",
    "parse_flag",
    "parse_iso_date",
    "parse_number",
    "parse_whole",
    "prior_success_rate",
    "recovered_within",
    "recovery_label",
    "round_half_even",
    "whole_days_between",
]
