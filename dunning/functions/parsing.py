"""Parsers for text cells of uploaded feature files.

Uploads arrive as text. These expressions never fail on a bad cell: a value
that does not parse becomes NULL, so one stray line cannot stop a scoring run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any amount or count an upload may carry.
_WIDE_DECIMAL = "decimal(38,18)"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


_WHITE_SPACE = " \t\n\r\f\x0b\u00a0"


def _stripped(text: Column | str) -> Column:
    return F.btrim(_col(text), F.lit(_WHITE_SPACE))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(text: Column | str) -> Column:
    """An empty cell is NULL; any other text is kept exactly, spaces included."""
    t = _col(text)
    return F.when(t != "", t)


def parse_decimal(text: Column | str) -> Column:
    """Decimal text after trimming, as a wide decimal; anything else (including
    'NaN' and infinities) is NULL."""
    return _stripped(text).try_cast(_WIDE_DECIMAL)


def parse_number(text: Column | str) -> Column:
    """Decimal text, with an exponent or without, as the nearest double; NULL when
    it does not parse or is too large for one."""
    t = _stripped(text)
    value = F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_whole(text: Column | str, type_name: str = "int") -> Column:
    """A whole number ('2' or '2.0') as an integer; fractions, text and values
    out of range are NULL."""
    d = parse_decimal(text)
    return F.when(d == F.floor(d), d.try_cast(type_name))


def parse_amount(text: Column | str) -> Column:
    """Amount text rounded half up to cents, as decimal(14,2); NULL when it does
    not parse or does not fit."""
    return F.round(parse_decimal(text), 2).try_cast("decimal(14,2)")


def parse_iso_date(text: Column | str) -> Column:
    """An ISO 'YYYY-MM-DD' date naming a real day; anything else is NULL."""
    t = _stripped(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_flag(text: Column | str) -> Column:
    """'true'/'t' is true and 'false'/'f' is false, in any case; else NULL.
    White space around the word makes it something else."""
    t = F.lower(_col(text))
    return F.when(t.isin("true", "t"), F.lit(True)).when(t.isin("false", "f"), F.lit(False))


def parse_binary_label(text: Column | str) -> Column:
    """A 0/1 label written as a whole number; any other value is NULL."""
    v = parse_whole(text)
    return F.when(v.isin(0, 1), v)
