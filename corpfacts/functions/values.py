"""Parsing numbers that arrive as text.

Crawled values carry thousands separators and percent signs, and mark a
missing figure with ``-``, an empty string, ``N/A`` or ``(-)``.  Everything
here is a native column expression, so it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Text that stands for a missing figure on the crawled pages.
MISSING_MARKERS = ["-", "", "N/A", "(-)"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c) -> Column:
    """The value with ``,`` and ``%`` removed (no scaling)."""
    return F.translate(_col(c), ",%", "")


def is_plain_decimal(c) -> Column:
    """True when the value, without ``,`` and ``%``, is a plain decimal."""
    return F.coalesce(number_text(c).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_value(c) -> Column:
    """Clean numeric value as the nearest double; what is not a plain decimal is null."""
    text = number_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def is_marker(c) -> Column:
    """True when the trimmed value is one of the missing markers."""
    return F.coalesce(F.trim(_col(c)).isin(MISSING_MARKERS), F.lit(False))


def parse_integer(c) -> Column:
    """Integer read of a value with thousands separators; sign kept.

    Fractions are cut off.  Text that is not a number, or a number beyond 64 bits,
    is null.
    """
    text = F.translate(_col(c), ",", "")
    return F.when(text.rlike(PLAIN_DECIMAL), F.substring_index(text, ".", 1).try_cast("long"))


def parse_integer_or_zero(c) -> Column:
    """As :func:`parse_integer`, but a lone ``-``, blank or null is 0.

    Only a lone dash means zero; ``-1,200`` keeps its sign.
    """
    raw = _col(c)
    return (F.when(raw.isNull() | F.trim(raw).isin("", "-"), F.lit(0).cast("long"))
            .otherwise(parse_integer(raw)))


def parse_double_or_zero(c) -> Column:
    """Double read with commas removed; a lone ``-``, blank or null is 0."""
    raw = _col(c)
    text = F.translate(raw, ",", "")
    return (F.when(raw.isNull() | F.trim(raw).isin("", "-"), F.lit(0.0))
            .otherwise(F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))))


def digits_number(c) -> Column:
    """Whole number from text such as ``1,234,567`` or ``03월``; else null."""
    digits = F.regexp_extract(_col(c), r"([0-9][0-9,]*)", 1)
    return F.when(digits != "", F.translate(digits, ",", "").try_cast("long"))
