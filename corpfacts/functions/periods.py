"""Period and day labels.

Month labels come as ``yyyy/MM``, ``yyyy.MM``, ``yyyy년MM월`` or ``yy년MM월``
(two-digit years are 20yy), optionally followed by ``(E)`` for an estimate
or ``(P)`` for a provisional figure.  A month becomes its first day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ESTIMATE_SUFFIX = r"\((E|P)\)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_estimate(c) -> Column:
    """The label without a trailing ``(E)`` or ``(P)`` marker."""
    label = _col(c)
    return F.when(label.contains("("),
                  F.regexp_replace(label, r"\s*\((E|P)\)\s*$", "")).otherwise(label)


def is_estimate(c) -> Column:
    """True when the label ends in ``(E)`` or ``(P)``; null label gives false."""
    return F.coalesce(F.trim(_col(c)).rlike(ESTIMATE_SUFFIX), F.lit(False))


def slash_month(c) -> Column:
    """First day of the month for ``yyyy/MM`` or ``yyyy.MM`` (marker removed).

    A pattern guard admits only valid months, after which ``make_date`` on
    the fixed positions is exact and cheap (no per-row formatting).
    """
    text = F.trim(strip_estimate(c))
    valid = text.rlike(r"^[0-9]{4}[/.](0[1-9]|1[0-2])$")
    return F.when(valid, F.make_date(F.substring(text, 1, 4).cast("int"),
                                     F.substring(text, 6, 2).cast("int"), F.lit(1)))


def korean_month(c) -> Column:
    """First day of the month for ``yyyy년MM월`` or ``yy년MM월`` (20yy)."""
    text = F.trim(strip_estimate(c))
    pattern = r"^([0-9]{2}|[0-9]{4})년(0[1-9]|1[0-2])월$"
    year = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2).cast("int")
    full_year = F.when(F.length(year) == 2, F.lit(2000) + year.cast("int")).otherwise(year.cast("int"))
    return F.when(text.rlike(pattern), F.make_date(full_year, month, F.lit(1)))


def any_month(c) -> Column:
    """First day of the month for any supported month label, else null."""
    return F.coalesce(slash_month(c), korean_month(c))


def parse_day(c) -> Column:
    """Date from ``yyyy-MM-dd``, ``yyyy/MM/dd``, ``yyyy.MM.dd`` or ``yyyyMMdd``."""
    text = F.trim(_col(c))
    compact = F.when(
        text.rlike(r"^[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}$") | text.rlike(r"^[0-9]{8}$"),
        F.translate(text, "-/.", ""))
    return F.try_to_date(compact, "yyyyMMdd")


def compact_day(c) -> Column:
    """Date from a ``yyyyMMdd`` label only."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def dotted_day_in(c) -> Column:
    """The ``yyyy.MM.dd`` date inside a label such as ``[기준:2024.07.06]``."""
    found = F.regexp_extract(_col(c), r"([0-9]{4}\.[0-9]{2}\.[0-9]{2})", 1)
    return F.when(found != "", F.try_to_date(found, "yyyy.MM.dd"))
