"""Label and text cleaning: accounting bases, item labels, free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Button text that statement pages append to expandable account labels.
EXPAND_BUTTON = "계산에 참여한 계정 펼치기"

# Unit suffixes removed from investment and item labels: won, times, percent.
UNIT_SUFFIXES = ["(원)", "(배)", "(%)"]

# Canonical accounting bases: consolidated and separate.
CONSOLIDATED = "연결"
SEPARATE = "별도"
# Words that mark a separate basis: separate, individual.
SEPARATE_WORDS = ["별도", "개별"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_basis(c) -> Column:
    """``연결`` if the label mentions 연결, ``별도`` if it mentions 별도 or 개별."""
    label = _col(c)
    return (F.when(label.contains(CONSOLIDATED), F.lit(CONSOLIDATED))
            .when(label.contains(SEPARATE_WORDS[0]) | label.contains(SEPARATE_WORDS[1]),
                  F.lit(SEPARATE)))


def accounting_standard(c) -> Column:
    """``GAAP`` or ``IFRS`` when the basis label names one, else null."""
    label = _col(c)
    return (F.when(label.contains("GAAP"), F.lit("GAAP"))
            .when(label.contains("IFRS"), F.lit("IFRS")))


def clean_item_label(c, drop_units: bool = False) -> Column:
    """Account label without the expand-button text, after the last NBSP, trimmed.

    With ``drop_units`` the unit suffixes ``(원)``, ``(배)``, ``(%)`` go too.
    """
    label = F.replace(_col(c), F.lit(EXPAND_BUTTON), F.lit(""))
    label = F.substring_index(label, NBSP, -1)
    if drop_units:
        for unit in UNIT_SUFFIXES:
            label = F.replace(label, F.lit(unit), F.lit(""))
    return F.trim(label)


def strip_units(c) -> Column:
    """Label without ``(원)``, ``(배)``, ``(%)``, trimmed."""
    label = _col(c)
    for unit in UNIT_SUFFIXES:
        label = F.replace(label, F.lit(unit), F.lit(""))
    return F.trim(label)


def trim_space(c) -> Column:
    """Trim all white space at both ends, NBSP included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_text(c, remove_words=(), comma_space: bool = False) -> Column:
    """Free-text cleaning used for descriptions, summaries and narratives.

    NBSP becomes a space; CR, LF and tabs are removed; ``remove_words`` are
    deleted; with ``comma_space`` every comma is followed by exactly one
    space; runs of spaces become one; the result is trimmed.
    """
    text = F.translate(_col(c), NBSP, " ")
    text = F.regexp_replace(text, r"[\r\n\t]", "")
    for word in remove_words:
        text = F.replace(text, F.lit(word), F.lit(""))
    if comma_space:
        text = F.regexp_replace(text, r", *", ", ")
    text = F.regexp_replace(text, r" {2,}", " ")
    return F.trim(text)


def cut_before(c, marker: str) -> Column:
    """The part of the text before the first ``marker`` (whole text if absent)."""
    return F.substring_index(_col(c), marker, 1)


def pad_code(c, width: int = 6) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes and null stay."""
    code = _col(c)
    return (F.when(code.isNull(), F.lit(None).cast("string"))
            .when(F.length(code) >= width, code)
            .otherwise(F.lpad(code, width, "0")))


def recode(c, mapping: dict) -> Column:
    """Dictionary lookup; an unmapped value gives null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))
