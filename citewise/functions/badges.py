"""Badge normalisation.

A badge is text; its canonical form is its digits left-padded with '0' to four
characters. Padding never truncates a longer badge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citewise.functions.text import clean, col_of, strip

DIGITS = r"^[0-9]+$"


def pad_to(c: str | Column, width: int = 4) -> Column:
    """Left-pad with zeros to ``width``; longer values are kept whole (``lpad`` alone would cut them)."""
    c = col_of(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def cut_at_dot(c: str | Column) -> Column:
    return F.substring_index(col_of(c), ".", 1)


def export_badge(officer_id: str | Column) -> Column:
    """Badge of an export row: trimmed id kept only if all digits and not '0', then padded."""
    t = strip(officer_id)
    return F.when(t.rlike(DIGITS) & (t != "0"), pad_to(t))


def badge_key(raw: str | Column) -> Column:
    """Join key of a roster-like badge: trimmed, cut at the first '.', all digits, padded; else null."""
    t = cut_at_dot(strip(raw))
    return F.when(t.rlike(DIGITS), pad_to(t))


def strip_zeros(c: str | Column) -> Column:
    """Leading zeros removed; an empty result is null."""
    return F.nullif(F.regexp_replace(col_of(c), r"^0+", ""), F.lit(""))


def integer_text(c: str | Column) -> Column:
    """Cut at the first '.' and without leading zeros, '0' if it is only zeros; an empty result is null."""
    return F.nullif(F.regexp_replace(cut_at_dot(c), r"^0+(?=.)", ""), F.lit(""))


BADGE_MODES = ("trim", "digits", "cut", "first_run", "numeric")


def normalize_badge(officer_id: str | Column, mode: str = "trim") -> Column:
    """Canonical badge under one of five normalisation modes.

    trim: the trimmed id. digits: non-digits removed. cut: cut at the first '.',
    then non-digits removed. first_run: the first run of digits, else '0'.
    numeric: parsed as a number and truncated, else null. Blank input is null in
    every mode; an empty result is null; results are padded to four.
    """
    v = clean(officer_id)
    if mode == "trim":
        r = v
    elif mode == "digits":
        r = F.regexp_replace(v, r"[^0-9]", "")
    elif mode == "cut":
        r = F.regexp_replace(cut_at_dot(v), r"[^0-9]", "")
    elif mode == "first_run":
        r = F.coalesce(F.nullif(F.regexp_extract(v, r"([0-9]+)", 1), F.lit("")), F.lit("0"))
    elif mode == "numeric":
        d = v.try_cast("decimal(38,6)")
        r = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("string")
    else:
        raise ValueError(f"unknown badge mode {mode!r}; expected one of {BADGE_MODES}")
    r = F.nullif(r, F.lit(""))
    return F.when(v.isNotNull(), pad_to(r))
