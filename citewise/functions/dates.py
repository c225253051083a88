"""Date parsing and calendar keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from citewise.functions.text import clean, col_of

# Accepted violation-date layouts, tried in this order (two-digit years are 20yy).
TICKET_DATE_FORMATS = ("MM/dd/yyyy", "yyyy-MM-dd", "MM-dd-yyyy", "MM/dd/yy")


def shape(fmt: str) -> str:
    """Regex of the text a date pattern can parse: pattern letters are digits, the rest literal."""
    return "^" + "".join(r"[0-9]" if ch in "yMd" else re.escape(ch) for ch in fmt) + "$"


def _fixed_width(fmt: str) -> bool:
    """A layout of digit fields yyyy or yy, MM and dd between separators that are not letters or digits."""
    return (
        fmt.count("M") == 2 and fmt.count("d") == 2 and fmt.count("y") in (2, 4)
        and not re.search(r"[A-Za-z0-9]", re.sub("[yMd]", "", fmt))
        and all(fmt.find(ch * fmt.count(ch)) >= 0 for ch in "yMd")
    )


def _to_iso(fmt: str) -> tuple[str, str]:
    """Regex (anchored after a '#' mark) and replacement that rewrite text of ``fmt`` as yyyy-MM-dd."""
    order = sorted("yMd", key=fmt.index)
    pattern = re.escape(fmt)
    for ch in "yMd":
        pattern = pattern.replace(ch * fmt.count(ch), f"([0-9]{{{fmt.count(ch)}}})")
    group = {ch: f"${order.index(ch) + 1}" for ch in "yMd"}
    year = group["y"] if fmt.count("y") == 4 else "20" + group["y"]
    return f"^#{pattern}$", f"{year}-{group['M']}-{group['d']}"


def _attempts(v: Column, formats: tuple[str, ...]) -> list[tuple[str, Column]]:
    # The shape test is cheap; only text of the right shape reaches the parser.
    return [(f, F.when(v.rlike(shape(f)), F.try_to_date(v, f))) for f in formats]


def parse_date(c: str | Column, formats: tuple[str, ...] = TICKET_DATE_FORMATS) -> Column:
    """First format that parses the stripped text as a valid calendar date, else null.

    When every format is fixed-width and no two share a shape, the text is
    marked with a leading '#', each layout's anchored pattern rewrites it as
    yyyy-MM-dd (dropping the mark), and one cast reads the result;
    text no layout matches keeps its mark and gives null. The value is then
    referenced once, so a filter the optimizer copies the parse into stays
    cheap. Other format lists try each format in turn behind its shape test.
    """
    v = clean(c)
    if all(_fixed_width(f) for f in formats) and len({shape(f) for f in formats}) == len(formats):
        x = F.concat(F.lit("#"), v)
        for f in formats:
            pattern, iso = _to_iso(f)
            x = F.regexp_replace(x, pattern, iso)
        # The text is now exactly dddd-dd-dd or still marked, so the plain cast is as strict as a pattern.
        return x.try_cast("date")
    return F.coalesce(*[d for _, d in _attempts(v, formats)])


def matched_format(c: str | Column, formats: tuple[str, ...] = TICKET_DATE_FORMATS) -> Column:
    """The text of the first format that parses the value, else null."""
    v = clean(c)
    out = F.lit(None).cast("string")
    for f, d in reversed(_attempts(v, formats)):
        out = F.when(d.isNotNull(), F.lit(f)).otherwise(out)
    return out


def month_key(d: str | Column) -> Column:
    """yyyymm of a date, 0 when the date is null."""
    d = col_of(d)
    return F.coalesce(F.year(d) * 100 + F.month(d), F.lit(0)).cast("int")


def month_label_start(label: str | Column) -> Column:
    """First day of the month named by an 'MM-yy' label (years 20yy); null if invalid."""
    lab = col_of(label)
    ok = lab.rlike(r"^(0[1-9]|1[0-2])-[0-9]{2}$")
    return F.when(
        ok,
        F.make_date(
            (F.lit(2000) + F.substring(lab, 4, 2).cast("int")),
            F.substring(lab, 1, 2).cast("int"),
            F.lit(1),
        ),
    )


def window_bounds(as_of: str) -> tuple[Column, Column]:
    """Half-open bounds [start, end) of the 13 whole months before as_of's month."""
    end = F.trunc(F.lit(as_of).cast("date"), "MM")
    return F.add_months(end, -13), end


def in_window(d: str | Column, as_of: str) -> Column:
    start, end = window_bounds(as_of)
    d = col_of(d)
    return (d >= start) & (d < end)


def window_month_keys(as_of: str) -> list[int]:
    """The 13 yyyymm keys of the reporting window, oldest first (computed from the parameter)."""
    import datetime as _dt

    a = _dt.date.fromisoformat(as_of)
    y, m = a.year, a.month
    keys = []
    for back in range(13, 0, -1):
        mm = m - back
        yy = y + (mm - 1) // 12
        mm = (mm - 1) % 12 + 1
        keys.append(yy * 100 + mm)
    return keys
