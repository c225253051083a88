"""Money parsing. Amounts are decimal(18,2) so sums do not depend on order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citewise.functions.text import clean, col_of, strip

MONEY = "decimal(18,2)"
SIGNED_NUMBER = r"([-+]?[0-9]*\.?[0-9]+)"


def first_number(c: str | Column) -> Column:
    return F.nullif(F.regexp_extract(col_of(c), SIGNED_NUMBER, 1), F.lit(""))


def fine_amount(penalty: str | Column) -> Column:
    """Fine of an export row: '$', ',' and spaces removed, first signed decimal number, else null."""
    p = F.regexp_replace(col_of(penalty), r"[$,\s]", "")
    return first_number(p).try_cast(MONEY)


def money_or_zero(penalty: str | Column) -> Column:
    """Whole text without commas if it is a number, else its first signed decimal number, else 0."""
    p = strip(F.regexp_replace(col_of(penalty), ",", ""))
    return F.coalesce(p.try_cast(MONEY), first_number(p).try_cast(MONEY), F.lit(0).cast(MONEY))


def court_amount(cell: str | Column) -> Column:
    """Court sheet amount: '$' and ',' removed, decimal, else null."""
    return F.regexp_replace(clean(cell), r"[$,]", "").try_cast(MONEY)
