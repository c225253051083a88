"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters stripped from text ends (plain ``trim`` only drops spaces).
WHITESPACE = " \t\n\r\f\u000b"


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed, vertical tab)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def clean(c: str | Column) -> Column:
    """Stripped text with blank turned into null."""
    return F.nullif(strip(c), F.lit(""))


def upper_clean(c: str | Column) -> Column:
    return F.upper(clean(c))


def is_blank(c: str | Column) -> Column:
    """True when null or only white space."""
    return clean(c).isNull()


def word_pattern(words: list[str]) -> str:
    """Case-insensitive regex matching any of ``words`` as whole words.

    Spaces inside a phrase match any run of white space or none. Word edges are
    spelled out as non-word characters so the pattern means the same in every
    regex engine.
    """
    alts = "|".join(r"\s*".join(w.split()) for w in words)
    return rf"(?i)(^|[^A-Za-z0-9_])({alts})([^A-Za-z0-9_]|$)"


def file_name(c: str | Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(col_of(c), "/", -1)
