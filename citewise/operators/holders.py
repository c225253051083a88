"""Whose names the tickets of each badge carry."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citewise.functions import text
from citewise.functions.similarity import alike_groups, ratio
from citewise.tables import small_side

HOLDERS = (
    "badge string, person_no int, last_name string, name_forms bigint, tickets bigint, first_date date, last_date date, on_roster boolean"
)


def name_form(name: str | Column) -> Column:
    """A last name upper-cased and without any white space; null when nothing is left."""
    return F.nullif(F.regexp_replace(F.upper(text.col_of(name)), r"[\s\x0B]+", ""), F.lit(""))


def badge_holders(tix: DataFrame, roster_dim: DataFrame, threshold: int = 70) -> DataFrame:
    """One row per badge and person: their name, tickets and first and last day, and whether the roster knows them there.

    Spellings of one badge whose similarity reaches ``threshold``, directly or
    through other spellings, are one person. More than one person on a badge
    means that it was reissued, shared or mistyped. Tickets are counted per badge
    and spelling first, so one task compares a badge's spellings, not its tickets.
    """
    forms = tix.select("badge", name_form("officer_last_name").alias("form"), "issue_date").where("badge is not null and form is not null")
    counted = forms.groupBy("badge", "form").agg(
        F.count("*").alias("tickets"), F.min("issue_date").alias("first_date"), F.max("issue_date").alias("last_date")
    )
    known = roster_dim.select("badge", name_form("last_name").alias("rostered"))
    columns = [c.split()[0] for c in HOLDERS.split(", ")]

    def persons(spellings: pd.DataFrame) -> pd.DataFrame:
        spellings = spellings.sort_values(["tickets", "form"], ascending=[False, True], ignore_index=True)
        rostered = spellings["rostered"].iloc[0]
        found = []
        for _, own in spellings.groupby(alike_groups(list(spellings["form"]), threshold)):
            dates = own.dropna(subset=["first_date"])
            first, last = (dates["first_date"].min(), dates["last_date"].max()) if len(dates) else (None, None)
            on_roster = any(ratio(f, rostered) >= threshold for f in own["form"]) if isinstance(rostered, str) else None
            found.append([own["badge"].iloc[0], 0, own["form"].iloc[0], len(own), own["tickets"].sum(), first, last, on_roster])
        found.sort(key=lambda p: (p[5] is None, p[5] or 0, p[2]))
        return pd.DataFrame([[p[0], i, *p[2:]] for i, p in enumerate(found, 1)], columns=columns)

    return counted.join(small_side(known), "badge", "left").groupBy("badge").applyInPandas(persons, HOLDERS)
