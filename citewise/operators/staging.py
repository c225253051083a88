"""Generic staging steps: finding columns by alias, aligning to a target schema,
sanitising types, period filters, header promotion and footer removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citewise.functions import dates, text
from citewise.tables import small_side


def resolve_columns(df: DataFrame, aliases: dict[str, list[str]], keywords: dict[str, list[str]] | None = None) -> DataFrame:
    """Rename columns to canonical names by alias list, else by the first name containing a keyword.

    Resolution happens while the plan is built, from ``df.columns``; a canonical
    name with no match is left out, so later steps can test for it.
    """
    renames: dict[str, str] = {}
    taken = set()
    lowered = {c.lower().strip(): c for c in df.columns}
    for target, names in aliases.items():
        for n in names:
            c = lowered.get(n.lower().strip())
            if c is not None and c not in taken:
                renames[c] = target
                taken.add(c)
                break
    for target, words in (keywords or {}).items():
        if target in renames.values():
            continue
        for c in df.columns:
            if c not in taken and any(w.lower() in c.lower() for w in words):
                renames[c] = target
                taken.add(c)
                break
    return df.withColumnsRenamed(renames)


def resolve_header_names(headers: DataFrame, aliases: dict[str, list[str]], keywords: dict[str, list[str]] | None = None,
                         file_col: str = "report_file", names_col: str = "_names") -> DataFrame:
    """Per file, the header that fills each canonical column: one row per (file, column).

    ``headers`` holds one row per file with its header names as an array. The
    rule is the one of ``resolve_columns``, evaluated per row with array
    functions so files of different layouts resolve in one distributed pass:
    targets in order take the first alias present (case and outer space
    ignored), then targets still open take the first header containing one of
    their keywords; a header serves one target only. Columns no header fills
    have a null position.
    """
    up = F.transform(names_col, lambda n: F.upper(text.strip(n)))
    idx = F.sequence(F.lit(1), F.greatest(F.size(up), F.lit(1)))
    kw = keywords or {}
    order = list(aliases) + [k for k in kw if k not in aliases]
    if not order:
        raise ValueError("name at least one canonical column")

    def words(values: list[str]) -> Column:
        return F.array(*[F.lit(v.upper().strip()) for v in values]).cast("array<string>")

    targets = F.array(*[
        F.struct(F.lit(t).alias("column"), words(aliases.get(t, [])).alias("aliases"), words(kw.get(t, [])).alias("words"))
        for t in order
    ])
    empty = F.array().cast("array<struct<column:string,position:int,method:string>>")

    def by_alias(acc, tgt):
        taken = F.transform(acc, lambda e: e["position"])
        hits = F.transform(tgt["aliases"], lambda a: F.array_position(up, a).cast("int"))
        pos = F.get(F.filter(hits, lambda h: (h > 0) & ~F.coalesce(F.array_contains(taken, h), F.lit(False))), 0)
        return F.array_append(acc, F.struct(tgt["column"].alias("column"), pos.alias("position"),
                                            F.when(pos.isNotNull(), F.lit("alias")).alias("method")))

    def by_keyword(acc, i):
        taken = F.transform(acc, lambda e: e["position"])
        cur = F.get(acc, i)
        wanted = F.get(targets, i)["words"]

        def fits(h):
            name = F.get(up, h - 1)
            hit = F.exists(wanted, lambda w: name.contains(w))
            return F.coalesce(hit, F.lit(False)) & ~F.coalesce(F.array_contains(taken, h), F.lit(False))

        pos = F.get(F.filter(idx, fits), 0)
        fill = cur["position"].isNull() & pos.isNotNull()
        return F.transform(acc, lambda e, j: F.when((j == i) & fill, F.struct(
            e["column"].alias("column"), pos.alias("position"), F.lit("keyword").alias("method"))).otherwise(e))

    aliased = F.aggregate(targets, empty, by_alias)
    resolved = F.aggregate(F.sequence(F.lit(0), F.lit(len(order) - 1)), aliased, by_keyword)
    return headers.select(file_col, names_col, F.inline(resolved)).select(
        file_col, "column", "position",
        F.when(F.col("position").isNotNull(), F.get(F.col(names_col), F.col("position") - 1)).alias("header"),
        "method",
    )


def first_filled_column(df: DataFrame, candidates: list[str]) -> str | None:
    """The first candidate column holding any non-null value (one aggregate pass)."""
    present = [c for c in candidates if c in df.columns]
    if not present:
        return None
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in present]).first().asDict()
    return next((c for c in present if counts[c] > 0), None)


# Defaults for absent columns when a typed default is wanted.
TYPE_DEFAULTS = {T.DecimalType: 0, T.LongType: 0, T.IntegerType: 0, T.DoubleType: 0.0, T.BooleanType: False}


def align_to_schema(df: DataFrame, schema: T.StructType, typed_defaults: bool = False) -> DataFrame:
    """Reorder and cast to ``schema``; absent columns become null or a typed default."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            default = TYPE_DEFAULTS.get(type(f.dataType)) if typed_defaults else None
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def sanitize_types(df: DataFrame, numeric: list[str], date_cols: list[str], text_cols: list[str]) -> DataFrame:
    """Numbers: non-numeric characters stripped, parsed, 0 when empty or infinite.
    Dates: parsed by the ticket formats, else null. Text: 'nan' and 'None' become null."""
    out = {}
    for c in numeric:
        v = F.regexp_replace(F.col(c).cast("string"), r"[^0-9.\-]", "").try_cast("double")
        out[c] = F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)
    for c in date_cols:
        out[c] = dates.parse_date(F.col(c).cast("string"))
    for c in text_cols:
        v = text.strip(F.col(c))
        out[c] = F.when(v.isin("nan", "None", "NaN", ""), F.lit(None)).otherwise(F.col(c))
    return df.withColumns(out)


def filter_period(df: DataFrame, as_of: str | None = None, month: int | None = None, start: str | None = None,
                  end: str | None = None, date_col: str = "issue_date") -> DataFrame:
    """Keep the previous calendar month of ``as_of``, a named yyyymm month, or [start, end) dates.

    A month predicate on ``year_month_key`` is added so a table partitioned by
    month prunes partitions; for ``issue_date``, from which every frame here
    derives that key, it is the only predicate.
    """
    d = F.col(date_col)
    if as_of is not None:
        end_c = F.trunc(F.lit(as_of).cast("date"), "MM")
        start_c = F.add_months(end_c, -1)
        import datetime as _dt

        a = _dt.date.fromisoformat(as_of)
        prev = (a.year * 12 + a.month - 2)
        key = (prev // 12) * 100 + prev % 12 + 1
        in_month = F.col("year_month_key") == key
        if date_col == "issue_date":
            # The month key is derived from issue_date here, so it alone is the whole test.
            return df.where(in_month)
        return df.where((d >= start_c) & (d < end_c) & in_month)
    if month is not None:
        return df.where(F.col("year_month_key") == month)
    if start is not None and end is not None:
        return df.where((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")))
    raise ValueError("give as_of, month, or start and end")


def drop_report_footers(rows: DataFrame, badge: str = "badge_raw", name: str = "officer_name_raw",
                        ticket: str = "ticket_number") -> DataFrame:
    """Drop footer rows: badge holding TOTAL or over 10 characters, name holding 'Run Date'
    or 'PROG', or ticket holding 'acs'. Null cells never make a row a footer."""
    b, n, t = F.col(badge), F.col(name), F.col(ticket)
    footer = (
        F.coalesce(b.contains("TOTAL") | (F.length(b) > 10), F.lit(False))
        | F.coalesce(n.contains("Run Date") | n.contains("PROG"), F.lit(False))
        | F.coalesce(t.contains("acs"), F.lit(False))
    )
    return rows.where(~footer)


HEADER_WORDS = ["OFFICER", "TICKET", "ISSUE DATE"]


def _no_breaks(c: Column) -> Column:
    return text.strip(F.regexp_replace(c, r"\r\n|\r|\n", " "))


def file_headers(cells: DataFrame, file_col: str = "report_file", words: list[str] | None = None) -> DataFrame:
    """Per file: its header row ``_h`` and header names ``_names``.

    The header is the first row with a cell starting with one of ``words`` (line
    breaks read as spaces), else row 0. Names lose their line breaks, and the
    blank headers beside the officer column become BADGE (before) and ORI
    (after). One aggregation with a partial step per task finds both the row
    and its cells, so the sheet rows are read once for it.
    """
    ws = words or HEADER_WORDS

    def headerish(c):
        v = F.upper(_no_breaks(c))
        out = F.lit(False)
        for w in ws:
            out = out | v.startswith(w)
        return F.coalesce(out, F.lit(False))

    marked = F.when(F.exists("cells", headerish), F.col("row_no"))
    heads = cells.groupBy(file_col).agg(
        F.min(marked).alias("_found"),
        F.min_by("cells", marked).alias("_found_cells"),
        F.min_by("cells", F.when(F.col("row_no") == 0, F.lit(0))).alias("_first_cells"),
    )
    cleaned = F.transform(
        F.when(F.col("_found").isNotNull(), F.col("_found_cells")).otherwise(F.col("_first_cells")), _no_breaks
    )
    widened = F.transform(cleaned, lambda c, i: F.when(
        (c == "") & (F.get(cleaned, i + 1) == "OFFICER NAME"), F.lit("BADGE")
    ).when((c == "") & (i > 0) & (F.get(cleaned, i - 1) == "OFFICER NAME"), F.lit("ORI")).otherwise(c))
    return heads.select(file_col, F.coalesce("_found", F.lit(0)).alias("_h"), widened.alias("_names"))


def promote_header(cells: DataFrame, file_col: str = "report_file", words: list[str] | None = None) -> DataFrame:
    """Rows below each file's header (see ``file_headers``) as maps from header name to cell.

    A repeated header name keeps its first position.
    """
    heads = file_headers(cells, file_col, words)
    # One header per file: the distinct file names bound it (one narrow column to count).
    body = cells.join(small_side(heads, proved_by=cells.select(file_col).distinct()), file_col).where(
        F.col("row_no") > F.col("_h")
    )
    idx = F.sequence(F.lit(1), F.size("_names"))
    first_pos = F.filter(idx, lambda i: F.array_position("_names", F.get("_names", i - 1)) == i)
    keys = F.transform(first_pos, lambda i: F.coalesce(F.get("_names", i - 1), F.lit("")))
    vals = F.transform(first_pos, lambda i: F.get("cells", i - 1))
    return body.select(file_col, "row_no", F.map_from_arrays(keys, vals).alias("record"))


# Court columns by primary header name, then fallback name.
COURT_HEADER_NAMES = {
    "badge_raw": ["BADGE", "BADGE NUMBER"], "officer_name_raw": ["OFFICER NAME", "OFFICER"], "ori": ["ORI"],
    "ticket_number": ["TICKET NUMBER", "TICKET"], "issue_date": ["ISSUE DATE", "DATE ISSUED"],
    "violation_number": ["VIOLATION NUMBER", "VIOLATION", "STATUTE"], "type": ["TYPE", "CASE TYPE"],
    "status": ["STATUS"], "disposition_date": ["DISP DATE", "DISPOSITION DATE"], "find_cd": ["FIND CD"],
    "payment_date": ["PAYMENT DATE"],
    "assessed_amount": ["ASSESSED AMOUNT", "ASSESSED"], "fine_amount": ["FINE AMOUNT", "FINE"],
    "cost_amount": ["COST AMOUNT", "COST"], "misc_amount": ["MISC AMOUNT", "MISC"],
    "total_paid_amount": ["TOTAL PAID AMOUNT", "TOTAL PAID"], "city_cost_amount": ["CITY COST AMOUNT", "CITY COST"],
}


def conform_court(records: DataFrame) -> DataFrame:
    """Court rows from header-named records: primary name, then fallback, else null; dates and money typed."""
    up = F.transform_keys("record", lambda k, v: F.upper(k))

    def pick(names: list[str]) -> Column:
        return F.coalesce(*[text.clean(F.element_at(up, F.lit(n))) for n in names])

    out = [F.col("report_file"), F.col("row_no")]
    for c, names in COURT_HEADER_NAMES.items():
        v = pick(names)
        if c.endswith("_date"):
            v = F.try_to_date(v, "MM/dd/yyyy")
        elif c.endswith("_amount"):
            v = F.regexp_replace(v, r"[$,]", "").try_cast("decimal(18,2)")
        out.append(v.alias(c))
    return records.select(*out)


# Court columns by a word their header contains, for headers no name above matches.
COURT_HEADER_WORDS = {
    "badge_raw": ["BADGE"], "officer_name_raw": ["OFFICER"], "ori": ["ORI"], "ticket_number": ["TICKET"],
    "issue_date": ["ISSUE"], "violation_number": ["VIOLATION", "STATUTE"], "type": ["TYPE"], "status": ["STATUS"],
    "disposition_date": ["DISP"], "find_cd": ["FIND"], "payment_date": ["PAYMENT"],
    "assessed_amount": ["ASSESSED"], "fine_amount": ["FINE"], "cost_amount": ["COST"], "misc_amount": ["MISC"],
    "total_paid_amount": ["PAID"], "city_cost_amount": ["CITY"],
}


def court_column_sources(cells: DataFrame) -> DataFrame:
    """Per court file and canonical column: the header that fills it, its position and how it was found."""
    return resolve_header_names(file_headers(cells), COURT_HEADER_NAMES, COURT_HEADER_WORDS)


HISTORICAL_NAME = "Historical Data (No Officer Info)"
ROSTER_FIELDS = ["team", "wg1", "wg2", "wg3", "wg4", "wg5", "title", "roster_status"]


def reset_historical_attribution(fact: DataFrame, historical: Column, eticket: Column) -> DataFrame:
    """Blank roster columns on backfill rows and name them as historical; keep only
    backfill and e-ticket rows; one row per ticket number (nulls all kept)."""
    from citewise.operators.history import dedupe_tickets

    kept = fact.where(historical | eticket)
    blanks = {c: F.when(historical, F.lit(None).cast("string")).otherwise(F.col(c)) for c in ROSTER_FIELDS if c in fact.columns}
    blanks["officer_display_name"] = F.when(historical, F.lit(HISTORICAL_NAME)).otherwise(F.col("officer_display_name"))
    order = [c for c in ["loaded_at", "source_file", "file_row"] if c in fact.columns] or ["source_file"]
    return dedupe_tickets(kept.withColumns(blanks), order=order)


RANK_WORDS = r"^(P\.O\.|PO|SGT\.|SGT|LT\.|LT|DET\.|DET|CAPT\.|CAPT|PEO|SPO)(\s+|$)"


def clean_officer_name(raw: Column, title_case: bool = False) -> Column:
    """Upper-cased name without rank prefix and trailing badge; optionally title-cased.

    Title case capitalises each letter run, so O'NEIL-SMITH becomes O'Neil-Smith.
    """
    v = F.upper(text.strip(raw))
    v = text.strip(F.regexp_replace(F.regexp_replace(v, RANK_WORDS, ""), r"\s*#?[0-9]+$", ""))
    v = F.nullif(v, F.lit(""))
    if not title_case:
        return v
    parts = F.split(v, r"(?<=[^A-Z])|(?=[^A-Z])")
    return F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substr(p, F.lit(2))))), "")
