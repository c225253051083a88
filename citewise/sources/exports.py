"""Reading raw e-ticket CSV exports of mixed dialect.

Monthly exports use ';' in some years and ',' in others, may start with a
byte-order mark, and hold the odd short or over-long line. All files are read
in one text scan. Each file's header line decides its delimiter (';' when it
holds more ';' than ','), lines are split on that delimiter outside quotes, fields are named by the file's own header, short lines are padded
with nulls and lines with more fields than the header are dropped;
``count_malformed_lines`` reports both per file. A file with bytes that are not
UTF-8 is read as Latin-1.

Line numbers are exact without moving the lines: rows of one file block are
contiguous in the scan, so a line's number is the count of lines in earlier
blocks of its file plus its position in its block, both taken from small
per-block aggregates. Quoted fields must not span lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citewise.sources.layout import EXPORT_HEADERS
from citewise.tables import bounded_side

BOM = "﻿"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    text = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
        .select(
            F.col("value"), F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("blk"),
        )
    )
    # Ids rise with line order inside a task, so they order the lines of one block.
    return text.withColumn("_mid", F.monotonically_increasing_id())


def _listing_bounds(text: DataFrame) -> tuple[int, int]:
    """Upper bounds on the per-file and per-block summaries of a text scan, known from planning alone.

    Every block but a file's last is a full-size split and fills a scan
    partition by itself, so blocks <= partitions + files. Counting files and
    partitions lists the files; no content is read.
    """
    files = len(text.inputFiles())
    return files, text.rdd.getNumPartitions() + files


def _fields(value, sep: str) -> F.Column:
    """Fields of one CSV line: split on delimiters outside quotes, then unquoted.

    An empty unquoted field is null; a quoted empty field is the empty string.
    """
    plain = F.split(value, re.escape(sep))
    # A delimiter counts when an even number of quotes follows it. The pieces between quotes, from the last
    # on, tell that in one pass; a line holds no line break, so that can mark the delimiters that count.
    marked = F.transform(F.reverse(F.split(value, '"')), lambda x, k: F.when(k % 2 == 0, F.replace(x, F.lit(sep), F.lit("\n"))).otherwise(x))
    parts = F.split(F.array_join(F.reverse(marked), '"'), "\n")

    def unquote(x):
        inner = F.substring(x, 2, F.length(x) - 2)
        quoted = F.startswith(x, F.lit('"')) & F.endswith(x, F.lit('"')) & (F.length(x) > 1)
        return F.when(x == "", F.lit(None)).when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.when(F.contains(value, F.lit('"')), F.transform(parts, unquote)).otherwise(F.transform(plain, lambda x: F.nullif(x, F.lit(""))))


def _decoded(value, is_utf8) -> F.Column:
    """Text of a line, whose bytes the text scan leaves as they are."""
    return F.when(is_utf8, value).otherwise(F.decode(value.cast("binary"), "ISO-8859-1"))


def _split_lines(spark: SparkSession, folder: str, root: str | None) -> DataFrame:
    """Every line that holds a row: source_file, file_row, _cells, and from its file's header the _places of the known columns (0: none) and its _width."""
    lines = _lines(spark, folder)
    # One summary per block: its line count, first id and first line; the file's header (the first line of
    # its first block) rides on every block row, so one join brings offsets and header, and the text is
    # scanned once for the summary and once for the rows.
    stats = lines.groupBy("path", "blk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"), F.min_by("value", "_mid").alias("_line0"),
        F.bool_and(F.is_valid_utf8("value")).alias("_valid"),
    )
    w = Window.partitionBy("path").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("path")
    stats = stats.withColumn("_utf8", F.bool_and("_valid").over(whole_file))
    summary = stats.select(
        "path", "blk", "_first", "_utf8",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"),
        F.regexp_replace(_decoded(F.min_by("_line0", "blk").over(whole_file), F.col("_utf8")), f"^{BOM}", "").alias("_header"),
    ).withColumn(
        "_sep", F.when(F.length(F.regexp_replace("_header", "[^;]", "")) > F.length(F.regexp_replace("_header", "[^,]", "")), ";").otherwise(",")
    )
    summary = summary.withColumn(
        "_names",
        F.when(F.col("_sep") == ";", _fields(F.col("_header"), ";")).otherwise(_fields(F.col("_header"), ",")),
    ).withColumn("_width", F.size("_names")).drop("_header")
    # Where a file has each column is found once per block, not per line.
    places = F.transform(F.array(*map(F.lit, EXPORT_HEADERS)), lambda header: F.array_position("_names", header).cast("int"))
    summary = summary.withColumn("_places", places).drop("_names")
    _, splits = _listing_bounds(lines)
    j = lines.join(bounded_side(summary, splits), ["path", "blk"])
    line_no = F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    # Blank lines count for numbering but hold no row.
    body = j.withColumn("file_row", line_no.cast("int")).where((F.col("file_row") > 1) & (F.col("value") != ""))
    body = body.withColumn("value", _decoded(F.col("value"), F.col("_utf8")))
    cells = F.when(F.col("_sep") == ";", _fields(F.col("value"), ";")).otherwise(_fields(F.col("value"), ","))
    base = re.escape((root or folder).rstrip("/").removeprefix("file:"))
    source = F.regexp_replace(F.regexp_replace(F.col("path"), r"^file:", ""), f"^{base}/", "")
    return body.select(source.alias("source_file"), "file_row", cells.alias("_cells"), "_places", "_width")


def read_exports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export rows of every CSV under ``folder`` in the ticket_exports layout.

    ``source_file`` is the path relative to ``root`` (default: ``folder``);
    ``file_row`` is the line number (the header is line 1); ``loaded_at`` is null.
    """
    body = _split_lines(spark, folder, root).where(F.size("_cells") <= F.col("_width"))
    # The outer list of one binds a line's fields to a name; otherwise the line is split anew for every column.
    placed = lambda cells: F.transform("_places", lambda place: F.when(place > 0, F.try_element_at(cells, place)))
    return body.withColumn("_values", F.transform(F.array("_cells"), placed)[0]).select(
        "source_file", "file_row",
        *[F.col("_values")[k].alias(c) for k, c in enumerate(EXPORT_HEADERS.values())],
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def count_malformed_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per file with such lines: short_lines (padded by ``read_exports``) and long_lines (dropped by it)."""
    lines = _split_lines(spark, folder, root)
    short, long = (F.count_if(x).alias(name) for x, name in (
        (F.size("_cells") < F.col("_width"), "short_lines"), (F.size("_cells") > F.col("_width"), "long_lines"),
    ))
    return lines.groupBy("source_file").agg(short, long).where("short_lines + long_lines > 0")
