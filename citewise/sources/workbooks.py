"""Reading spreadsheet workbooks (.xlsx / .xlsm) as rows of cells.

Files are listed and loaded with Spark's ``binaryFile`` source; each task
unzips its workbooks and reads the sheet XML with the standard library, so a
folder of workbooks is read in parallel (one workbook is one task's unit: a
zip archive cannot be split). Sheets are parsed row by row, so a task never
holds a whole one. The result has one row per sheet row:
(file, sheet, sheet_index, row_no, cells).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import batched
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Sheet rows that a task hands over at once.
CHUNK_ROWS = 2000
SHEET_ROWS_SCHEMA = "file string, sheet string, sheet_index int, row_no int, cells array<string>"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _children(xml: IO[bytes], parent: str, child: str) -> Iterator[ET.Element]:
    """Each ``child`` right inside ``parent``, as it is read; it is emptied once the next one is asked for."""
    holder, depth = None, 0
    for event, el in ET.iterparse(xml, ("start", "end")):
        if holder is None:
            if event == "start" and el.tag == f"{{{NS['m']}}}{parent}":
                holder = el
        elif event == "start":
            depth += 1
        elif depth == 0:
            holder = None
        else:
            depth -= 1
            if depth == 0:
                if el.tag == f"{{{NS['m']}}}{child}":
                    yield el
                holder.clear()


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, int, list[str | None]]]:
    """(sheet, sheet_index, row_no, cells) for every row of every sheet of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as xml:
                shared = [_text(si) for si in _children(xml, "sst", "si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall(f"{{{PKG_REL_NS}}}Relationship"):
                target = r.get("Target").lstrip("/")
                rels[r.get("Id")] = target if target.startswith("xl/") else f"xl/{target}"
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for idx, sheet in enumerate(book.find("m:sheets", NS).findall("m:sheet", NS)):
            part = rels.get(sheet.get(f"{{{REL_NS}}}id"))
            if part not in names:
                continue
            with z.open(part) as xml:
                for pos, row in enumerate(_children(xml, "sheetData", "row")):
                    row_no = int(row.get("r")) - 1 if row.get("r") else pos
                    cells: list[str | None] = []
                    for i, c in enumerate(row.findall("m:c", NS)):
                        col = _col_index(c.get("r")) if c.get("r") else i
                        kind = c.get("t")
                        if kind == "inlineStr":
                            value = _text(c.find("m:is", NS))
                        else:
                            v = c.find("m:v", NS)
                            value = None if v is None else v.text or ""
                            if kind == "s" and value is not None:
                                value = shared[int(value)]
                        while len(cells) < col:
                            cells.append(None)
                        cells.append(value)
                    yield sheet.get("name"), idx, row_no, cells


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for rows in batched(workbook_rows(bytes(content)), CHUNK_ROWS):
                yield pd.DataFrame([(path, *row) for row in rows], columns=["file", "sheet", "sheet_index", "row_no", "cells"])


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every sheet of the workbooks under ``folder`` (recursively; lock files skipped)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xls[xm]")
        .load(folder)
        .where(~F.regexp_extract("path", r"([^/]*)$", 1).startswith("~$"))
        .select("path", "content")
    )
    # The file source packs small workbooks into one partition and gives a large one its own.
    return files.mapInPandas(_parse, SHEET_ROWS_SCHEMA)


def choose_sheets(rows: DataFrame, preferred: list[str], min_rows: int = 10, fallback_rows: int = 100) -> DataFrame:
    """Per file, the first preferred sheet with more than ``min_rows`` rows, else the
    first sheet with more than ``fallback_rows``; returns (file, sheet)."""
    sizes = rows.groupBy("file", "sheet", "sheet_index").agg(F.count(F.lit(1)).alias("n"))
    pref_rank = F.array_position(F.array(*[F.lit(p) for p in preferred]), F.col("sheet")) if preferred else F.lit(0)
    ranked = sizes.select(
        "file", "sheet",
        F.when((pref_rank > 0) & (F.col("n") > min_rows), F.struct(F.lit(0).alias("tier"), pref_rank.alias("o")))
        .when(F.col("n") > fallback_rows, F.struct(F.lit(1).alias("tier"), F.col("sheet_index").alias("o")))
        .alias("choice"),
    ).where(F.col("choice").isNotNull())
    w = Window.partitionBy("file").orderBy("choice")
    return ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("file", "sheet")


def read_workbooks(
    spark: SparkSession, folder: str, preferred: list[str] | None = None, min_rows: int = 10, fallback_rows: int = 100
) -> DataFrame:
    """Rows of the chosen sheet of every workbook in ``folder``: (file, sheet, row_no, cells)."""
    rows = sheet_rows(spark, folder)
    chosen = choose_sheets(rows, preferred or [], min_rows, fallback_rows)
    return rows.join(chosen, ["file", "sheet"], "left_semi").select("file", "sheet", "row_no", "cells")
