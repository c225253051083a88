"""Removing lines that repeat an earlier line, exactly or within a small edit distance.

Two lines at most k edits apart share one of k + 1 segments of the shorter line,
at nearly the same place. Every distinct line is indexed by its segments and
looks up the substrings that could be a segment of a line up to k bytes shorter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from citewise.llm.columns import free_name
from citewise.llm.hashing import SpanHash, byte_batches, mix, text_bytes
from citewise.tables import small_side, stable


def edit_distance(a: bytes, b: bytes, limit: int) -> int:
    """Levenshtein distance of two byte strings, or ``limit + 1`` if it is larger.

    Bit-parallel and banded: 2 x limit + 1 bits hold the vertical differences of a
    column around the diagonal, and the band moves down one row with each column.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return limit + 1
    head = next((k for k in range(len(b)) if a[k] != b[k]), len(b))
    a, b = a[head:], b[head:]
    tail = next((k for k in range(len(b)) if a[-1 - k] != b[-1 - k]), len(b))
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if not b:
        return len(a)
    band = min(limit, len(a))
    width = 2 * band + 1
    full, last = (1 << width) - 1, 1 << (width - 1)
    places: dict[int, int] = {}
    for row, value in enumerate(a):
        places[value] = places.get(value, 0) | 1 << row
    up, down, distance, across = full & ~((1 << band) - 1), 0, band, last
    for column, value in enumerate(b, start=1):
        shift = column + band - width
        match = places.get(value, 0)
        match = (match >> shift if shift >= 0 else match << -shift) & full
        same = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(same | up)), same & up
        if column <= len(a) - band:
            distance += not same & last
        else:
            across >>= 1
            distance += bool(rise & across) - bool(fall & across)
        same = (same & full) >> 1
        up, down = fall | (full & ~(same | rise)), same & rise
    return min(distance, limit + 1)


def line_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line, and the number of the text it is in. An empty text has one empty line."""
    breaks = np.flatnonzero(raw == 10)
    owner = np.searchsorted(bounds, breaks, "right") - 1
    owners = np.sort(np.concatenate([np.arange(len(bounds) - 1), owner]), kind="stable")
    order = np.argsort(np.concatenate([np.arange(len(bounds) - 1), owner]), kind="stable")
    starts = np.concatenate([bounds[:-1], breaks + 1])[order]
    ends = np.concatenate([starts[1:] - 1, bounds[-1:]])
    final = np.concatenate([owners[1:] != owners[:-1], [True]]) if len(owners) else np.zeros(0, bool)
    ends[final] = bounds[1:]
    return starts, ends, owners


def _segment(size: np.ndarray, part: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Offset and length of a segment: equal parts, the last ones a byte longer where the size isn't a multiple."""
    base, rest = size // (edits + 1), size % (edits + 1)
    longer = np.maximum(part - (edits + 1 - rest), 0)
    return part * base + longer, base + (part >= edits + 1 - rest)


def segment_keys(hashes: SpanHash, starts: np.ndarray, sizes: np.ndarray, edits: int) -> tuple[np.ndarray, list[int]]:
    """Hashes of the substrings of each line that may equal a segment of another line, and which of them are its own segments."""
    own, sought = [], []
    for shorter in range(edits + 1):
        size = sizes - shorter
        for part in range(edits + 1):
            offset, length = _segment(size, part, edits)
            name = mix((size * (edits + 1) + part).astype(np.uint64))
            for move in range(max(-part, shorter - (edits - part)), min(part, shorter + edits - part) + 1):
                at = starts + offset + move
                key = mix(hashes.of(at, at + length) + name).view(np.int64)
                sought.append(key)
                if not shorter and not move:
                    own.append(len(sought) - 1)
    return np.stack(sought, axis=1), own


def pair_marks(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64 parities of a line's adjacent byte pairs. One edit changes at most four pairs."""
    slots = (raw[:-1].astype(np.int64) * 31 + raw[1:] * 7) & 63 if len(raw) > 1 else np.zeros(0, np.int64)
    running = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.uint64(1) << slots.astype(np.uint64))])
    return (running[np.maximum(ends - 1, starts)] ^ running[starts]).view(np.int64)


def _nested(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows * width + 1, width, dtype=np.int32)), pa.array(values.ravel()))


def _index(batches: Iterable[pa.RecordBatch], edits: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches):
        raw, bounds = text_bytes(batch["text"])
        starts, ends, owner = line_spans(raw, bounds)
        long = ends - starts >= least
        starts, ends, owner = starts[long], ends[long], owner[long]
        hashes = SpanHash(raw)
        sought, _ = segment_keys(hashes, starts, ends - starts, edits)
        line = hashes.of(starts, ends).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(line), batch["doc_id"].take(pa.array(owner)), pa.array(pair_marks(raw, starts, ends)), _nested(sought)],
            ["line", "doc_id", "marks", "sought"],
        )


def _texts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each document, as bytes."""
    for batch in byte_batches(batches):
        raw, bounds = text_bytes(batch["text"])
        starts, ends, owner = line_spans(raw, bounds)
        lines = SpanHash(raw).of(starts, ends).view(np.int64)
        wanted = batch["wanted"].to_pylist()
        picked = np.flatnonzero(np.isin(lines, np.array([x for row in wanted for x in row], np.int64)))
        picked = [k for k in picked if lines[k] in wanted[owner[k]]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(lines[picked]), pa.array([raw[starts[k] : ends[k]].tobytes() for k in picked], pa.binary())], ["line", "content"]
        )


def _cut(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Drop each document's unwanted lines and the repeats within it."""
    for batch in byte_batches(batches):
        raw, bounds = text_bytes(batch["text"])
        starts, ends, owner = line_spans(raw, bounds)
        lines = SpanHash(raw).of(starts, ends).view(np.int64)
        texts, dropped = batch["text"].to_pylist(), np.zeros(batch.num_rows, np.int64)
        order = np.lexsort((lines, owner))
        again = np.zeros(len(lines), bool)
        again[order[1:]] = (lines[order[1:]] == lines[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        again &= ends - starts >= least
        touched = set(owner[again].tolist())
        unwanted = batch["unwanted"].to_pylist()
        firsts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        for k in range(batch.num_rows):
            if unwanted[k] or k in touched:
                span = slice(firsts[k], firsts[k + 1])
                keep = ~(again[span] | np.isin(lines[span], np.array(unwanted[k] or [], np.int64)))
                dropped[k] = (~keep).sum()
                texts[k] = "\n".join(line for line, stays in zip(texts[k].split("\n"), keep, strict=True) if stays)
        count = np.where(np.asarray(batch["text"].is_null()), 0, np.diff(firsts))
        rest = batch.drop_columns(["text", "unwanted"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(texts, pa.string()), pa.array(count, pa.int64()), pa.array(dropped)],
            [*rest.schema.names, "text", "n_lines", "n_dropped"],
        )


@F.pandas_udf(IntegerType())
def _distance(a: pd.Series, b: pd.Series, limit: pd.Series) -> pd.Series:
    return pd.Series([edit_distance(x, y, k) for x, y, k in zip(a, b, limit, strict=True)], dtype="int32")


def _similar_lines(documents: DataFrame, distinct: DataFrame, edits: int) -> DataFrame:
    """Pairs (line, earlier) of different lines within ``edits``, where ``earlier`` first occurs no later than ``line``."""
    _, places = segment_keys(SpanHash(np.zeros(0, np.uint8)), np.zeros(0, np.int64), np.zeros(0, np.int64), edits)
    own = distinct.select(F.explode(F.array(*(F.col("sought")[k] for k in places))).alias("key"), F.col("line").alias("earlier"), F.col("marks").alias("other_marks"))
    sought = distinct.select(F.explode("sought").alias("key"), "line", "marks")
    alike = F.bit_count(F.col("marks").bitwiseXOR(F.col("other_marks"))) <= 4 * edits
    pairs = sought.join(own, "key").where((F.col("line") != F.col("earlier")) & alike)
    pairs = stable(pairs.select(F.least("line", "earlier").alias("a"), F.greatest("line", "earlier").alias("b")).distinct())
    seen = distinct.select("line", "first_doc")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(seen, "line")
    wanted = stable(wanted.groupBy(F.col("first_doc").alias("doc_id")).agg(F.collect_list("line").alias("wanted")))
    found = documents.select("doc_id", "text").join(small_side(wanted), "doc_id")
    found = stable(found.mapInArrow(_texts_of, "line long, content binary").dropDuplicates(["line"]).join(seen, "line"))
    a, b = (found.select(*(F.col(c).alias(f"{c}_{side}") for c in found.columns)) for side in "ab")
    near = pairs.join(a, F.col("a") == F.col("line_a")).join(b, F.col("b") == F.col("line_b"))
    near = near.where(_distance("content_a", "content_b", F.lit(edits)) <= edits)
    later = F.struct("first_doc_a", "a") > F.struct("first_doc_b", "b")
    return near.select(F.when(later, F.col("a")).otherwise(F.col("b")).alias("line")).distinct()


def dedupe_lines(documents: DataFrame, edits: int = 2, least: int = 20) -> DataFrame:
    """``documents`` (doc_id long, text, any other columns) without repeated lines, and with n_lines and n_dropped.

    A line of at least ``least`` bytes is dropped if it occurs in a document with a
    smaller doc_id or further up in its own, or if a line within ``edits`` byte
    edits first occurs earlier; of two such lines that first occur in one document
    the one with the smaller hash stays. Similarity chains: a line is also dropped
    for an earlier one that is itself dropped. Rows that share a doc_id count as
    one document. Shorter lines always stay. A null text stays null, and its n_lines is 0.
    """
    indexed = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        lambda it: _index(it, edits, least), "line long, doc_id long, marks long, sought array<long>"
    )
    distinct = stable(indexed.groupBy("line").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
        *(F.any_value(c).alias(c) for c in ("marks", "sought")),
    ))
    similar = _similar_lines(documents, distinct, edits).withColumn("is_similar", F.lit(True))
    unwanted = distinct.select("line", "first_doc", "last_doc").join(similar, "line", "left")
    unwanted = stable(unwanted.where("is_similar or last_doc > first_doc").select("line", "first_doc", "is_similar"))
    places = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(lambda it: _places(it, least), "line long, doc_id long")
    drops = places.join(small_side(unwanted), "line").where("is_similar or doc_id > first_doc")
    drops = stable(drops.groupBy("doc_id").agg(F.collect_set("line").alias("unwanted")))
    rows = documents.select("doc_id", "text", F.struct(*documents.drop("text").columns).alias("row"))
    joined = rows.join(small_side(drops), "doc_id", "left").select("row", "text", "unwanted")
    schema = joined.select("row", "text").schema.add("n_lines", "long").add("n_dropped", "long")
    cut = joined.mapInArrow(lambda it: _cut(it, least), schema)
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return cut.select(*columns, F.col("n_lines").alias(free_name(documents, "n_lines")), F.col("n_dropped").alias(free_name(documents, "n_dropped")))


def _places(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches):
        raw, bounds = text_bytes(batch["text"])
        starts, ends, owner = line_spans(raw, bounds)
        long = ends - starts >= least
        lines = SpanHash(raw).of(starts[long], ends[long]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(lines), batch["doc_id"].take(pa.array(owner[long]))], ["line", "doc_id"])
