"""Exact removal of long strings that repeat anywhere in a corpus, by suffix arrays over the places that can hold a repeat.

Every window of LEAST bytes has an anchor: the short run of bytes with the
smallest hash inside it. Equal windows have equal anchors, so a window can only
repeat among the contexts of anchors that repeat. A context is the stretch of
text whose windows share one anchor.

Contexts of one anchor are searched together. Their suffixes are sorted, and a
scan with a stack over the lengths of common prefixes visits the tree of prefix
intervals. An interval whose members follow different bytes is a maximal repeat,
with all its places; the others are part of a longer repeat that starts earlier.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citewise.llm.hashing import SpanHash, byte_batches, text_bytes
from citewise.tables import shared_folder

LEAST = 200
# Bytes of an anchor.
ANCHOR = 32
# Contexts of an anchor that one task searches together. Beyond it, windows are counted by their hash all over the cluster.
SEARCHED_TOGETHER = 20_000
# Bytes of context that are sorted together.
SHARD_BYTES = 1 << 21
PLACE_BITS = np.uint64(30)
DIVERSE = -1


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (size - reach)], values[size - reach :])


def anchors(raw: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(text, anchor hash, context hash, first window, number of windows) for every anchor, windows counted from the text's start."""
    sizes = np.diff(bounds)
    valid = np.maximum(sizes - least + 1, 0)
    total = int(valid.sum())
    if not total:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    spans = SpanHash(raw)
    at = np.arange(len(raw) - ANCHOR + 1)
    hashes = spans.of(at, at + ANCHOR)
    marked = hashes >> PLACE_BITS << PLACE_BITS | at.astype(np.uint64)
    chosen = sliding_least(marked, least - ANCHOR + 1) & np.uint64((1 << int(PLACE_BITS)) - 1)
    text = np.repeat(np.arange(len(sizes)), valid)
    windows = np.arange(total) + np.repeat(bounds[:-1] - (np.cumsum(valid) - valid), valid)
    place = chosen[windows].astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count = np.diff(np.append(first, total))
    starts, text = windows[first], text[first]
    return text, hashes[place[first]], spans.of(starts, starts + count - 1 + least), starts - bounds[text], count


def common_prefix(spans: SpanHash, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the strings at ``a`` and ``b``, each at most ``most`` bytes."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = spans.of(a, a + middle) == spans.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def diverse_intervals(common: list[int], left: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of sorted suffixes that share a prefix of ``least`` bytes or more and follow different bytes.

    ``common[i]`` is the common prefix of suffixes i - 1 and i, ``left[i]`` the byte
    before suffix i, or DIVERSE. Intervals inside others come first.
    """
    stack: list[tuple[int, int, int]] = []
    merge = lambda a, b: a if a == b else DIVERSE
    for i in range(1, len(left) + 1):
        length, first, before = common[i] if i < len(left) else -1, i - 1, left[i - 1]
        while stack and stack[-1][0] > length:
            inner, first, seen = stack.pop()
            before = merge(seen, before)
            if inner >= least and before == DIVERSE:
                yield inner, first, i - 1
        if stack and stack[-1][0] == length:
            stack[-1] = (length, stack[-1][1], merge(stack[-1][2], before))
        else:
            stack.append((length, first, before))


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every maximal repeat of ``least`` bytes or more in ``texts``: its length, and all its places as (text, byte).

    A repeat is maximal if its places neither all follow the same byte nor all go
    on with the same byte. The start and end of a text differ from every byte.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(x) for x in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    valid = np.maximum(sizes - least + 1, 0)
    owner = np.repeat(np.arange(len(texts)), valid)
    at = np.arange(int(valid.sum())) + np.repeat(bounds[:-1] - (np.cumsum(valid) - valid), valid)
    if len(at) < 2:
        return
    # Windows without an equal one start no repeat; equal windows that all follow the same byte belong to a longer repeat.
    spans = SpanHash(raw)
    windows = spans.of(at, at + least)
    order = np.argsort(windows)
    edges = np.flatnonzero(np.append(True, windows[order][1:] != windows[order][:-1]))
    left = np.where(at > bounds[owner], raw[at - 1].astype(np.int64), DIVERSE)
    lowest, highest = np.minimum.reduceat(left[order], edges), np.maximum.reduceat(left[order], edges)
    counts = np.diff(np.append(edges, len(at)))
    kept = order[np.repeat((counts > 1) & ((lowest != highest) | (lowest == DIVERSE)), counts)]

    data, ends = raw.tobytes(), bounds[owner + 1]
    suffixes = {k: data[a:b] for k, a, b in zip(kept.tolist(), at[kept].tolist(), ends[kept].tolist(), strict=True)}
    ordered = np.array(sorted(suffixes, key=suffixes.__getitem__), np.int64)
    if not len(ordered):
        return
    a, b = ordered[:-1], ordered[1:]
    common = common_prefix(spans, at[a], at[b], np.minimum(ends[a] - at[a], ends[b] - at[b]))
    places = list(zip(owner[ordered].tolist(), (at - bounds[owner])[ordered].tolist(), strict=True))
    for length, first, last in diverse_intervals([0, *common.tolist()], left[ordered].tolist(), least):
        yield length, places[first : last + 1]


def _find_anchors(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches):
        text, key, context, first, windows = anchors(*text_bytes(batch["text"]), least)
        rows = batch.select(["doc_id", "tie"]).take(pa.array(text))
        columns = [pa.array(key.view(np.int64)), pa.array(context.view(np.int64)), pa.array(first, pa.int32()), pa.array(windows, pa.int32())]
        yield pa.RecordBatch.from_arrays([*rows.columns, *columns], ["doc_id", "tie", "key", "context", "first", "windows"])


def _cut_contexts(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the contexts that ``places`` names in each text."""
    for batch in byte_batches(batches):
        raw, bounds = text_bytes(batch["text"])
        data, places = raw.tobytes(), batch["places"]
        flat = places.flatten()
        start = np.repeat(bounds[:-1], np.asarray(places.value_lengths())) + np.asarray(flat.field("first"))
        end = start + np.asarray(flat.field("windows")) - 1 + least
        cut = pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())
        names = ["key", "context", "copies", "held"]
        yield pa.RecordBatch.from_arrays([*(flat.field(name) for name in names), cut], [*names, "bytes"])


def _spans_of(contexts: list[tuple[int, int, int, bytes]], least: int) -> pa.RecordBatch:
    """The repeated stretches of each context; of several repeats that start at one byte the longest."""
    reach: list[dict[int, int]] = [{} if copies == 1 else {0: len(text)} for _, _, copies, text in contexts]
    for length, places in maximal_repeats([x[3] for x in contexts], least):
        for text, start in places:
            if reach[text].get(start, 0) < length:
                reach[text][start] = length
    spans = [[x for start, length in found.items() for x in (start, start + length)] for found in reach]
    columns = [pa.array([x[k] for x in contexts], pa.int64()) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(pa.int32()))], ["key", "context", "spans"])


def _search(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Search the contexts of whole anchors, which follow each other, in shards of about SHARD_BYTES."""
    held: list[tuple[int, int, int, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("key", "context", "copies", "bytes")), strict=True):
            if size > SHARD_BYTES and row[0] != held[-1][0]:
                yield _spans_of(held, least)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield _spans_of(held, least)


def _windows(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One row per window of every context, with the window's hash."""
    for batch in byte_batches(batches, "size"):
        column = batch["bytes"].cast(pa.large_binary())
        sizes = np.asarray(batch["size"], np.int64)
        raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        count, bounds = sizes - least + 1, np.cumsum(sizes) - sizes
        at = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        start = at + np.repeat(bounds, count)
        rows = batch.select(["key", "context", "copies"]).take(pa.array(np.repeat(np.arange(len(sizes)), count)))
        window = SpanHash(raw).of(start, start + least).view(np.int64)
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(window), pa.array(at, pa.int32())], ["key", "context", "copies", "window", "at"])


def _counted_spans(contexts: DataFrame, least: int) -> DataFrame:
    """``_search`` for anchors with any number of contexts: equal windows are counted by their hash instead of sorted."""
    rows = contexts.withColumn("size", F.length("bytes")).mapInArrow(
        lambda it: _windows(it, least), "key long, context long, copies long, window long, at int"
    )
    repeated = rows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    found = rows.join(repeated, "window").groupBy("key", "context").agg(F.collect_list("at").alias("at"))
    return found.select("key", "context", F.flatten(F.transform("at", lambda x: F.array(x, x + least))).alias("spans"))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches):
        raw, bounds = text_bytes(batch["text"])
        spans = batch["spans"]
        edges = np.asarray(spans.flatten(), np.int64).reshape(-1, 2)
        sizes = np.asarray(spans.value_lengths().fill_null(0), np.int64) // 2
        edges = edges + np.repeat(bounds[:-1], sizes)[:, None]
        depth = np.bincount(edges[:, 0], minlength=len(raw) + 1) - np.bincount(edges[:, 1], minlength=len(raw) + 1)
        covered = np.cumsum(depth)[:-1] > 0
        begins = covered & ~np.append(False, covered[:-1])[: len(covered)]
        inner = bounds[:-1][np.diff(bounds) > 0]
        begins[inner] = covered[inner]
        count = lambda flags, bounds=bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
        removed = count(covered)
        kept = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
        data = raw[~covered].tobytes()
        texts = pa.array([data[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True)], pa.binary())
        columns = [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(count(begins)), texts]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _written(rows: DataFrame) -> DataFrame:
    """The same rows, read back from a new folder that all executors share."""
    path = f"{shared_folder(rows.sparkSession)}/repeats-{uuid.uuid4()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["tie"] == b["tie"])


def repeated_spans(documents: DataFrame, least: int = LEAST, searched_together: int = SEARCHED_TOGETHER) -> DataFrame:
    """(doc_id, tie, spans) of the texts that hold a string of ``least`` bytes which also starts elsewhere.

    ``spans`` lists start and end bytes in turn; spans may overlap and together
    cover exactly the bytes of such strings. ``documents`` needs doc_id, text and
    tie, a hash of the text that tells rows with one doc_id apart.

    Only anchors that repeat go on to be searched, and of equal contexts one, with
    their number. Anchors with more than ``searched_together`` contexts take a way
    without a group in one task, with the same result.
    """
    found = documents.mapInArrow(lambda it: _find_anchors(it, least), "doc_id long, tie long, key long, context long, first int, windows int")
    keys = found.groupBy("key").agg(F.count("*").alias("held"), (F.min("context") == F.max("context")).alias("alike")).where("held > 1")
    # Written first, so that the join can split the partition of an anchor that very many texts hold.
    found = _written(found.join(_written(keys), "key"))

    place = F.struct("doc_id", "tie", "first", "windows")
    contexts = found.where("not alike").groupBy("key", "context").agg(F.count("*").alias("copies"), F.max("held").alias("held"), F.min(place).alias("place"))
    entry = F.struct("key", "context", "copies", "held", "place.first", "place.windows")
    places = contexts.groupBy("place.doc_id", "place.tie").agg(F.collect_list(entry).alias("places"))
    cut = documents.join(places, _same_row(documents, places)).select("text", "places")
    cut = cut.mapInArrow(lambda it: _cut_contexts(it, least), "key long, context long, copies long, held long, bytes binary")
    cut = _written(cut)

    together = cut.where(F.col("held") <= searched_together).repartition("key").sortWithinPartitions("key")
    marks = together.mapInArrow(lambda it: _search(it, least), "key long, context long, spans array<int>")
    marks = marks.union(_counted_spans(cut.where(F.col("held") > searched_together), least))
    whole = F.array("first", F.col("first") + F.col("windows") - 1 + least)
    shifted = F.transform("spans", lambda x: x + F.col("first"))
    rows = found.where("alike").select("doc_id", "tie", whole.alias("spans"))
    rows = rows.union(found.where("not alike").join(marks, ["key", "context"]).select("doc_id", "tie", shifted.alias("spans")))
    return rows.groupBy("doc_id", "tie").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_long_repeats(documents: DataFrame, least: int = LEAST, **options: int) -> DataFrame:
    """Remove from each text every byte that lies in a string of ``least`` bytes which also starts anywhere else, its own text included.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept, the
    bytes that are left; a cut may fall inside a character. All copies go, the
    first one too. Repeated rows are copies of each other. Null texts count as
    empty, and texts shorter than ``least`` stay whole.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    spans = repeated_spans(rows, least, **options)
    joined = rows.join(spans, _same_row(rows, spans), "left").select(rows["doc_id"], "text", "spans")
    return joined.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
