"""Near-duplicate documents: word n-gram sets joined by MinHash bands and verified in full."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.llm.columns import free_name
from citewise.llm.graph import connected_components
from citewise.llm.hashing import byte_batches, mix, text_runs
from citewise.tables import small_side, stable

# Documents of one candidate group that one task compares with as many others.
BLOCK = 64
# Columns of the document by n-gram matrix that are multiplied at a time.
COLUMNS = 8192


def choose_bands(similarity: float, recall: float, max_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows): the most selective banding that still finds ``recall`` of the pairs at ``similarity``."""
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _sketch(batches: Iterable[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Add each text's band hashes; a text without words has none."""
    rng = np.random.default_rng(20_231)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    for batch in byte_batches(batches):
        runs, offsets = text_runs(batch["text"], words)
        full = np.flatnonzero(np.diff(offsets))
        hashes = np.zeros((len(full), bands), np.uint64)
        if len(full):
            short = (runs >> np.uint64(32)).astype(np.uint32)
            at = offsets[:-1][full]
            for k in range(bands * rows):
                least = np.minimum.reduceat((short ^ masks[k]) * factors[k], at)
                band = k // rows
                hashes[:, band] = mix(hashes[:, band] + least + np.uint64(band + 1))
        ends = np.zeros(batch.num_rows + 1, np.int32)
        ends[full + 1] = bands
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(hashes.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["node"], listed], ["doc_id", "node", "bands"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of values that each two of the sets (unique values each) share."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    column = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])]) if len(values) else values
    total = np.zeros((len(sets), len(sets)))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + COLUMNS + 1, COLUMNS)) if len(values) else []
    for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        dense = np.zeros((len(sets), min(COLUMNS, column[end - 1] - k * COLUMNS + 1)), np.float32)
        dense[owners[start:end], column[start:end] - k * COLUMNS] = 1
        total += dense @ dense.T
    return total


def linked_labels(linked: np.ndarray) -> np.ndarray:
    """Smallest row index reachable from each row of a symmetric link matrix."""
    labels = np.arange(len(linked))
    while True:
        new = np.minimum(labels, np.where(linked, labels[None, :], len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _verify(group: pd.DataFrame, words: int, similarity: float) -> pd.DataFrame:
    """Compare the documents of a pair of blocks on their whole n-gram sets."""
    group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
    runs, offsets = text_runs(pa.array(group["text"], pa.large_string()), words)
    sets = [np.unique(runs[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
    sizes = np.array([len(x) for x in sets])
    shared = shared_counts(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    if group["low_block"].iat[0] != group["high_block"].iat[0]:
        block = group["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    node = group["node"].to_numpy()
    out = pd.DataFrame({"node": node, "links": linked @ group["copies"].to_numpy(), "hub": node[linked_labels(linked)]})
    return out[linked.any(axis=1)]


def near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """One row per row of ``documents`` (doc_id long, text): its near duplicates by Jaccard similarity of word n-grams.

    Returns doc_id, node (64-bit hash of the text), n_links (other rows at least
    ``similarity`` alike, copies included), cluster_id (smallest doc_id reachable
    by such links) and kept (the row that stands for its cluster).

    Words are runs without ASCII white space, as written. A text with fewer than
    ``words`` words is one n-gram; a null text, or one without words, is linked with nothing.
    Equal texts are compared once and counted as often as they occur. Band and
    row counts come from ``recall``, the share of pairs exactly at ``similarity``
    that share a band; more similar pairs are missed less often. Documents that
    share a band, directly or through others, are compared block by block, so a
    large group spreads over many tasks and returns one row per document and task.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = documents.select("doc_id", F.xxhash64("text").alias("node"), "text")
    sketches = stable(texts.mapInArrow(lambda it: _sketch(it, words, bands, rows), "doc_id long, node long, bands array<long>"))
    classes = sketches.where(F.size("bands") > 0).groupBy("node")
    classes = stable(classes.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")))

    banded = classes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    near = banded.join(buckets.select("band", "hub"), "band").where("node != hub").select("node", "hub")
    groups = stable(connected_components(near))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").join(classes.drop("bands"), "node")
    placed = stable(placed.withColumn("block", F.pmod(F.xxhash64("node", F.lit(7)), "blocks").cast("int")))
    members = texts.join(small_side(placed.withColumnRenamed("first_id", "doc_id")), ["node", "doc_id"])
    units = members.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "partner").alias("low_block"), F.greatest("block", "partner").alias("high_block"),
        "block", "node", "copies", "text",
    )
    verified = stable(
        units.groupBy("component", "low_block", "high_block").applyInPandas(
            lambda group: _verify(group, words, similarity), "node long, links long, hub long"
        )
    )
    clusters = connected_components(verified.select("node", "hub"))
    firsts = clusters.join(classes.select("node", "first_id"), "node")
    firsts = firsts.join(firsts.groupBy("component").agg(F.min("first_id").alias("cluster_id")), "component")
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.where("copies > 1").select("node", "first_id", "copies")
    known = known.join(firsts.select("node", "cluster_id").join(links, "node"), "node", "full")
    known = stable(known.select(
        "node", F.coalesce("cluster_id", "first_id").alias("cluster_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    ))
    joined = sketches.select("doc_id", "node").join(known, "node", "left")
    cluster = F.coalesce("cluster_id", "doc_id")
    return joined.select(
        "doc_id", "node", F.coalesce("n_links", F.lit(0)).alias("n_links"), cluster.alias("cluster_id"),
        F.col("doc_id").eqNullSafe(cluster).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the smallest doc_id.

    Rows that repeat both doc_id and text count as copies, so one of them stays.
    """
    found = stable(near_duplicates(documents, words, similarity))
    key, mark = free_name(documents, "row_key"), free_name(documents, "is_repeated")
    named = F.struct("doc_id", "node").alias(key)
    gone = found.where("not kept").select(named).distinct()
    left = documents.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("node"))).join(small_side(gone), key, "left_anti")
    repeated = found.where("kept and n_links > 0").groupBy(named).agg(F.count("*").alias("rows")).where("rows > 1")
    repeated = stable(repeated.select(key, F.lit(True).alias(mark)))
    if repeated.isEmpty():
        return left.drop(key)
    marked = left.join(small_side(repeated), key, "left")
    once = marked.where(F.col(mark)).dropDuplicates([key])
    return marked.where(F.col(mark).isNull()).union(once).drop(key, mark)
