"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard, searched in batches and merged."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citewise.llm.vectors import unit_rows, usable
from citewise.tables import stable

# Vectors per graph, and queries that one task searches a graph for.
SHARD = 8000
QUERIES = 4000
# Neighbours of a vector on the upper layers; the lowest has twice as many.
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search for all queries at once: ids and cosines of up to ``beam`` vectors each, best first; -1 where there are fewer.

    In every step each query visits the best vector in its beam that it hasn't
    visited, until none is left. Row k of ``edges`` holds k's neighbours, -1 at the end.
    """
    count = len(queries)
    ids = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, np.float32)
    done = np.ones((count, beam), bool)
    ids[:, 0], done[:, 0] = entries, False
    near[:, 0] = np.einsum("ij,ij->i", queries, vectors[entries])
    live = np.arange(count)
    while len(live):
        best = np.where(done[live], -np.inf, near[live]).argmax(axis=1)
        done[live, best] = True
        fresh = edges[ids[live, best]]
        seen = (fresh[:, :, None] == ids[live][:, None, :]).any(axis=2) | (fresh < 0)
        close = np.where(seen, -np.inf, np.einsum("ijk,ik->ij", vectors[fresh], queries[live]))
        all_near = np.concatenate([near[live], close], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[live] = np.take_along_axis(all_near, order, axis=1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], np.where(seen, -1, fresh)], axis=1), order, axis=1)
        done[live] = np.take_along_axis(np.concatenate([done[live], seen], axis=1), order, axis=1)
        live = live[~done[live].all(axis=1)]
    return ids, near


def spread_out(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` neighbours per row, best first: those nearer to the row than to any chosen before, then the nearest left."""
    between = np.einsum("ijk,ilk->ijl", vectors[ids], vectors[ids])
    chosen = np.zeros(ids.shape, bool)
    valid = ids >= 0
    for k in range(ids.shape[1]):
        nearer = np.where(chosen, between[:, k], -np.inf).max(axis=1)
        chosen[:, k] = valid[:, k] & (near[:, k] > nearer) & (chosen.sum(axis=1) < degree)
    order = np.argsort(np.where(chosen, 0, 1) + np.where(valid, 0, 2), axis=1, kind="stable")[:, :degree]
    picked = np.take_along_axis(ids, order, axis=1)
    return np.pad(picked, ((0, 0), (0, degree - picked.shape[1])), constant_values=-1)


@dataclass
class SmallWorld:
    """Unit vectors and, per layer from the top, each vector's neighbours in a flat array; vectors are ordered by layer."""

    vectors: np.ndarray
    sizes: list[int]
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        """Layers hold the first vectors of a random order, each ``DEGREE`` times as many as the one above, and are built from the top."""
        sizes = [len(vectors)]
        while sizes[0] > 4 * DEGREE:
            sizes.insert(0, -(-sizes[0] // DEGREE))
        graph = cls(vectors.astype(np.float32), sizes, [])
        for size in sizes:
            graph._add_layer(size, DEGREE * (2 if size == len(vectors) else 1))
        return graph

    def _add_layer(self, size: int, degree: int) -> None:
        edges = np.full((size, degree), -1)
        first = min(size, 2 * degree)
        start = self.vectors[:first]
        near = start @ start.T
        np.fill_diagonal(near, -np.inf)
        order = np.argsort(-near, axis=1)[:, : first - 1]
        if first > 1:
            edges[:first] = spread_out(self.vectors, order, np.take_along_axis(near, order, axis=1), degree)
        done = first
        while done < size:
            new = np.arange(done, min(size, done + min(done, 1024)))
            queries = self.vectors[new]
            entries = np.minimum(self._descend(queries), done - 1) if self.layers else np.zeros(len(new), int)
            ids, near = beam_search(self.vectors, edges, queries, entries, BUILD_BEAM)
            edges[new] = spread_out(self.vectors, ids, near, degree)
            self._link_back(edges, new)
            done = new[-1] + 1
        self.layers.append(edges)

    def _link_back(self, edges: np.ndarray, new: np.ndarray) -> None:
        """Make the new vectors neighbours of their neighbours, which then choose again."""
        source, target = np.repeat(new, edges.shape[1]), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        nodes, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        offered = np.full((len(nodes), edges.shape[1]), -1)
        some = rank < edges.shape[1]
        offered[np.searchsorted(nodes, target[some]), rank[some]] = source[some]
        for part in np.array_split(np.arange(len(nodes)), -(-len(nodes) // 1024)):
            ids = np.concatenate([edges[nodes[part]], offered[part]], axis=1)
            close = np.where(ids >= 0, np.einsum("ijk,ik->ij", self.vectors[ids], self.vectors[nodes[part]]), -np.inf)
            best = np.argsort(-close, axis=1, kind="stable")
            edges[nodes[part]] = spread_out(self.vectors, np.take_along_axis(ids, best, axis=1), np.take_along_axis(close, best, axis=1), edges.shape[1])

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        entries = np.zeros(len(queries), int)
        for edges in self.layers:
            entries = beam_search(self.vectors, edges, queries, entries, 4)[0][:, 0]
        return entries

    def search(self, queries: np.ndarray, beam: int = SEARCH_BEAM) -> np.ndarray:
        """Ids of up to ``beam`` near vectors per query, -1 where there are fewer."""
        queries, entries = queries.astype(np.float32), np.zeros(len(queries), int)
        for edges in self.layers[:-1]:
            entries = beam_search(self.vectors, edges, queries, entries, 4)[0][:, 0]
        return beam_search(self.vectors, self.layers[-1], queries, entries, beam)[0]


def _build(group: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's graph in flat arrays."""
    group = group.sort_values("order", ignore_index=True)
    graph = SmallWorld.build(unit_rows(group["embedding"]))
    original = np.stack([np.asarray(x, np.float64) for x in group["embedding"]])
    return pd.DataFrame({
        "shard": group["shard"].iloc[:1], "vectors": [original.tobytes()], "members": [np.concatenate(group["members"].to_list())],
        "counts": [group["members"].map(len).to_numpy()], "sizes": [graph.sizes],
        "neighbours": [np.concatenate([x.ravel() for x in graph.layers]).astype(np.int32).tobytes()],
    })


def _load(row: dict) -> tuple[SmallWorld, np.ndarray]:
    total = row["sizes"][-1]
    original = np.frombuffer(row["vectors"], np.float64).reshape(total, -1)
    flat, layers, at = np.frombuffer(row["neighbours"], np.int32), [], 0
    for size in row["sizes"]:
        degree = DEGREE * (2 if size == total else 1)
        layers.append(flat[at : at + size * degree].reshape(size, degree))
        at += size * degree
    return SmallWorld(unit_rows(pd.Series(list(original))).astype(np.float32), row["sizes"], layers), original


def exact_cosines(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of each query with each of its own candidates, (n, d) with (n, m, d), in double precision."""
    dots = np.einsum("ik,ijk->ij", queries, others)
    return dots / (np.sqrt(np.einsum("ik,ik->i", queries, queries))[:, None] * np.sqrt(np.einsum("ijk,ijk->ij", others, others)))


def _search(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The ``count`` nearest rows of a shard for each query of a block."""
    for batch in batches:
        for row in batch.to_pylist():
            graph, original = _load(row)
            ends = np.cumsum(row["counts"])
            members, starts = np.array(row["members"], np.int64), ends - row["counts"]
            query_ids = np.array([q["vec_id"] for q in row["queries"]], np.int64)
            queries = np.array([q["embedding"] for q in row["queries"]], np.float64)
            found: list[tuple] = []
            for part in np.array_split(np.arange(len(queries)), -(-len(queries) // 500)):
                ids = graph.search(unit_rows(pd.Series(list(queries[part]))))
                scores = np.where(ids >= 0, exact_cosines(queries[part], original[ids]), -np.inf)
                best = np.argsort(-scores, axis=1, kind="stable")
                # What ties with the last place stays, so that ids decide below.
                last = np.take_along_axis(scores, best[:, min(2 * count + 1, best.shape[1] - 1)][:, None], axis=1)
                for k, order in zip(part, best, strict=True):
                    near = [(-scores[k - part[0], c], m) for c in order if ids[k - part[0], c] >= 0 and scores[k - part[0], c] >= last[k - part[0], 0]
                            for m in members[starts[ids[k - part[0], c]] : ends[ids[k - part[0], c]]] if m != query_ids[k]]
                    found += [(query_ids[k], m, -s) for s, m in sorted(near)[:count]]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"]
            )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` (vec_id long, embedding array) by cosine for each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the exact cosine in double
    precision; ties go to the smaller vec_id, and a query is no neighbour of its own vec_id.
    Vectors without a direction take no part. All others are indexed: equal ones as one entry with their
    ``count`` + 1 smallest ids, which are all that a query can need. Every graph is searched for every
    block of queries, and each returns its ``count`` best.
    """
    rows = usable(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))).where("vec_id is not null")
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.distinct().withColumn("place", place).where(F.col("place") <= count + 1)
    distinct = stable(distinct.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members")))
    shards = max(1, -(-distinct.count() // SHARD))
    order = F.xxhash64("members")
    dealt = distinct.select("embedding", "members", order.alias("order"), F.pmod(F.xxhash64(order, F.lit(1)), F.lit(shards)).cast("int").alias("shard"))
    index = stable(dealt.groupBy("shard").applyInPandas(
        _build, "shard int, vectors binary, members array<long>, counts array<int>, sizes array<int>, neighbours binary"
    ))
    asked = usable(queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))).where("vec_id is not null")
    asked = stable(asked.distinct())
    blocks = max(1, -(-asked.count() // QUERIES))
    packed = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    units = packed.select("queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    # Each shard repeats all queries. Spark sizes them from before that and would broadcast them through the driver.
    units = units.hint("merge").join(index, "shard")
    found = units.drop("shard").repartition(min(blocks * shards, 10_000)).mapInArrow(
        lambda it: _search(it, count), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
