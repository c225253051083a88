"""Near-duplicate vectors: product quantisation behind coarse inverted lists, with exact cosines at the end."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.llm.graph import connected_components
from citewise.tables import stable

SUBSPACES = 8
CODES = 256
# Vectors of a list that one task compares with as many queries.
BLOCK = 4096
# Queries of a block whose distances are held at a time.
QUERIES = 256


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has a direction: not null, no null or non-finite component, not all zero."""
    value = F.col("embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(value.isNotNull() & F.forall(value, finite) & F.exists(value, lambda x: x != 0))


def unit_rows(column: pa.Array | pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    if isinstance(column, pa.Array):
        rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    else:
        rows = np.stack([np.asarray(x, np.float64) for x in column])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * a @ b.T, 0)


def k_means(rows: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``count`` clusters."""
    centres = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        nearest = squared_distances(rows, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centres, and codebooks for the parts of what is left after the nearest centre is taken away."""

    centres: np.ndarray
    books: list[np.ndarray]
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int, seed: int = 11) -> Quantiser:
        rng = np.random.default_rng(seed)
        centres = k_means(rows, lists, rng)
        rest = rows - centres[squared_distances(rows, centres).argmin(axis=1)]
        parts = [p for p in np.array_split(np.arange(rows.shape[1]), SUBSPACES) if len(p)]
        return cls(centres, [k_means(rest[:, p], CODES, rng) for p in parts], parts)

    def encode(self, rows: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the rows' residuals, and each row's distance from what its codes stand for."""
        rest = rows - self.centres[homes]
        codes = np.stack([squared_distances(rest[:, p], book).argmin(axis=1) for p, book in zip(self.parts, self.books, strict=True)], axis=1)
        error = sum(((rest[:, p] - book[codes[:, k]]) ** 2).sum(axis=1) for k, (p, book) in enumerate(zip(self.parts, self.books, strict=True)))
        return codes.astype(np.uint8), np.sqrt(error)

    def squared(self, queries: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Squared distances of the coded vectors of one list (rows) from whole queries (columns), summed from a table per subspace."""
        rest = queries - self.centres[home]
        tables = [squared_distances(book, rest[:, p]).astype(np.float32) for p, book in zip(self.parts, self.books, strict=True)]
        total = tables[0][codes[:, 0]]
        for k, table in enumerate(tables[1:], start=1):
            total += table[codes[:, k]]
        return total

    def probes(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, list) for the lists up to the row's own that can hold a vector linked with it, and every row's own list.

        A vector is in the list of its nearest centre, so it lies on that centre's
        side of the plane midway to the row's own; a list is probed when this plane
        is within ``reach`` of the row. Of two linked vectors, the one in the later list finds the other.
        """
        away = squared_distances(rows, self.centres)
        homes = away.argmin(axis=1)
        between = np.sqrt(squared_distances(self.centres, self.centres))[homes]
        near = away - away[np.arange(len(rows)), homes][:, None] <= 2 * reach * between + 1e-9
        return *np.nonzero(near & (np.arange(len(self.centres)) <= homes[:, None])), homes


def link_reach(rows: np.ndarray, radius: float, deviations: float) -> float:
    """How far a link of length ``radius`` goes along one direction, at most.

    Differences between linked vectors spread over the directions as the vectors
    do. The widest direction's share of the variance gives the standard deviation, and
    ``deviations`` of it are allowed for; in few dimensions that is the whole radius.
    """
    variances = np.linalg.eigvalsh(np.atleast_2d(np.cov(rows, rowvar=False))) if len(rows) > 1 else np.ones(1)
    return radius * min(1.0, deviations * float(np.sqrt(variances[-1] / max(variances.sum(), 1e-12))))


def _place(batches: Iterable[pa.RecordBatch], quantiser: Quantiser, reach: float) -> Iterator[pa.RecordBatch]:
    """For each vector one row in its own list, with codes, and one as a query in each list to probe."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = unit_rows(batch["embedding"])
        probing, lists, homes = quantiser.probes(rows, reach)
        codes, errors = quantiser.encode(rows, homes)
        source = np.concatenate([np.arange(len(rows)), probing])
        is_query = np.arange(len(source)) >= len(rows)
        packed = pa.array([None if q else codes[k].tobytes() for k, q in zip(source, is_query, strict=True)], pa.binary())
        taken = batch.take(pa.array(source))
        placed = np.concatenate([homes, lists])
        yield pa.RecordBatch.from_arrays(
            [pa.array(placed, pa.int32()), pa.array(is_query), pa.array(placed != homes[source]), taken["vec_id"], taken["copies"], taken["embedding"], packed, pa.array(errors[source])],
            ["list", "is_query", "visits", "vec_id", "copies", "embedding", "codes", "error"],
        )


def _merge(hub: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``hub`` (each node's smallest known node) after the nodes ``a`` are joined with the nodes ``b``."""
    while True:
        low, high = np.minimum(hub[a], hub[b]), np.maximum(hub[a], hub[b])
        if (low == high).all():
            return hub
        np.minimum.at(hub, high, low)
        while (hub[hub] != hub).any():
            hub = hub[hub]


def _links(group: pd.DataFrame, quantiser: Quantiser, cosine: float) -> pd.DataFrame:
    """Links between a block of queries and a block of a list, summed per vector.

    A query from another list counts a link for both ends; within a list both ends are queries.
    One link per vector is enough for the components: to the smallest id that this block joins it with.
    """
    query, held = group[group["is_query"]], group[~group["is_query"]]
    if query.empty or held.empty:
        return pd.DataFrame({"vec_id": [], "links": [], "hub": []}).astype("int64")
    codes = np.frombuffer(b"".join(held["codes"]), np.uint8).reshape(len(held), -1)
    rows, others = unit_rows(query["embedding"]), unit_rows(held["embedding"])
    # The slack covers the rounding of the tables.
    limit = ((np.sqrt(2 - 2 * cosine) + held["error"].to_numpy() + 1e-3) ** 2).astype(np.float32)[:, None]
    nodes, place = np.unique(np.concatenate([query["vec_id"], held["vec_id"]]), return_inverse=True)
    query_node, held_node = place[: len(rows)], place[len(rows) :]
    query_copies, held_copies = query["copies"].to_numpy() * query["visits"].to_numpy(), held["copies"].to_numpy()
    links, hub = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for first in range(0, len(rows), QUERIES):
        b, a = np.nonzero(quantiser.squared(rows[first : first + QUERIES], codes, int(held["list"].iat[0])) <= limit)
        a += first
        for start in range(0, len(a), 65536):
            x, y = a[start : start + 65536], b[start : start + 65536]
            sure = (np.einsum("ij,ij->i", rows[x], others[y]) >= cosine) & (query_node[x] != held_node[y])
            x, y = x[sure], y[sure]
            np.add.at(links, query_node[x], held_copies[y])
            np.add.at(links, held_node[y], query_copies[x])
            hub = _merge(hub, query_node[x], held_node[y])
    found = (links > 0) | (hub != np.arange(len(nodes)))
    return pd.DataFrame({"vec_id": nodes[found], "links": links[found], "hub": nodes[hub[found]]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, sample: int = 20_000, per_list: int = 1000, deviations: float = 4.0) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id long, embedding array).

    n_links counts the other rows with a cosine of at least ``cosine``;
    component_id is the smallest vec_id reachable by such links. Vectors without a
    direction (null, zero, or with a null or non-finite component) are linked with nothing.

    Equal vectors are compared once. Centres and codebooks are fitted on up to
    ``sample`` vectors; all vectors are indexed. The codes' error bound loses no
    link, and cosines of the remaining pairs are computed from the original vectors
    in double precision. Lists are probed as far as ``link_reach`` says: four
    deviations miss fewer than one in 10,000 links, and infinitely many miss none
    but compare nearly all lists when vectors have many dimensions.
    Rows that share a vec_id count as one vector with several values.
    """
    kept = usable(vectors.select("vec_id", "embedding")).where("vec_id is not null")
    classes = stable(kept.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    count = classes.count()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone
    chosen = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()["embedding"]
    fitted = unit_rows(chosen)
    quantiser = Quantiser.fit(fitted, max(1, min(count // per_list, sample // 10)))
    reach = link_reach(fitted, float(np.sqrt(2 - 2 * cosine)), deviations)
    kind = classes.schema["embedding"].dataType.simpleString()
    schema = f"list int, is_query boolean, visits boolean, vec_id long, copies long, embedding {kind}, codes binary, error double"
    placed = classes.select("vec_id", "copies", "embedding").mapInArrow(lambda it: _place(it, quantiser, reach), schema)
    placed = stable(placed)
    sizes = placed.groupBy("list").agg(
        F.greatest(F.ceil(F.sum((~F.col("is_query")).cast("int")) / BLOCK), F.lit(1)).cast("int").alias("held_blocks"),
        F.greatest(F.ceil(F.sum(F.col("is_query").cast("int")) / BLOCK), F.lit(1)).cast("int").alias("query_blocks"),
    )
    rows = placed.join(F.broadcast(sizes), "list")
    own = lambda count: F.pmod(F.xxhash64("vec_id", "embedding"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["list", "is_query", "visits", "vec_id", "copies", "embedding", "codes", "error"]
    queries = rows.where("is_query").select(*columns, own("query_blocks").alias("query_block"), every("held_blocks").alias("held_block"))
    held = rows.where("not is_query").select(*columns, every("query_blocks").alias("query_block"), own("held_blocks").alias("held_block"))
    links = stable(queries.union(held).groupBy("list", "query_block", "held_block").applyInPandas(
        lambda group: _links(group, quantiser, cosine), "vec_id long, links long, hub long"
    ))
    components = connected_components(links.select("vec_id", "hub")).toDF("first_id", "component")
    totals = links.groupBy("vec_id").agg(F.sum("links").alias("links")).where("links > 0").toDF("first_id", "links")
    known = classes.select("embedding", F.col("vec_id").alias("first_id"), "copies").join(totals, "first_id", "left")
    known = known.join(components, "first_id", "left").where("copies > 1 or links > 0")
    known = stable(known.select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")
    ))
    found = kept.join(known, "embedding").select("vec_id", "n_links", "component_id")
    found = stable(found.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    joined = vectors.select("vec_id").join(found, "vec_id", "left")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
