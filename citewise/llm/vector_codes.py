"""Vectors compressed to one code per part, with integer codebooks that reruns reproduce exactly.

Components become whole numbers and vectors are cut into parts. Every part has a
codebook; a vector is stored as the numbers of its parts' nearest entries. Few
different integers occur in one dimension, so each batch of vectors has a
dictionary of values per dimension: the squared differences of every value to
all entries are tabulated once, and a part's distances are sums of table rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.tables import small_side, stable

# Vectors whose distances are worked out together.
BATCH = 8192
# Whole numbers are kept within this size, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 26


@dataclass
class CodeBooks:
    """Per part an array of (entries, components). Dimension d of a vector is component d - start of the part that holds it."""

    parts: list[np.ndarray]
    scale: int

    def sha256(self) -> str:
        """Digest of all components by part, entry and position, as decimal numbers with commas."""
        return hashlib.sha256(",".join(str(x) for part in self.parts for x in part.ravel().tolist()).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry per vector and part, and its squared distance; of equally near entries the first."""
        codes = np.zeros((len(vectors), len(self.parts)), np.int64)
        distances = np.zeros_like(codes)
        start = 0
        for k, entries in enumerate(self.parts):
            sums = np.zeros((len(vectors), len(entries)), np.int64)
            for d, column in enumerate(entries.T):
                values, places = np.unique(vectors[:, start + d], return_inverse=True)
                table = (values[:, None] - column[None, :]) ** 2
                sums += table[places]
            codes[:, k] = sums.argmin(axis=1)
            distances[:, k] = sums[np.arange(len(vectors)), codes[:, k]]
            start += entries.shape[1]
        return codes, distances

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for, in the units of the originals."""
        return np.concatenate([part[codes[:, k]] for k, part in enumerate(self.parts)], axis=1) / self.scale


def whole_numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * component) of vectors of ``width`` finite components."""
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite components and the commonest length (of equally common ones the largest), and that length."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return (rows.where(F.size("embedding") == width["width"]), width["width"]) if width else (rows, 0)


def _part_sums(batches: Iterable[pa.RecordBatch], books: CodeBooks) -> Iterator[pa.RecordBatch]:
    """Per part and entry of one task's vectors: how many parts it has, and the sum of their components."""
    widths = [part.shape[1] for part in books.parts]
    starts = np.concatenate([[0], np.cumsum(widths)])
    counts = [np.zeros(len(part), np.int64) for part in books.parts]
    sums = [np.zeros_like(part) for part in books.parts]
    for vectors in _numbers(batches, books):
        codes, _ = books.encode(vectors[1])
        for k in range(len(books.parts)):
            counts[k] += np.bincount(codes[:, k], minlength=len(counts[k]))
            np.add.at(sums[k], codes[:, k], vectors[1][:, starts[k] : starts[k + 1]])
    for k, (count, total) in enumerate(zip(counts, sums, strict=True)):
        used = np.flatnonzero(count)
        for place, values in [(-1, count[used]), *((d, total[used, d]) for d in range(widths[k]))]:
            size = [k] * len(used), used, [place] * len(used), values
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(size, (pa.int32(), pa.int32(), pa.int32(), pa.int64()), strict=True)],
                                             ["part", "entry", "place", "total"])


def _numbers(batches: Iterable[pa.RecordBatch], books: CodeBooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    width = sum(part.shape[1] for part in books.parts)
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            rows = batch.slice(start, BATCH)
            yield rows, whole_numbers(rows["embedding"], width, books.scale)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> CodeBooks:
    """Fit codebooks to all ``vectors`` (vec_id, embedding), which must have passed ``usable_vectors``.

    Each codebook starts as the parts of the vectors with the smallest ids (null
    ids last, repeated ids by their vectors). In every round each entry becomes
    the floor of the mean of the parts nearest to it. Tasks add up their own
    vectors, so a round shuffles one number per task, entry and component.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()["embedding"]
    width = len(first[0]) if len(first) else 0
    start = whole_numbers(first.combine_chunks(), width, scale) if width else np.zeros((0, 0), np.int64)
    cuts = [width * k // parts for k in range(parts + 1)]
    books = CodeBooks([start[:, a:b].copy() for a, b in zip(cuts, cuts[1:], strict=False)], scale)
    for _ in range(rounds if width else 0):
        sums = vectors.select("embedding").mapInArrow(lambda it, books=books: _part_sums(it, books), "part int, entry int, place int, total long")
        found = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toArrow()
        part, entry, place, total = (np.asarray(found[name]) for name in ("part", "entry", "place", "total"))
        updated = []
        for k, old in enumerate(books.parts):
            mine, new = part == k, np.zeros((len(old), old.shape[1] + 1), np.int64)
            new[entry[mine], place[mine]] = total[mine]
            count = new[:, -1:]
            updated.append(np.where(count > 0, new[:, :-1] // np.maximum(count, 1), old))
        books = CodeBooks(updated, scale)
    return books


def _encode(batches: Iterable[pa.RecordBatch], books: CodeBooks) -> Iterator[pa.RecordBatch]:
    for rows, vectors in _numbers(batches, books):
        codes, distances = books.encode(vectors)
        size = 2 if max(map(len, books.parts)) <= 256 else 8
        texts = pc.binary_join_element_wise(*(pa.array([f"{x:0{size}x}" for x in column.tolist()], pa.string()) for column in codes.T), "")
        yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], texts, pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"])


def encode_vectors(vectors: DataFrame, books: CodeBooks) -> DataFrame:
    """vec_id, label, code (two hex digits per part; eight for codebooks of over 256 entries) and error, the squared distance to what the code stands for."""
    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(lambda it: _encode(it, books), f"vec_id long, label {kind}, code string, error long")


def compress_vectors(vectors: DataFrame, **options: int) -> DataFrame:
    """Codes of all usable ``vectors`` (vec_id long, embedding, label), with each label's summed error and the codebooks' digest.

    Vectors that are null, empty, of another length than most, or that hold null
    or non-finite components are left out. Components count as at most 65,536 in
    size. Null labels are summed together. ``options`` go to ``learn_codebooks``.
    """
    rows, _ = usable_vectors(vectors.select("vec_id", "embedding", "label"))
    books = learn_codebooks(rows, **options)
    coded = stable(encode_vectors(rows, books))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    joined = coded.join(small_side(labels), F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
