"""Language identification with a byte convolutional network trained in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.llm.hashing import byte_batches, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class ByteConvNet:
    """Filters of several widths over bytes, the maximum of each over a window, and a softmax layer.

    A filter's weights for one-hot bytes are rows of a table, so a convolution is a sum of table lookups.
    """

    labels: list[str]
    tables: np.ndarray  # (sum of widths, 256, filters)
    dense: np.ndarray  # (widths x filters + 1, labels); the last row is the bias

    @classmethod
    def fresh(cls, labels: list[str], filters: int, rng: np.random.Generator) -> ByteConvNet:
        tables = rng.normal(0, 0.3, (sum(WIDTHS), 256, filters)).astype(np.float32)
        dense = rng.normal(0, 0.1, (len(WIDTHS) * filters + 1, len(labels))).astype(np.float32)
        return cls(labels, tables, dense)

    def pooled(self, windows: np.ndarray, places: list | None = None) -> np.ndarray:
        """Maxima of all filters per window, and 1 for the bias; ``places`` gets the positions of the maxima."""
        out, first = [], 0
        for width in WIDTHS:
            span = windows.shape[1] - width + 1
            total = self.tables[first][windows[:, :span]]
            for k in range(1, width):
                total += self.tables[first + k][windows[:, k : k + span]]
            if places is not None:
                places.append(total.argmax(axis=1))
            out.append(total.max(axis=1))
            first += width
        return np.hstack([np.maximum(np.hstack(out), 0), np.ones((len(windows), 1), np.float32)])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.pooled(windows) @ self.dense)

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places: list = []
        pooled = self.pooled(windows, places)
        error = softmax(pooled @ self.dense)
        error[np.arange(len(truth)), truth] -= 1
        error /= len(truth)
        back = (error @ self.dense[:-1].T) * (pooled[:, :-1] > 0)
        change = np.zeros_like(self.tables)
        filters = np.arange(self.tables.shape[2])[None, :]
        first = 0
        for width, place, part in zip(WIDTHS, places, np.split(back, len(WIDTHS), axis=1), strict=True):
            for k in range(width):
                np.add.at(change[first + k], (np.take_along_axis(windows, place + k, axis=1), filters), part)
            first += width
        return change, pooled.T @ error


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, truth: np.ndarray, labels: list[str], filters: int = 16, steps: int = 600, seed: int = 5) -> ByteConvNet:
    """Fit the network by Adam on byte windows (n, WINDOW) and label numbers."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet.fresh(labels, filters, rng)
    weights = (net.tables, net.dense)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), 64)
        for w, m, s, g in zip(weights, means, squares, net.gradients(windows[chosen], truth[chosen]), strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def text_windows(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut whole texts into windows of WINDOW bytes, the last padded with blanks: windows, their text, their true length."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = bounds[owner] + nth * WINDOW
    length = np.minimum(bounds[owner + 1] - start, WINDOW)
    padded = np.concatenate([raw, np.full(WINDOW, 32, np.uint8)])
    windows = padded[start[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW)[None, :] >= length[:, None]] = 32
    return windows, owner, length


def learn_languages(labelled: DataFrame, max_windows: int = 8000) -> ByteConvNet | None:
    """Train on (text, lang): up to ``max_windows`` windows from random places of the texts, balanced over languages.

    This sample is the only part of the data that training sees. Returns None if no text has both letters and a language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    places = [
        F.substring("text", F.pmod(F.xxhash64("text", F.lit(k)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1, F.lit(WINDOW))
        for k in range(4)
    ]
    sizes = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])
    windows = usable.select("lang", F.explode(F.array(*places)).alias("text"))
    order = F.shiftrightunsigned(F.xxhash64("text"), 11).cast("double") * F.element_at(sizes, F.col("lang"))
    rows = windows.orderBy(order, "text", "lang").limit(max_windows).collect()
    labels = sorted(counts)
    raw = np.full((len(rows), WINDOW), 32, np.uint8)
    for line, row in zip(raw, rows, strict=True):
        data = row["text"].encode()[:WINDOW]
        line[: len(data)] = np.frombuffer(data, np.uint8)
    return train(raw, np.array([labels.index(row["lang"]) for row in rows]), labels)


def _predict(batches: Iterable[pa.RecordBatch], net: ByteConvNet) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches, size="size"):
        text = batch["text"] if "text" in batch.schema.names else batch["row"].field("text")
        raw, bounds = text_bytes(text)
        windows, owner, length = text_windows(raw, bounds)
        total = np.zeros((batch.num_rows, len(net.labels)))
        for start in range(0, len(windows), 128):
            part = slice(start, start + 128)
            np.add.at(total, owner[part], net.probabilities(windows[part]) * length[part, None])
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        best = total.argmax(axis=1)
        names = pa.array(net.labels, pa.string()).take(pa.array(best))
        columns = [batch["row"], batch["has_letter"], names, pa.array(total.max(axis=1))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "has_letter", "guess", "confidence"])


def predict_language(documents: DataFrame, net: ByteConvNet | None, columns: list[str] | None = None) -> DataFrame:
    """Columns row (a struct of ``columns``, by default doc_id), lang_pred and score, for each row of ``documents`` (with a text column).

    Every byte of a text is read: the windows' probabilities are averaged by
    length, and score is that of the likeliest language. A text that is null or
    has no letter is ``und`` with score 0, as is every text without a trained network.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    columns = columns or ["doc_id"]
    # A text that is returned travels in the row only.
    text = [] if "text" in columns else ["text"]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    rows = documents.select(F.struct(*columns).alias("row"), has_letter, size, *text)
    if net is None:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = rows.select("row", "has_letter").schema.add("guess", "string").add("confidence", "double")
    found = rows.mapInArrow(lambda it: _predict(it, net), schema)
    return found.select(
        "row",
        F.when(F.col("has_letter"), F.col("guess")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.least("confidence", F.lit(1.0))).otherwise(0.0).alias("score"),
    )


def keep_known_languages(documents: DataFrame, net: ByteConvNet | None, least: float = 0.4) -> DataFrame:
    """``documents`` without those whose text is in no learnt language: no letters, or a score below ``least``."""
    found = predict_language(documents, net, documents.columns)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("row.*")
