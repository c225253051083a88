"""Quality scores learnt from preference pairs of documents (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.functions.sequence import with_sequence
from citewise.llm.hashing import SpanHash, byte_batches, text_bytes, word_spans
from citewise.tables import small_side, stable

# Kinds of bytes: lower case, upper case, digit, blank, line break, sentence mark, bar, exclamation mark, symbol, other ASCII, non-ASCII.
KINDS = 11
_KIND = np.full(256, 9, np.uint8)
_KIND[128:] = 10
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?", b"|", b"!", b"#$%&*+=@^_~<>\\/")):
    _KIND[list(_chars)] = _kind
FEATURES = KINDS * KINDS + 4


def text_features(column: pa.Array) -> np.ndarray:
    """FEATURES numbers per whole text: shares of adjacent byte kinds, repeated neighbour words and word lengths."""
    raw, bounds = text_bytes(column)
    count = len(column)
    out = np.zeros((count, FEATURES))
    if not len(raw):
        return out
    owner = np.repeat(np.arange(count, dtype=np.int64), np.diff(bounds))
    kinds = _KIND[raw]
    pair = owner[1:] * (KINDS * KINDS) + kinds[:-1] * np.int64(KINDS) + kinds[1:]
    pairs = np.bincount(pair[owner[1:] == owner[:-1]], minlength=count * KINDS * KINDS).reshape(count, -1)
    out[:, : KINDS * KINDS] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    starts, ends, firsts = word_spans(raw, bounds)
    if len(starts):
        words = SpanHash(raw).of(starts, ends)
        text = np.repeat(np.arange(count), np.diff(firsts))
        total = np.maximum(np.diff(firsts), 1)
        for k, lag in enumerate((1, 2)):
            same = (words[lag:] == words[:-lag]) & (text[lag:] == text[:-lag])
            out[:, -4 + k] = np.bincount(text[lag:][same], minlength=count) / total
        out[:, -2] = np.log1p(np.bincount(text, ends - starts, count) / total)
        out[:, -1] = np.log1p(total)
    return out


@dataclass
class PairwiseRanker:
    """A linear score over text features, and the line that turns it into a value from 0 to 1."""

    weights: np.ndarray
    threshold: float = 0.0
    slope: float = 1.0
    cut: float = 0.3

    def raw(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """The logistic of the distance to the threshold, which itself scores ``cut``."""
        logit = self.slope * (self.raw(features) - self.threshold) + np.log(self.cut / (1 - self.cut))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def preference_pairs(numbered: DataFrame, poor: int, good: int) -> DataFrame:
    """Features of a good and a poor document per row (better, worse); each document is in a pair, the rarer kind in several.

    ``numbered`` (seq, features) holds the poor documents as 1 to ``poor`` and the good ones after them.
    """
    place = F.pmod(F.col("seq") - 1 - F.when(F.col("seq") > poor, poor).otherwise(0), F.lit(min(poor, good))).alias("place")
    better = numbered.where(F.col("seq") > poor).select(place, F.col("features").alias("better"))
    worse = numbered.where(F.col("seq") <= poor).select(place, F.col("features").alias("worse"))
    return better.join(worse, "place").select("better", "worse")


def train_ranker(rows: DataFrame, cut: float = 0.3) -> PairwiseRanker | None:
    """Learn from pairs of a good and a poor document: logistic loss on the difference of their features.

    ``rows`` (doc_id, good boolean, features array<float>) are all used, for the pairs as well as for
    the threshold, which is the score quantile at the share of poor documents. With one kind only,
    every text gets the same score. Returns None without rows.
    """
    numbered = with_sequence(rows, [F.col("good"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("features")])
    total, good = numbered.agg(F.count("good"), F.count_if("good")).first()
    if not total:
        return None
    if good in (0, total):
        return PairwiseRanker(np.zeros(FEATURES), 1.0 if good == 0 else -1.0, cut=cut)
    spread = numbered.agg(Summarizer.std(array_to_vector(F.col("features").cast("array<double>")))).first()[0]
    scale = spread.toArray() + 1e-3
    apart = F.transform(F.arrays_zip("better", "worse", F.lit(scale.tolist()).alias("scale")), lambda x: (x["better"] - x["worse"]) / x["scale"])
    # Each pair is seen from both sides: a feature in which all pairs differ alike would otherwise count as constant.
    sides = preference_pairs(numbered, total - good, good).select(apart.alias("apart"), F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("label"))
    pairs = sides.select("label", array_to_vector(F.transform("apart", lambda x: x * (2 * F.col("label") - 1))).alias("features"))
    # Every step of the fit visits all partitions, so there are no more of them than cores.
    pairs = pairs.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3, maxIter=15, family="binomial").fit(pairs)
    model = PairwiseRanker(fitted.coefficients.toArray() / scale, cut=cut)
    weighted = F.zip_with("features", F.lit(model.weights.tolist()), lambda x, weight: x * weight)
    raw = numbered.select(F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x).alias("raw"))
    share = raw.approxQuantile("raw", [(total - good) / total], 1e-4)[0]
    # Halfway to the next higher score, so that documents at the quantile itself stay below the threshold.
    above, deviation = raw.agg(F.min(F.when(F.col("raw") > share, F.col("raw"))), F.stddev_pop("raw")).first()
    model.threshold = share if above is None else (share + above) / 2
    model.slope = 2.0 / max(deviation, 1e-6)
    return model


def _features_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches):
        numbers = pa.array(text_features(batch["text"]).ravel().astype(np.float32))
        rows = pa.FixedSizeListArray.from_arrays(numbers, FEATURES).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["good"], rows], ["doc_id", "good", "features"])


def learn_quality(documents: DataFrame, labels: DataFrame, cut: float = 0.3) -> PairwiseRanker | None:
    """Train on every document that ``labels`` (doc_id, quality 0 or 1) has a row for, the only ones that training sees.

    Labels that are null are left out. Returns None if no labelled document is left.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    rows = documents.select("doc_id", "text").join(small_side(known), "doc_id").select(F.col("doc_id").cast("long"), "good", "text")
    return train_ranker(stable(rows.mapInArrow(_features_of, "doc_id long, good boolean, features array<float>")), cut)


def _score(batches: Iterable[pa.RecordBatch], model: PairwiseRanker) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches):
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(text_features(batch["text"])))], ["doc_id", "score"])


def score_quality(documents: DataFrame, model: PairwiseRanker | None) -> DataFrame:
    """doc_id, score and predicted for each row of ``documents`` (doc_id long, text string); whole texts are read.

    predicted is 1 from the model's cut upwards. Null and empty texts score as a text without any character.
    Without a model every score is 0.5.
    """
    rows = documents.select("doc_id", "text")
    if model is None:
        return rows.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    scored = rows.mapInArrow(lambda it: _score(it, model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= model.cut).cast("int"))
