"""Token id files compressed by Re-Pair grammars, with random access to each document."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citewise.llm.hashing import SpanHash, byte_batches, text_bytes, word_spans
from citewise.llm.word_table import WordTable
from citewise.tables import small_side

# Ids that share one grammar; a longer document has a grammar of its own.
BLOCK_IDS = 2_000_000
# Text whose words are looked up together.
TEXT_BYTES = 1_900_000
ROUNDS = 6
RULES_PER_ROUND = 2048
LEAST_COUNT = 32

LAYOUT = (
    "part int, block int, n_ids long, doc_ids array<long>, lengths array<int>, "
    "first_rule int, rules array<int>, expansions array<int>, body binary, width int"
)


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: (rules, body). Rule k replaces a pair of symbols by symbol ``first_rule + k``.

    Each round counts all adjacent pairs and replaces the most frequent ones
    together; where two of them overlap, the more frequent pair goes first.
    """
    body, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    for _ in range(ROUNDS):
        narrow = first_rule + len(rules) + RULES_PER_ROUND <= 1 << 16
        kind, shift = (np.uint32, np.uint32(16)) if narrow else (np.uint64, np.uint64(32))
        keys = (body[:-1].astype(kind) << shift) | body[1:].astype(kind)
        ordered = np.sort(keys)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(keys) else np.zeros(1, int)
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")][:RULES_PER_ROUND]
        pairs = ordered[edges[:-1][often]]
        # A table with one pair per slot; of two in a slot the more frequent stays, the other waits for the next round.
        slot = lambda x: ((x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        _, first = np.unique(slot(pairs), return_index=True)
        pairs = pairs[np.sort(first)]
        if not len(pairs):
            break
        held, rank = np.zeros(1 << 20, kind), np.full(1 << 20, len(pairs), np.uint16)
        held[slot(pairs)], rank[slot(pairs)] = pairs, np.arange(len(pairs))
        at = slot(keys)
        place = np.where(held[at] == keys, rank[at], len(pairs)).astype(np.int32)
        around = np.concatenate([[len(pairs)], place, [len(pairs)]])
        hits = np.flatnonzero((place < len(pairs)) & (place < around[:-2]) & (place <= around[2:]))
        body[hits] = first_rule + len(rules) + place[hits]
        keep = np.ones(len(body), bool)
        keep[hits + 1] = False
        body = body[keep]
        rules = np.concatenate([rules, np.stack([pairs >> shift, pairs & kind((1 << int(shift)) - 1)], axis=1).astype(np.uint32)])
    return rules, body


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids that each rule stands for."""
    out = np.ones(len(rules), np.int64)
    size = lambda symbol: out[symbol - first_rule] if symbol >= first_rule else 1
    for k, (left, right) in enumerate(rules.tolist()):
        out[k] = size(left) + size(right)
    return out


class Grammar:
    """Decodes any stretch of a block's ids without expanding what lies before it."""

    def __init__(self, first_rule: int, rules: np.ndarray, expansions: np.ndarray, body: np.ndarray):
        self.first_rule, self.body = first_rule, body
        self._sizes = expansions
        self._starts = np.cumsum(expansions) - expansions
        self._flat = np.zeros(int(expansions.sum()), np.uint32)
        for k, pair in enumerate(rules.tolist()):
            at = self._starts[k]
            for symbol in pair:
                part = self._whole(symbol)
                self._flat[at : at + len(part)] = part
                at += len(part)
        is_rule = body >= first_rule
        self._lengths = np.ones(len(body), np.int64)
        self._lengths[is_rule] = expansions[body[is_rule].astype(np.int64) - first_rule]
        self._ends = np.cumsum(self._lengths)

    def _whole(self, symbol: int) -> np.ndarray | list[int]:
        k = symbol - self.first_rule
        return [symbol] if k < 0 else self._flat[self._starts[k] : self._starts[k] + self._sizes[k]]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids number ``start`` to ``end`` (exclusive) of the block."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self._ends, start, "right"), np.searchsorted(self._ends, end, "left") + 1
        symbols, lengths = self.body[first:last].astype(np.int64), self._lengths[first:last]
        before = np.cumsum(lengths) - lengths
        symbol = np.repeat(symbols, lengths)
        rule = np.maximum(symbol - self.first_rule, 0)
        inner = np.arange(len(symbol)) - np.repeat(before, lengths)
        flat = self._flat[self._starts[rule] + inner] if len(self._flat) else symbol
        out = np.where(symbol < self.first_rule, symbol, flat).astype(np.uint32)
        skip = start - int(self._ends[first] - self._lengths[first])
        return out[skip : skip + end - start]


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins words."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer, self._end = Tokenizer.from_str(definition), end_id
        self._table = WordTable(lambda words: [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the number of ids of each text."""
        raw, bounds = text_bytes(texts)
        starts, ends, firsts = word_spans(raw, bounds)
        keys = SpanHash(raw).of(starts, ends) + (ends - starts).astype(np.uint64)
        ids, before = self._table.look_up(keys, lambda at: [raw[a:b].tobytes().decode() for a, b in zip(starts[at], ends[at], strict=True)])
        return np.insert(ids, before[firsts[1:]], self._end), np.diff(before[firsts]) + 1


_ENCODERS: dict[tuple[int, int], WordEncoder] = {}


def _pack(part: int, block: int, held: list[tuple[pa.Array, np.ndarray, np.ndarray]], vocabulary: int) -> pa.RecordBatch:
    doc_ids, ids, lengths = pa.concat_arrays([x[0] for x in held]), *(np.concatenate([x[k] for x in held]) for k in (1, 2))
    rules, body = compress(ids, vocabulary)
    width = 2 if vocabulary + len(rules) <= 1 << 16 else 4
    values = [part, block, len(ids), doc_ids.to_pylist(), lengths, vocabulary, rules.ravel(), expansion_lengths(rules, vocabulary),
              body.astype(f"<u{width}").tobytes(), width]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int32()),
             pa.list_(pa.int32()), pa.binary(), pa.int32()]
    names = [column.split()[0] for column in LAYOUT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)


def _write_blocks(batches: Iterable[pa.RecordBatch], definition: str, vocabulary: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _ENCODERS.get((hash(definition), end_id)) or WordEncoder(definition, end_id)
    _ENCODERS[hash(definition), end_id] = encoder
    part, block, held, size = TaskContext.get().partitionId(), 0, [], 0
    for batch in byte_batches(batches, most=TEXT_BYTES):
        ids, lengths = encoder.encode(batch["text"])
        if held and size + len(ids) > BLOCK_IDS:
            yield _pack(part, block, held, vocabulary)
            block, held, size = block + 1, [], 0
        held.append((batch["doc_id"], ids, lengths))
        size += len(ids)
    if held:
        yield _pack(part, block, held, vocabulary)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write the ids of ``documents`` (doc_id long, text) as Parquet under ``path``, in ascending doc_id order.

    Each row of the files is a block of documents: their ids and lengths, the
    grammar's rules, how many ids each rule stands for, and the compressed body.
    A null text has the end id only; null doc_ids come first, and rows that share
    a doc_id are ordered by text. The tokenizer must treat words between ASCII
    white space on their own.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    definition, vocabulary = tokenizer.to_str(), max(tokenizer.get_vocab_size(), end_id + 1)
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie")
    ordered = rows.sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    blocks = ordered.mapInArrow(lambda it: _write_blocks(it, definition, vocabulary, end_id), LAYOUT)
    blocks.write.parquet(path)


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            body = np.frombuffer(row["body"], f"<u{row['width']}")
            rules = np.array(row["rules"], np.int64).reshape(-1, 2)
            grammar = Grammar(row["first_rule"], rules, np.array(row["expansions"], np.int64), body)
            lengths = np.array(row["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            checks = [zlib.crc32(grammar.ids(a, a + n).astype("<u4").tobytes()) for a, n in zip(starts, lengths, strict=True)]
            size = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * size, pa.int32()), pa.array([row["block"]] * size, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(starts), pa.array(lengths), pa.array(checks, pa.int64())],
                ["part", "block", "doc_id", "inner", "n_tokens", "ids_crc32"],
            )


def block_starts(blocks: DataFrame) -> DataFrame:
    """(part, block, before): ids in all earlier blocks. Windows run within a part, and over one row per part."""
    inner = Window.partitionBy("part").orderBy("block")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))
    rows = blocks.select("part", "block", (F.sum("n_ids").over(inner) - F.col("n_ids")).alias("within"))
    return rows.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("within")).alias("before"))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files under ``path``: doc_id, start (ids before it), n_tokens and the CRC-32 of its ids."""
    blocks = spark.read.schema(LAYOUT).parquet(path)
    documents = blocks.mapInArrow(
        _read_blocks, "part int, block int, doc_id long, inner long, n_tokens long, ids_crc32 long"
    )
    starts = small_side(block_starts(blocks.select("part", "block", "n_ids")))
    joined = documents.join(starts, ["part", "block"])
    return joined.select("doc_id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
