"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

The normaliser (a blank becomes a visible mark, one mark is put in front), the
pieces and the byte fallback form one transducer. A word is composed with it
while the path is searched: an arc reads a piece's characters, writes its id and
weighs its negative score, weights add up along a path and the least sum wins.

A merge (BPE) model needs one more automaton: it accepts a piece after another
only if merging the two pieces' characters by score would leave their border in
place. A sequence that passes this test at every border is the model's own
encoding, so the search finds exactly the ids of the original library. Models
of the unigram kind need no such test.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from citewise.llm.hashing import SpanHash, byte_batches, text_bytes
from citewise.llm.word_table import WordTable

MARK = "▁"
NEVER = float("-inf")
# Ids that are decoded together.
DECODED_IDS = 500_000
# Pairs of pieces whose border is remembered.
MOST_BORDERS = 300_000
# Weight of reading a character as bytes: more than any path over pieces.
BYTES_COST = 1e9


@dataclass
class PieceModel:
    """What the transducer is compiled from: piece scores and ids, byte ids, and whether merges decide."""

    names: list[str]
    ids: dict[str, int]
    scores: dict[str, float]
    bytes_: list[int]
    unknown: int
    merges: bool
    prefix: bool
    output: list[bytes] = field(repr=False)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file. Its normaliser must keep characters as they are."""
        source = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = "a  ﬁ①Å\t"
        if source.Normalize(probe).removeprefix(MARK) != probe.replace(" ", MARK):
            raise ValueError(f"{path}: only models with an identity normaliser can be compiled")
        size = source.get_piece_size()
        names = [source.id_to_piece(k) for k in range(size)]
        special = [source.is_control(k) or source.is_unknown(k) or source.is_unused(k) for k in range(size)]
        usual = [k for k in range(size) if not special[k] and not source.is_byte(k)]
        scores = {names[k]: source.get_score(k) for k in usual}
        coded = {int(names[k][3:5], 16): k for k in range(size) if source.is_byte(k)}
        output = [b"" if special[k] else names[k].replace(MARK, " ").encode() for k in range(size)]
        for value, k in coded.items():
            output[k] = bytes([value])
        whole = all(x == round(x) for x in scores.values())  # merge models score pieces by their number, unigram models by log probability
        if any(MARK in name.lstrip(MARK) or "\n" in name for name in scores):
            raise ValueError(f"{path}: pieces that span words are not supported")
        prefix = source.Normalize("a") == MARK + "a"
        return cls(names, {names[k]: k for k in usual}, scores, [coded.get(b, source.unk_id()) for b in range(256)], source.unk_id(), whole, prefix, output)


class Transducer:
    """The compiled model; ``encode`` composes it with a text and returns the ids on the shortest path."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._costs = [-model.scores.get(name, 0.0) for name in model.names]
        # Every beginning of a piece: the piece's id, or -1 if it only goes on.
        self._begins = {name[:k]: -1 for name in model.ids for k in range(1, len(name))} | model.ids
        self._histories: dict[str, tuple[list, list] | None] = {}
        self._borders: dict[int, bool] = {}
        self._table = WordTable(lambda words: list(map(self.shortest_path, words)))
        self._output = np.frombuffer(b"".join(model.output), np.uint8)
        self._output_sizes = np.array([len(x) for x in model.output], np.int64)
        self._output_starts = np.cumsum(self._output_sizes) - self._output_sizes

    def _history(self, piece: str) -> tuple[list, list] | None:
        """How a piece's characters merge: (score, first part) and (score, last part) after each merge; None if they never form it."""
        if piece not in self._histories:
            parts, first, last = list(piece), [], []
            while len(parts) > 1:
                score, at = max((self.model.scores.get(a + b, NEVER), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if score == NEVER:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
                first.append((score, parts[0]))
                last.append((score, parts[-1]))
            self._histories[piece] = (first, last) if len(parts) == 1 else None
        return self._histories[piece]

    def _border_stays(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border while the two pieces form from their characters; nothing merges with a byte or the start."""
        names = self.model.names
        b = self._history(names[right])
        if left == self.model.unknown or b is None:
            return b is not None
        a = self._history(names[left])
        return a is not None and self._race(a[1], b[0], names[left][-1], names[right][0])

    def _race(self, lefts: list, rights: list, tail: str, head: str) -> bool:
        i = j = 0
        while True:
            left = lefts[i][0] if i < len(lefts) else NEVER
            right = rights[j][0] if j < len(rights) else NEVER
            across = self.model.scores.get(tail + head, NEVER)
            if across > left and across >= right and across != NEVER:
                return False
            if left == right == NEVER:
                return True
            if left >= right:
                tail, i = lefts[i][1], i + 1
            else:
                head, j = rights[j][1], j + 1

    def shortest_path(self, symbols: str) -> list[int]:
        """Ids on the least path that reads ``symbols``; a character without a piece is read as its bytes.

        In a merge model only one path to each place passes all borders, so a place once reached is settled.
        """
        merges, unknown, costs = self.model.merges, self.model.unknown, self._costs
        begins, borders, size = self._begins, self._borders, len(symbols)
        weights, back, pieces = [0.0] + [math.inf] * size, [0] * (size + 1), [unknown] * (size + 1)
        for start in range(size):
            left, so_far = pieces[start], weights[start]
            for end in range(start + 1, size + 1):
                if merges and weights[end] < BYTES_COST:
                    continue
                piece = begins.get(symbols[start:end])
                if piece is None:
                    break
                if piece < 0:
                    continue
                if merges:
                    pair = left << 20 | piece
                    stays = borders.get(pair)
                    if stays is None:
                        stays = borders[pair] = self._border_stays(left, piece)
                    if stays:
                        weights[end], back[end], pieces[end] = 0.0, start, piece
                elif so_far + costs[piece] < weights[end]:
                    weights[end], back[end], pieces[end] = so_far + costs[piece], start, piece
            if weights[start + 1] == math.inf:
                weights[start + 1], back[start + 1] = so_far + BYTES_COST, start
        out, end = [], size
        while end:
            if pieces[end] != unknown:
                out.append(pieces[end])
            else:
                out.extend(self.model.bytes_[b] for b in reversed(symbols[end - 1].encode("utf-8", "replace")))
            end = back[end]
        return out[::-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the n + 1 offsets of the texts in them.

        Texts are cut before blanks and around line breaks, which no piece spans, and each different stretch is searched once.
        """
        if len(self._borders) > MOST_BORDERS:
            self._borders.clear()
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        blank = raw == 32
        after = np.concatenate([[False], raw[:-1] == 10])
        joined = np.concatenate([[False], blank[:-1]])
        mark = (raw[:-2] == 0xE2) & (raw[1:-1] == 0x96) & (raw[2:] == 0x81)
        joined[np.flatnonzero(mark[:-1]) + 3] = True
        cut = (blank & ~joined) | (raw == 10) | after
        full = bounds[:-1][np.diff(bounds) > 0]
        cut[full] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(raw))
        is_first = np.isin(starts, full) & self.model.prefix
        keys = SpanHash(raw).of(starts, ends) + (2 * (ends - starts) + is_first).astype(np.uint64)
        stretches = lambda at: [MARK * bool(is_first[k]) + raw[starts[k] : ends[k]].tobytes().decode().replace(" ", MARK) for k in at]
        ids, before = self._table.look_up(keys, stretches)
        return ids, before[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that stretches of ids stand for."""
        sizes = self._output_sizes[ids]
        before = np.concatenate([[0], np.cumsum(sizes)])
        data = self._output[np.arange(before[-1]) + np.repeat(self._output_starts[ids] - before[:-1], sizes)].tobytes()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(before[offsets[:-1]], before[offsets[1:]], strict=True)]
        return [text.removeprefix(" ") for text in texts] if self.model.prefix else texts


_LIVE: dict[int, Transducer] = {}


def _transducer(packed: bytes) -> Transducer:
    """One transducer per worker process and pickled model, so that later tasks find its words and don't unpack the model again."""
    key = hash(packed)
    if key not in _LIVE:
        _LIVE[key] = Transducer(pickle.loads(packed))
    return _LIVE[key]


def _encode(batches: Iterable[pa.RecordBatch], packed: bytes) -> Iterator[pa.RecordBatch]:
    transducer = _transducer(packed)
    for batch in byte_batches(batches):
        ids, offsets = transducer.encode(batch["text"])
        rows = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], rows], ["doc_id", "piece_ids"])


def _decode(batches: Iterable[pa.RecordBatch], packed: bytes) -> Iterator[pa.RecordBatch]:
    transducer = _transducer(packed)
    for whole in batches:
        sizes = np.asarray(pc.fill_null(pc.list_value_length(whole["piece_ids"]), 0))
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // DECODED_IDS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), whole.num_rows] if whole.num_rows else []
        for start, end in zip(cuts, cuts[1:], strict=False):
            batch = whole.slice(start, end - start)
            texts = transducer.decode(np.asarray(batch["piece_ids"].flatten()), np.concatenate([[0], np.cumsum(sizes[start:end])]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["piece_ids"], pa.array(texts, pa.string())], ["doc_id", "piece_ids", "text"])


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id and piece_ids (array of int) for each row of ``documents`` (doc_id long, text). Null and empty texts have no ids."""
    packed = pickle.dumps(model)
    return documents.select("doc_id", "text").mapInArrow(lambda it: _encode(it, packed), "doc_id long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add the text that piece_ids stand for; null ids give an empty text."""
    rows, packed = encoded.select("doc_id", "piece_ids"), pickle.dumps(model)
    return rows.mapInArrow(lambda it: _decode(it, packed), "doc_id long, piece_ids array<int>, text string")


def encode_and_decode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``decode_pieces`` of ``encode_pieces`` in one pass: ids go from one to the other within a worker."""
    rows, packed = documents.select("doc_id", "text"), pickle.dumps(model)
    return rows.mapInArrow(lambda it: _decode(_encode(it, packed), packed), "doc_id long, piece_ids array<int>, text string")
