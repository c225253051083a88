"""Token alignment between a byte-level tokenizer and a SentencePiece model, with corpus-wide counts of linked ids.

Both tokenizers cut a text into tokens. Where both cut, groups of tokens end
that cover the same bytes, and every pair of ids within a group is linked. The
cuts come from the spans that the libraries report; a token that holds part of
a character, or a byte of one, ends where its decoded bytes end.

Neither tokenizer joins a printable ASCII character with a blank or line break
after it, nor a letter or digit with a comma or full stop after it. Texts are cut
there, and each different stretch is aligned once.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citewise.llm.hashing import SpanHash, byte_batches, text_bytes
from citewise.tables import shared_folder

# Text of the documents that share one table of stretches and pairs. Hashing takes 16 bytes for each byte up to the next power of two.
BLOCK_BYTES = 1_900_000
# Characters that are encoded in one call.
JOINED = 1 << 12
# New stretches whose tokens are held as Python objects at a time.
TOGETHER = 1 << 13
MARK = "▁"
# Neighbouring characters that belong to different tokens on both sides.
JOINS = re.compile(r"[!-~][ \n]|[A-Za-z0-9][,.]")

BLOCKS = (
    "part int, block int, doc_id array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<int>, "
    "groups_sha256 array<string>, stretches array<int>, stretch_counts array<int>, links array<int>, link_counts array<int>, "
    "pairs array<long>, held array<int>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass
class Alignment:
    """Groups of tokens of some texts. Texts, groups and links follow each other in flat arrays."""

    spelled: np.ndarray  # per text: whether the tokens of both sides spell it; without that it has none
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    n_letters: np.ndarray
    links: np.ndarray  # A's id in the upper and B's id in the lower 32 bits
    letters: np.ndarray  # what spells the groups of each text: `a1,a2|b1;a3|b2,b3;`

    def take(self, texts: np.ndarray) -> Alignment:
        """The alignment of some of the texts, in the order asked for."""
        sizes = [column[texts] for column in (self.spelled, self.n_a, self.n_b, self.n_groups, self.n_links, self.n_letters)]
        parts = ((self.links, self.n_links), (self.letters, self.n_letters))
        return Alignment(*sizes, *(flat[_ranges((np.cumsum(n) - n)[texts], n[texts])] for flat, n in parts))

    def extend(self, others: list[Alignment]) -> None:
        """Add the texts of other alignments, column by column, so that one column at a time is held twice."""
        for column in fields(self):
            setattr(self, column.name, np.concatenate([getattr(x, column.name) for x in (self, *others)]))


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for themselves, others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Aligner:
    """Both tokenizers with the bytes that each of their ids stands for."""

    def __init__(self, definition: str, model: bytes):
        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        letters = byte_letters()
        entries = self._a.get_vocab(with_added_tokens=False)
        self._a_bytes = [b""] * (max(entries.values(), default=-1) + 1)
        for entry, k in entries.items():
            self._a_bytes[k] = bytes(letters[x] for x in entry) if all(x in letters for x in entry) else b""
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(x[3:5], 16)]) if self._b.is_byte(k) else x.replace(MARK, " ").encode() for k, x in enumerate(names)]
        if any(re.search(r"[!-~][\n▁]|[A-Za-z0-9][,.]", name) for k, name in enumerate(names) if not self._b.is_byte(k)):
            raise ValueError("pieces that join words with blanks, line breaks, commas or full stops after them are not supported")
        self._a_sizes, self._b_sizes = (np.array([len(x) for x in side], np.int64) for side in (self._a_bytes, self._b_bytes))

    def _side_a(self, text: str, to_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
        """A's ids, the byte at which each ends, and whether they spell the text. Spans count characters; tokens that share one report it alike."""
        found = self._a.encode(text, add_special_tokens=False)
        ids, spans = np.array(found.ids, np.int64), np.array(found.offsets, np.int64).reshape(-1, 2)
        shared = np.append(spans[1:, 0] < spans[:-1, 1], False)[: len(ids)]
        return ids, _refined(to_byte[spans[:, 1]], shared, self._a_sizes[ids]), b"".join(map(self._a_bytes.__getitem__, found.ids)) == text.encode()

    def _side_b(self, text: str, to_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
        """The same of B. Its spans leave out the blank that it adds, and are empty for tokens that end inside a character."""
        found = self._b.encode(text[1:], return_type="offset_mapping", num_threads=1)
        ids, spans = np.array(found["ids"], np.int64), np.array(found["offsets"], np.int64).reshape(-1, 2)
        ends = _refined(to_byte[spans[:, 1] + 1], spans[:, 0] == spans[:, 1], self._b_sizes[ids])
        return ids, ends, b"".join(map(self._b_bytes.__getitem__, ids.tolist())) == text.encode()

    def _tokens(self, texts: list[str]) -> Iterator[tuple]:
        """Ids and ends of both sides for runs of joined texts, with the texts' own ends; (None, ends) for a text that isn't spelled."""
        # B adds a blank to what it encodes, so other beginnings get a word before them that is taken off again.
        head = "" if texts[0][0] == " " else " a"
        whole = head + "".join(texts)
        raw = np.frombuffer(whole.encode(), np.uint8)
        to_byte = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        ends = to_byte[len(head) + np.cumsum([len(x) for x in texts])]
        a, b = self._side_a(whole, to_byte), self._side_b(whole, to_byte)
        if a[2] and b[2] and np.isin(ends, a[1]).all() and np.isin(ends, b[1]).all():
            yield *((ids[stops > len(head)], stops[stops > len(head)] - len(head)) for ids, stops, _ in (a, b)), ends - len(head)
        elif len(texts) == 1:
            yield None, None, ends - len(head)
        else:
            yield from self._tokens(texts[: len(texts) // 2])
            yield from self._tokens(texts[len(texts) // 2 :])

    def align(self, texts: list[str]) -> Alignment:
        """Align texts as they stand within a longer text. Neighbours are encoded together where that changes no token."""
        runs, size = [[]], 0
        for text in texts:
            if runs[-1] and (size > JOINED or not JOINS.match(runs[-1][-1][-1] + text[0])):
                runs.append([])
                size = 0
            runs[-1].append(text)
            size += len(text)
        sides, ends, spelled, at = ([], []), [], [], 0
        for run in runs if texts else []:
            for a, b, stops in self._tokens(run):
                for side, found in zip(sides, (a, b), strict=True):
                    side.append((found[0], found[1] + at) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                spelled.append(np.full(len(stops), a is not None))
                ends.append(stops + at)
                at += int(stops[-1])
        if not texts:
            return nothing()
        (a, ends_a), (b, ends_b) = (map(np.concatenate, zip(*side, strict=True)) for side in sides)
        return _grouped(a, ends_a, b, ends_b, np.concatenate(ends), np.concatenate(spelled))


def nothing() -> Alignment:
    sizes = [np.zeros(0, np.int32)] * 5
    return Alignment(np.zeros(0, bool), *sizes, np.zeros(0, np.int64), np.zeros(0, np.uint8))


class Remembered:
    """Alignments of the stretches that a worker met before, found by their hash. At ``MOST`` stretches it starts afresh."""

    MOST = 600_000

    def __init__(self, aligner: Aligner):
        self._aligner = aligner
        self._forget()

    def _forget(self) -> None:
        self._keys, self._places, self._found = np.zeros(0, np.uint64), np.zeros(0, np.int64), nothing()

    def align(self, keys: np.ndarray, text_at: Callable[[int], str]) -> Alignment:
        """Alignment of the texts with these ascending, different hashes; ``text_at`` gives the text at a place."""
        if len(self._keys) > self.MOST:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.flatnonzero(np.append(self._keys, np.uint64(0))[at] != keys) if len(self._keys) else np.arange(len(keys))
        self._places = np.insert(self._places, at[new], len(self._keys) + np.arange(len(new)))
        self._keys = np.insert(self._keys, at[new], keys[new])
        cuts = range(0, len(new), TOGETHER)
        self._found.extend([self._aligner.align([text_at(k) for k in new[cut : cut + TOGETHER].tolist()]) for cut in cuts])
        return self._found.take(self._places[np.searchsorted(self._keys, keys)])


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending; sorts faster than numpy's own table of values."""
    values = np.sort(values)
    return values[np.append(values[1:] != values[:-1], True)] if len(values) else values


def _refined(ends: np.ndarray, unsure: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keep the sure ends; after each of them add up the decoded bytes of the tokens that end inside a character."""
    decoded = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(unsure, -1, np.arange(len(ends))))
    return decoded + np.where(last >= 0, ends[last] - decoded[last], 0) if len(ends) else ends


def _grouped(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray, ends: np.ndarray, spelled: np.ndarray) -> Alignment:
    """Cut the tokens where both sides end, and link all pairs within a group."""
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
    start_b = np.cumsum(in_b) - in_b
    links = np.repeat(a, in_b[group_a]) << 32 | b[_ranges(start_b[group_a], in_b[group_a])]
    counts = lambda positions: np.diff(np.searchsorted(positions, ends, "right"), prepend=0)
    n_groups = counts(cuts)
    offsets = np.concatenate([[0], np.cumsum(n_groups)])

    last_a, last_b = np.append(group_a[1:] != group_a[:-1], True), np.append(group_b[1:] != group_b[:-1], True)
    texts = [str(k) + (bar if last else ",") for ids, lasts, bar in ((a, last_a, "|"), (b, last_b, ";")) for k, last in zip(ids.tolist(), lasts.tolist(), strict=False)]
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable").tolist()
    texts = [texts[k] for k in order]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    n_letters = _sums(sizes, np.concatenate([[0], np.cumsum(in_a + in_b)])[offsets])
    columns = (counts(ends_a), counts(ends_b), n_groups, _sums(in_a * in_b, offsets), n_letters)
    return Alignment(spelled, *(x.astype(np.int32) for x in columns), links, np.frombuffer("".join(texts).encode(), np.uint8))


def stretches(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every stretch without the blank before it, whether it has one, and for each text the number of stretches before it.

    A text's first stretch always has a blank, which both tokenizers put in front.
    """
    before, after = raw[:-1], raw[1:]
    letter = (before | 32) - np.uint8(97) < 26
    digit = before - np.uint8(48) < 10
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = ((before > 32) & (before < 127) & ((after == 32) | (after == 10))) | ((letter | digit) & ((after == 44) | (after == 46)))
    last = bounds[1:] - 1
    cut[last[raw[last] == 32] if len(raw) else last[:0]] = False
    full = bounds[:-1][np.diff(bounds) > 0]
    cut[full] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(raw))[: len(starts)]
    first = np.isin(starts, full)
    blank = (raw[starts] == 32) & ~first
    return starts + blank, ends, blank | first, np.searchsorted(starts, bounds)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many numbers as its count."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each offset and the next."""
    before = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return before[offsets[1:]] - before[offsets[:-1]]


def _align_block(known: Remembered, batch: pa.RecordBatch) -> list:
    """The columns of ``BLOCKS`` from doc_id on, for one batch of documents."""
    raw, bounds = text_bytes(batch["text"])
    starts, ends, spaced, firsts = stretches(raw, bounds)
    keys = SpanHash(raw).of(starts, ends) + (2 * (ends - starts) + spaced).astype(np.uint64)
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    starts, ends, spaced = starts[first].tolist(), ends[first].tolist(), spaced[first].tolist()
    found = known.align(keys, lambda k: " " * spaced[k] + raw[starts[k] : ends[k]].tobytes().decode())
    whole = _sums(~found.spelled[which], firsts) == 0
    kept = np.repeat(whole, np.diff(firsts))
    which, counts = which[kept], np.where(whole, np.diff(firsts), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])

    link_counts = found.n_links
    pairs, links = np.unique(found.links, return_inverse=True)
    link_starts = np.cumsum(link_counts) - link_counts
    # Stretches that a document repeats hold the same pairs, so each counts once here.
    document = np.repeat(np.arange(batch.num_rows), counts)
    once = _distinct(document * len(first) + which)
    stretch = once % max(len(first), 1)
    in_document = np.repeat(once // max(len(first), 1), link_counts[stretch]) * len(pairs) + links[_ranges(link_starts[stretch], link_counts[stretch])]
    held = np.bincount(_distinct(in_document) % max(len(pairs), 1), minlength=len(pairs)) if len(in_document) else np.zeros(len(pairs), int)

    letters, stops = found.letters.tobytes(), np.cumsum(found.n_letters)
    groups = [letters[a:b] for a, b in zip((stops - found.n_letters).tolist(), stops.tolist(), strict=True)]
    digests = [
        hashlib.sha256(b"".join([groups[k] for k in which[a:b].tolist()])[:-1]).hexdigest() if b > a else ""
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    ]
    totals = [_sums(sizes[which], offsets) for sizes in (found.n_a, found.n_b, found.n_groups, found.n_links)]
    return [batch["doc_id"], *totals, digests, which, counts, links, link_counts, pairs, held]


_LIVE: dict[int, Remembered] = {}


def _remembered(definition: str, model: bytes) -> Remembered:
    """One table per worker process and pair of tokenizers, so that later tasks find its stretches."""
    key = hash((definition, model))
    if key not in _LIVE:
        _LIVE[key] = Remembered(Aligner(definition, model))
    return _LIVE[key]


def _write_blocks(batches: Iterable[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    known, part, names = _remembered(definition, model), TaskContext.get().partitionId(), [x.split()[0] for x in BLOCKS.split(", ")]
    kinds = [pa.int64(), *[pa.int32()] * 4, pa.string(), *[pa.int32()] * 4, pa.int64(), pa.int32()]
    for block, batch in enumerate(byte_batches(batches, most=BLOCK_BYTES)):
        lists = [pa.array([pa.array(x, kind)], pa.list_(kind)) if not isinstance(x, pa.Array) else pa.ListArray.from_arrays([0, len(x)], x)
                 for x, kind in zip(_align_block(known, batch), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([block], pa.int32()), *lists], names)


def _count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each document's links; ``counted`` lists (place, documents, best) for the pairs of the block."""
    for rows in batches:
        for k in range(rows.num_rows):
            column = lambda name, k=k: rows[name][k].values
            number = lambda name, column=column: np.asarray(column(name), np.int64) if column(name) is not None else np.zeros(0, np.int64)
            counted = column("counted")
            size = len(column("pairs"))
            held, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
            if size:
                place = np.asarray(counted.field("place"))
                held[place], best[place] = np.asarray(counted.field("held")), np.asarray(counted.field("best"))
            links, link_counts, which = number("links"), number("link_counts"), number("stretches")
            link_offsets = np.concatenate([[0], np.cumsum(link_counts)])
            offsets = np.concatenate([[0], np.cumsum(number("stretch_counts"))])
            sums = [_sums(_sums(values[links], link_offsets)[which], offsets) for values in (best, held)]
            plain = [pa.array(number(name)) for name in ("n_a", "n_b", "n_groups", "n_links")]
            columns = [column("doc_id"), *plain, *map(pa.array, sums), column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in RESULT.split(", ")])


def align_tokenizers(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row of ``documents`` (doc_id long, text): how its tokens under two tokenizers line up.

    n_a and n_b are the numbers of tokens, n_groups and n_links those of groups
    and of linked pairs. A pair's count is the number of documents that link it.
    n_best is the number of links whose count is the highest of their A id, and
    count_sum the sum over links. groups_sha256 digests the groups' ids. Null and
    empty texts, and texts that either tokenizer doesn't spell exactly, have zeros
    and an empty digest. Repeated rows count as documents of their own.

    Aligned blocks are written once to the cluster's shared folder. Only the
    distinct pairs of each block are shuffled to be counted and ranked.
    """
    spark = documents.sparkSession
    with open(piece_file, "rb") as source:
        model = source.read()
    definition = Tokenizer.from_file(byte_level_file).to_str()
    path = f"{shared_folder(spark)}/aligned-{uuid.uuid4()}"
    rows = documents.select("doc_id", "text")
    rows.mapInArrow(lambda it: _write_blocks(it, definition, model), BLOCKS).write.parquet(path)

    blocks = spark.read.schema(BLOCKS).parquet(path)
    entries = blocks.select("part", "block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "entry"))
    entries = entries.select("part", "block", "place", F.col("entry.pairs").alias("pair"), F.col("entry.held").cast("long").alias("held"))
    totals = entries.groupBy("pair").agg(F.sum("held").alias("held"))
    # One window holds the partners of one A id, at most B's vocabulary.
    highest = F.max("held").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = totals.withColumn("best", (F.col("held") == highest).cast("int"))
    counted = entries.drop("held").join(totals, "pair").groupBy("part", "block").agg(F.collect_list(F.struct("place", "held", "best")).alias("counted"))
    return blocks.drop("held").join(counted, ["part", "block"], "left").mapInArrow(_count_links, RESULT)
