"""Long repeats, vector codes and tokenizer alignment against brute force, on rows invented for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from citewise.llm.alignment import align_tokenizers, byte_letters
from citewise.llm.long_repeats import maximal_repeats, remove_long_repeats
from citewise.llm.vector_codes import compress_vectors, learn_codebooks, usable_vectors

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 7))) for _ in range(300)]


def prose(count):
    return " ".join(rng.choices(WORDS, k=count))


def without_repeats(rows, least):
    """The same by comparing all strings of ``least`` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(text[i : i + least] for text in texts for i in range(len(text) - least + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        covered = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if seen[text[i : i + least]] > 1:
                covered[i : i + least] = b"\1" * least
        runs = sum(1 for i, x in enumerate(covered) if x and not (i and covered[i - 1]))
        out.append((str(doc_id), len(text), sum(covered), runs, bytes(x for x, y in zip(text, covered, strict=True) if not y)))
    return sorted(out)


@pytest.mark.parametrize("searched_together", [20_000, 5])
def test_long_repeats_are_cut_exactly(spark, searched_together):
    shared = [prose(60) for _ in range(5)]
    texts = [prose(rng.randint(0, 40)) + rng.choice(shared)[rng.randint(0, 90) :] + prose(rng.randint(0, 80)) for _ in range(80)]
    texts += [texts[0], None, "", "a" * 1000, "ab" * 700, "x" * 199, f"{shared[0]}|{shared[0]}{shared[1]}", prose(3000)]
    rows = [*enumerate(texts), (5, texts[9]), (5, texts[5]), (None, texts[7])]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, key int")
    found = remove_long_repeats(frame, searched_together=searched_together).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == without_repeats(rows, 200)


def test_repeats_of_an_empty_table(spark):
    assert remove_long_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_maximal_repeats_have_all_their_places():
    repeat, longer = "0123456789", "0123456789+"
    texts = [f"a{longer}b", f"c{longer}d", f"e{repeat}f", "0123"]
    found = {(length, tuple(sorted(places))) for length, places in maximal_repeats([x.encode() for x in texts], 8)}
    assert found == {(10, ((0, 1), (1, 1), (2, 1))), (11, ((0, 1), (1, 1)))}


VECTORS = "vec_id long, embedding array<float>, label int, code string"


def test_vector_codes_match_a_plain_search(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 8)).astype(np.float32)
    vectors[300:340] = vectors[3]
    labels = [None if k % 7 == 0 else k % 3 for k in range(len(vectors))]
    odd = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [0.5] * 6]
    rows = [(2 * k, v.tolist(), label, "own") for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(2 * k + 1, v, 0, "own") for k, v in enumerate(odd)]
    found = {r.vec_id: r for r in compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()}

    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    parts = [whole[:, a : a + 2] for a in (0, 2, 4, 6)]
    books = [part[:256].copy() for part in parts]
    nearest = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
    for _ in range(4):
        for part, book in zip(parts, books, strict=True):
            codes = nearest(part, book).argmin(axis=1)
            for code in set(codes.tolist()):
                members = part[codes == code]
                book[code] = members.sum(axis=0) // len(members)
    distances = [nearest(part, book) for part, book in zip(parts, books, strict=True)]
    errors = sum(x.min(axis=1) for x in distances).tolist()
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    assert set(found) == {2 * k for k in range(len(vectors))}
    for k, error in enumerate(errors):
        row = found[2 * k]
        assert row.code == "".join(f"{x[k].argmin():02x}" for x in distances)
        assert (row.error, row.codebooks_sha256) == (error, digest)
        assert row.label_error == sum(e for e, label in zip(errors, labels, strict=True) if label == labels[k])


def test_codes_decode_to_near_vectors(spark):
    draw = np.random.default_rng(4)
    frame = spark.createDataFrame([(k, v.tolist(), 0, "") for k, v in enumerate(draw.normal(size=(50, 8)))], VECTORS)
    books = learn_codebooks(usable_vectors(frame)[0])
    vectors = np.floor(np.array([r.embedding for r in frame.collect()]) * 1024).astype(np.int64)
    codes, distances = books.encode(vectors)
    assert distances.max() == 0
    assert np.array_equal(books.decode(codes) * 1024, vectors)
    assert compress_vectors(frame.limit(0)).count() == 0


def plain_alignment(a, b, a_bytes, b_bytes, text):
    """Groups of ids between the byte positions where tokens of both sides end."""
    spaced = b" " + (text or "").encode()
    sides = [(ids, [names[k] for k in ids]) for ids, names in ((a.encode(spaced.decode(), add_special_tokens=False).ids, a_bytes), (b.encode(text or ""), b_bytes))]
    if not text or any(b"".join(names) != spaced for _, names in sides):
        return []
    ends = [np.cumsum([len(x) for x in names]).tolist() for _, names in sides]
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[k for k, end in zip(ids, stops, strict=True) if last < end <= cut] for (ids, _), stops in zip(sides, ends, strict=True)])
        last = cut
    return groups


def test_alignment_matches_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    letters = byte_letters()
    a_bytes = {k: bytes(letters.get(x, 0) for x in entry) for entry, k in a.get_vocab().items()}
    b_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in range(b.get_piece_size())]
    signs = "ab cde'st  \n\t<|éß漢字🎉 　\x00ᚠ.,1 2"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(500)]
    texts += [None, "", " ", "a ", "\n", "x▁y", "<|endoftext|> a", "<0x0A> <s>", prose(800), texts[3], "no"]
    frame = spark.createDataFrame([(k, x, 0) for k, x in enumerate(texts)], "doc_id long, text string, pairs int").repartition(4)
    found = {r.doc_id: r for r in align_tokenizers(frame, a_file, b_file).collect()}

    groups = [plain_alignment(a, b, a_bytes, b_bytes, text) for text in texts]
    links = [[(x, y) for left, right in held for x in left for y in right] for held in groups]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    best = Counter()
    for (x, _), count in counts.items():
        best[x] = max(best[x], count)
    for k, (held, pairs) in enumerate(zip(groups, links, strict=True)):
        names = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in held)
        assert found[k][1:] == (
            sum(len(x) for x, _ in held), sum(len(y) for _, y in held), len(held), len(pairs), sum(counts[p] == best[p[0]] for p in pairs),
            sum(counts[p] for p in pairs), hashlib.sha256(names.encode()).hexdigest() if held else "",
        )
    assert len(found) == len(texts) and align_tokenizers(frame.limit(0), a_file, b_file).count() == 0
