"""Name similarity on a 0-100 scale.

ratio(a, b) = round(200 * LCS(a, b) / (len(a) + len(b))), with LCS the longest
common subsequence. Token-set similarity compares the sorted shared tokens (t0)
with t0 plus each side's other tokens (t1, t2) and keeps the best of ratio(t0,
t1), ratio(t0, t2) and ratio(t1, t2). Scoring runs in a pandas UDF over
distinct name pairs only.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def lcs_length(a: str, b: str) -> int:
    if len(a) < len(b):
        a, b = b, a
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ch == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> int:
    total = len(a) + len(b)
    if total == 0:
        return 0
    # Python's round halves to even; add 0.5 and floor for half-up on these non-negative values.
    return int(200 * lcs_length(a, b) / total + 0.5)


def alike_groups(names: list[str], threshold: int) -> list[int]:
    """A group number per name; names whose ratio reaches ``threshold``, directly or through others, share one.

    Two names are only compared while they are in different groups and have enough
    characters in common, in any order, to reach the threshold.
    """
    group = list(range(len(names)))
    letters = [Counter(n) for n in names]
    for i, name in enumerate(names):
        for j in range(i):
            if group[i] == group[j]:
                continue
            total = len(name) + len(names[j])
            if int(200 * (letters[i] & letters[j]).total() / total + 0.5) >= threshold and ratio(name, names[j]) >= threshold:
                joined, kept = group[i], group[j]
                group = [kept if g == joined else g for g in group]
    return group


def token_set_ratio(a: str | None, b: str | None) -> int | None:
    if a is None or b is None:
        return None
    ta, tb = set(a.upper().split()), set(b.upper().split())
    if not ta or not tb:
        return None
    shared = " ".join(sorted(ta & tb))
    t1 = " ".join(x for x in [shared, " ".join(sorted(ta - tb))] if x)
    t2 = " ".join(x for x in [shared, " ".join(sorted(tb - ta))] if x)
    return max(ratio(shared, t1), ratio(shared, t2), ratio(t1, t2))


@F.pandas_udf(IntegerType())
def token_set_score(a: pd.Series, b: pd.Series) -> pd.Series:
    """Token-set similarity of two name columns, null when either is blank."""
    out = [token_set_ratio(x if isinstance(x, str) else None, y if isinstance(y, str) else None) for x, y in zip(a, b)]
    return pd.Series(out, dtype="Int32")


def name_grams(s: str | None) -> list[str]:
    """The character pairs of a name's different words, each word between spaces; repeats are numbered.

    The words' order doesn't matter. There is one pair more than the words, joined
    by single spaces, have characters.
    """
    seen = Counter()
    found = []
    for word in sorted(set((s or "").upper().split())):
        padded = f" {word} "
        for i in range(len(padded) - 1):
            pair = padded[i:i + 2]
            seen[pair] += 1
            found.append(f"{pair}{seen[pair]}")
    return found


# Below this score two names may match without a character pair in common.
LEAST_GRAM_SCORE = 68


def shared_grams_needed(a: Column, b: Column, score: int) -> Column:
    """How many ``name_grams`` two names of ``a`` and ``b`` characters share at least when their token-set score reaches ``score``.

    Either the shared words alone make up enough of the shorter name, and all their
    pairs are shared. Or the names have a common subsequence of enough characters:
    with the spaces at both ends it has two more, and each character left out of it
    breaks one of its neighbouring pairs at most.
    """
    if score < LEAST_GRAM_SCORE:
        raise ValueError(f"names scoring under {LEAST_GRAM_SCORE} need not share a character pair")
    # Scores are rounded, so half a point less is enough.
    half, shorter = 2 * score - 1, F.least(a, b)
    words, common = F.ceil(half * shorter / (400 - half)) + 1, F.ceil(half * (a + b) / 400)
    return F.when(common <= shorter, F.least(words, 3 * common - a - b + 1)).otherwise(words)
