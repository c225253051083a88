"""Name similarity, the last-name audit and the fuzzy fallback join."""

import itertools
import random

import pytest

from citewise.functions.similarity import lcs_length, ratio, token_set_ratio
from citewise.plans.names import candidate_pairs, fuzzy_fallback_join
from tests.rows import roster as roster_df
from tests.rows import roster_row


def test_ratio_values():
    assert ratio("SMITH", "SMITH") == 100
    assert ratio("SMITH", "SMYTH") == 80
    assert ratio("", "") == 0
    assert lcs_length("ABCBDAB", "BDCABA") == 4


def test_token_set_ignores_order_and_repeats():
    assert token_set_ratio("J SMITH", "SMITH J") == 100
    assert token_set_ratio("DE LA CRUZ", "CRUZ") == 100
    assert token_set_ratio(None, "X") is None
    assert token_set_ratio("  ", "X") is None


@pytest.mark.parametrize("min_score", [68, 80, 95])
def test_no_pair_that_reaches_the_score_is_left_out(spark, min_score):
    rng = random.Random(min_score)
    short = ["A B", "AB", "BA", "ABC", "A BC", "CBA", "AA", "A", "A A", "B A B"]
    drawn = ["".join(rng.choices("ABCDE ", k=rng.randint(3, 14))) for _ in range(250)]
    near = [n[:i] + rng.choice("ABC ") + n[i + 1:] for n in drawn[:100] for i in [rng.randrange(len(n))]]
    names = sorted({n for n in short + drawn + near if n.strip()})
    left, right = (spark.createDataFrame([(n,) for n in names], c) for c in ("_name string", "_rname string"))
    found = {tuple(r) for r in candidate_pairs(left, right, min_score).collect()}
    missed = [(a, b) for a, b in itertools.product(names, names) if (a, b) not in found and token_set_ratio(a, b) >= min_score]
    assert not missed


def test_too_low_a_score_is_refused(spark):
    names = spark.createDataFrame([("A B", "A B")], "_name string, _rname string")
    with pytest.raises(ValueError):
        candidate_pairs(names.select("_name"), names.select("_rname"), 60)


def test_fallback_join_equals_brute_force(spark):
    # Invented officers; the badge misses force the name route.
    ros = roster_df(spark, [
        roster_row(1, "0001", first="JANE", last="SMITH", display="J. SMITH #0001"),
        roster_row(2, "0002", first="JOHN", last="SMYTHE", display="J. SMYTHE #0002"),
        roster_row(3, "0003", first="ANA", last="LI", display="A. LI #0003"),
        roster_row(4, "0004", first="BO", last="NG", display="B. NG #0004"),
    ])
    tix = spark.createDataFrame(
        [(1, "JOAN", "SMITH", False), (2, "J", "SMYTH", False), (3, "A", "LI", False), (4, "Q", "ZZZ", False),
         (5, "JANE", "SMITH", True), (6, None, "LI", False)],
        "file_row int, officer_first_name string, officer_last_name string, assignment_found boolean",
    )
    got = {r.file_row: (r.fuzzy_ref_number, r.fuzzy_score) for r in fuzzy_fallback_join(tix, ros).collect()}
    lines = [(r.ref_number, f"{r.first_name[0]} {r.last_name}") for r in ros.collect()]
    for t in tix.collect():
        if t.assignment_found or not t.officer_first_name:
            assert got[t.file_row] == (None, None)
            continue
        name = f"{t.officer_first_name[0]} {t.officer_last_name}"
        best = max(((token_set_ratio(name, n), -ref) for ref, n in lines), default=None)
        want = (-best[1], best[0]) if best and best[0] >= 80 else (None, None)
        assert got[t.file_row] == want

