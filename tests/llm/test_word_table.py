"""The word table against ids that follow from the word."""

import numpy as np

from citewise.llm.word_table import WordTable


def test_ids_survive_growing_and_starting_afresh():
    rng = np.random.default_rng(0)
    table = WordTable(lambda words: [[int(w)] * (int(w) % 4) for w in words])
    table.MOST_BITS = 18
    # The second batch makes the table grow, the third makes it start afresh, and the fourth is larger than its usual limit.
    for count, top in ((1000, 500), (200_000, 90_000), (200_000, 400_000), (500_000, 900_000), (3000, 900_000)):
        words = rng.integers(1, top, count).astype(np.uint64)
        ids, before = table.look_up(words * np.uint64(0x9E3779B97F4A7C15), lambda at, words=words: [str(words[k]) for k in at])
        assert (np.diff(before) == words.astype(int) % 4).all()
        assert (ids == np.repeat(words, words.astype(int) % 4)).all()
