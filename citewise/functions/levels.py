"""Cutting a series of daily counts into levels."""

from __future__ import annotations

import math

import numpy as np


def level_starts(counts: np.ndarray, min_days: int) -> list[int]:
    """Positions where each level begins, for the cheapest cut of ``counts`` into levels of at least ``min_days`` days.

    A cut costs the squared deviations from each level's mean plus a penalty per
    level, which is 2 ln(n) times the day-to-day variance. Ties go to fewer levels,
    then to earlier cuts. The search goes from the last day to the first; at each
    day it weighs all ends of the level that begins there at once.
    """
    n = len(counts)
    if n < 2 * min_days:
        return [0]
    # Whole numbers near zero keep the running sums exact for longer.
    x = (counts - round(float(np.mean(counts)))).astype(float)
    penalty = float(np.mean(np.diff(x) ** 2)) * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    tied = 1e-12 * (squares[-1] + penalty)

    cost, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for i in range(n - min_days, -1, -1):
        ends = np.arange(i + min_days, n + 1)
        total = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + penalty + cost[ends]
        best = np.flatnonzero(total <= total.min() + tied)
        chosen = best[np.argmin(levels[ends[best]])]
        cost[i], following[i], levels[i] = total[chosen], ends[chosen], levels[ends[chosen]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts
