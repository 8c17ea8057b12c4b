"""Runs of periodic words against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random

from kitfeed.llm.periodic_runs import find_runs, periodic_runs, without_repeats


def all_runs(words, least=12):
    """Every stretch with a period, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        letters = "abcde"[: rng.choice([1, 2, 3, 5])]
        words = [rng.choice(letters).encode() for _ in range(rng.randrange(60))]
        again = words[: rng.randrange(1, 12)] * rng.randrange(6)
        yield words + again + [rng.choice(letters).encode() for _ in range(rng.randrange(9))]


def test_runs_equal_a_search_over_all_periods():
    for words in texts(1, 3000):
        for least in (2, 12):
            runs = find_runs(words, least)
            assert sorted(runs) == all_runs(words, least)
            repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert without_repeats(words, runs) == [w for i, w in enumerate(words) if i not in repeated]


def test_very_long_periodic_text_ends():
    line = b"one two three four five six seven".split()
    assert find_runs(line * 30_000) == [(0, 210_000, 7)]
    assert find_runs([b"same"] * 100_000) == [(0, 100_000, 1)]
