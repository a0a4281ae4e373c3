"""Replacing the stored clustering: stable numbers, valid tables, nothing changed on failure."""

from __future__ import annotations

import itertools

import numpy as np

from queuecast.operators.renumbering import best_numbering


def test_numbering_keeps_as_many_places_as_any_other():
    rng = np.random.default_rng(3)
    for _ in range(200):
        k = int(rng.integers(1, 6))
        shared = rng.integers(0, 6, (k, k))
        found = best_numbering(shared)
        assert sorted(found) == list(range(k))
        best = max(sum(shared[i, p[i]] for i in range(k)) for p in itertools.permutations(range(k)))
        assert sum(shared[i, found[i]] for i in range(k)) == best
