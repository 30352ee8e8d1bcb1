"""Passages that two documents share, found although earlier documents quote pieces of them."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm.repeated_passages import _wide, _widest, long_runs

PAIRS, WORDS = 150, 60


def test_runs_do_not_cross_texts():
    values = np.array([0, 5, 6, 7, 0, 5, 6, 0], np.uint64)
    runs = long_runs(values, 2)
    assert (runs > 0).tolist() == [False, True, True, False, False, True, False, False]
    assert runs[1] == runs[5] != runs[2]


def test_stretches_tested_at_once_are_as_wide_as_one_by_one():
    there = np.random.default_rng(1).random((2_000, 41)) < np.linspace(0.5, 1, 2_000)[:, None]
    there[:, 20] = True
    bounds = [_widest(row, 20, 80) for row in there]
    wide = [b - a + 1 >= 15 for a, b in bounds]
    assert _wide(there, 20, 15, 80).tolist() == wide and 0 < sum(wide) < len(wide)
