"""The order in which a forest looks at its entries."""

from __future__ import annotations

import numpy as np

from bloomcast.learners.trees import _sorted_entries


def test_entries_are_sorted_by_segment_value_and_row():
    rng = np.random.default_rng(0)
    seg, code = rng.integers(0, 4, (30, 1)) * 2 + np.arange(2), rng.integers(0, 5, (30, 2))
    expected = sorted((seg[i, j], code[i, j], i) for i in range(30) for j in range(2))
    for factor in (1, 2 ** 56):  # the second does not fit one integer together with codes and rows
        entry, found = _sorted_entries(seg * factor, code)
        assert [(c, i) for _, c, i in expected] == list(zip(found.tolist(), entry.tolist()))
