"""Arrays come back from their packed form as they were."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm.packed_arrays import deal, pack, pack_rising, unpack, unpack_rising


@pytest.mark.parametrize("values", [[], [0], [3, 0, 255], [256, 1], [-1, 2**63 - 1, -(2**63)]])
def test_pack(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("values", [[], [0], [7, 7, 2**40, 2**64 - 1]])
def test_pack_rising(values):
    assert unpack_rising(pack_rising(np.array(values, np.uint64))).tolist() == values


def test_deal():
    assert [at.tolist() for at in deal(np.array([2, 0, 2, 0], np.uint64), 4)] == [[1, 3], [], [0, 2], []]
