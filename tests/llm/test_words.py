"""Hashes of word sequences: they must tell apart sequences that differ only in order."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from glassbox.llm.words import Words


def hash_of(words: list[str]) -> int:
    hashes, inside = Words(pa.array([" ".join(words)])).sequences(len(words))
    assert inside.tolist() == [True]
    return int(hashes[0])


@pytest.mark.parametrize("n", [2, 3, 5, 8, 35])
def test_every_swap_of_two_words_changes_the_hash(n):
    words = [f"w{k}" for k in range(n)]
    hashes = {hash_of(words)}
    pairs = list(itertools.combinations(range(n), 2))
    for i, j in pairs:
        swapped = list(words)
        swapped[i], swapped[j] = words[j], words[i]
        hashes.add(hash_of(swapped))
    assert len(hashes) == 1 + len(pairs)


def test_every_order_of_few_words_has_its_own_hash():
    orders = np.array(list(itertools.product("abc", repeat=8)))
    assert len({hash_of(list(o)) for o in orders}) == len(orders)
