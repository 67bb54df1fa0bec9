"""Text primitives take little memory beyond the text, however long it is."""

from __future__ import annotations

import tracemalloc

import numpy as np

from paddock.llm import repeated_passages
from paddock.llm.arrays import POWERS, PrefixHash


def test_hashes_of_a_long_text_leave_small_tables():
    data = np.zeros(9_000_000, np.uint8)
    tracemalloc.start()
    PrefixHash(data)
    left, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert left < 40_000_000


def test_hashes_do_not_depend_on_the_place_in_a_long_text():
    data = np.tile(np.random.default_rng(1).integers(0, 256, 1000).astype(np.uint8), 5000)
    starts = np.array([7, POWERS - 993 + 848, 2 * POWERS + 7 - 2 * POWERS % 1000, 4_000_007])
    starts -= (starts - 7) % 1000
    assert len(set(PrefixHash(data).of(starts, starts + 990).tolist())) == 1


def test_windows_sorted_in_parts_find_the_smallest_owner(monkeypatch):
    rng = np.random.default_rng(2)
    texts = rng.integers(97, 99, (20, 80)).astype(np.uint8)
    data = texts[rng.integers(0, 20, 60)].ravel()
    starts = np.arange(len(data) - repeated_passages.LENGTH + 1, dtype=np.int32)
    owners = rng.integers(0, 1000, len(starts))
    least = {}
    window = lambda at: data[at:at + repeated_passages.LENGTH].tobytes()
    for at, owner in zip(starts, owners):
        least[window(at)] = min(least.get(window(at), owner), owner)
    monkeypatch.setattr(repeated_passages, "WINDOWS", 500)
    assert repeated_passages.first_owners(data, starts, owners).tolist() == [least[window(at)] for at in starts]


def test_equal_pieces_are_told_by_their_smallest_owner():
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 123, size).astype(np.uint8) for size in (50, 57, 82)]
    texts.append(texts[2][:57])
    order = [0, 2, 1, 2, 3, 0, 2]
    sizes = np.array([len(texts[k]) for k in order])
    owners = np.array([5, 9, 1, 4, 2, 5, 6])
    found = repeated_passages.first_copies(np.concatenate([texts[k] for k in order]), sizes, owners)
    assert found.tolist() == [0, 3, 2, 3, 4, 0, 3]
