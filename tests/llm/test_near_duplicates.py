"""Near-duplicate classes against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from paddock.llm import near_duplicates as nd


def shingle_counts(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def similarity(one: Counter, other: Counter) -> float:
    return (one & other).total() / max(1, (one | other).total())


def edited(words: list[str], edits: int, pick: random.Random) -> str:
    """Words replaced, left out, put in or cut off at the end; few different words, so that copies share edits."""
    out = list(words)
    for _ in range(edits):
        at = pick.randrange(len(out))
        out[at:at + pick.randint(0, 1)] = [f"new{pick.randrange(3)}"] * pick.randint(0, 1)
    return " ".join(out[:len(out) - pick.choice([0, 0, 0, 5, 15, 25])])


def test_every_similar_pair_shares_a_class(spark):
    pick = random.Random(8)
    texts = ["la " * k for k in (30, 33, 60, 70, 90)]
    for group, size in enumerate((150, 60, 12, 2)):
        base = [f"w{group}x{pick.randrange(90)}" for _ in range(120)]
        texts += [edited(base, pick.randint(0, 9), pick) for _ in range(size)]
    bags = [shingle_counts(t) for t in texts]
    classes = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    above = list(range(len(texts)))

    def top(k: int) -> int:
        while above[k] != k:
            k = above[k]
        return k
    alike = [(i, j) for i, j in combinations(range(len(texts)), 2) if similarity(bags[i], bags[j]) >= 0.8]
    for i, j in alike:
        one, other = sorted((top(i), top(j)))
        above[other] = one
    assert len(alike) > 1000 and len({top(i) for i in above}) > 20
    # The signatures may miss a pair in a million, and what is joined must be alike.
    assert sum(classes[i] == classes[j] for i, j in alike) >= 0.99 * len(alike)
    assert all(top(i) == top(classes[i]) for i in classes)


def test_overlaps_count_repeated_shingles():
    one, other = "a b c d e f " * 3 + "x", "a b c d e f " * 5 + "y"
    found = nd.bag_overlaps(pa.array([one, "", other]), pa.array([other, one, other]))
    bags = [shingle_counts(t) for t in (one, other)]
    assert found.shared.tolist() == [(bags[0] & bags[1]).total(), 0, bags[1].total()]
    assert Counter(found.rows.tolist()) == {0: (bags[1] - bags[0]).total(), 1: bags[0].total()}
    assert len(set(found.extras[found.rows == 0].tolist())) == (bags[1] - bags[0]).total()


@pytest.mark.parametrize("shared_words", [180, 220])
def test_comparisons_of_texts_with_one_template_grow_in_proportion(spark, monkeypatch, shared_words):
    compared, compare = [], nd._compared

    def counted(pairs, texts):
        compared.append(pairs.count())
        return compare(pairs, texts)
    monkeypatch.setattr(nd, "_compared", counted)
    template = " ".join(f"t{k}" for k in range(shared_words))
    made = []
    for count in (300, 900):
        rows = [(i, template + " " + " ".join(f"own{i}x{k}" for k in range(80))) for i in range(count)]
        found = nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
        assert found.select("class_id").distinct().count() == count
        made.append(sum(compared))
        compared.clear()
    assert made[1] <= 25 * 900 and made[1] <= 6 * made[0]
