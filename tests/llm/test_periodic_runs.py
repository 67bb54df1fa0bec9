"""Periodic runs against a search that tries every period, on made-up word lists."""

from __future__ import annotations

import random

from paddock.llm.periodic_runs import longest_runs, periodic_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, same in enumerate(equal):
            if not same:
                length = at - start + period
                smaller = any(all(words[k] == words[k + q] for k in range(start, at + period - q)) for q in range(1, period))
                if at > start and length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = at + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_all_periods(spark):
    pick = random.Random(5)
    texts = ["", "a", "a a a a a", "a a a a a a", "b " + "a b c " * 4, "x\ty\n" * 9, "ü é " * 5 + "ü", "a b a b a a b a b a " * 6]
    for letters in ("ab", "abc"):
        texts += [" ".join(pick.choices(letters, k=pick.randint(1, 90))) for _ in range(150)]
    for _ in range(60):
        loop = pick.choices("abcdef", k=pick.randint(1, 40))
        texts.append(" ".join(pick.choices("abcdef", k=9) + loop * pick.randint(2, 9) + loop[:pick.randint(0, len(loop))]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, runs = text.split(), every_run(text.split())
        assert [tuple(r) for r in found[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_nulls_repeated_rows_and_long_texts(spark):
    rows = [(1, None), (1, None), (None, "a " * 7), (2, "one " * 400_000), (3, " ".join(map(str, range(300_000))))]
    found = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli)
                   for r in longest_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.n_runs)
    assert found == [(0, 1, 0, 7, 1, 7000), (2, 1, 0, 400_000, 1, 400_000_000)]
    assert longest_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
