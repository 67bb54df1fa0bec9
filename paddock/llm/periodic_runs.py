"""Periodic runs of words, found with a dictionary of basic factors.

For every power of two, the stretches of that many words are named, equal stretches
alike; the name of a stretch is the pair of names of its halves. An occurrence and the
next one within twice the length propose their distance as a period. Such occurrences
form arithmetic progressions, and adjacent ones extend each other to the whole run.
A run whose words repeat three times or more is proposed at one length only, the
smallest that is not below its period, and by its smallest period, so every run is
found once. Only stretches that occur again are kept for the next length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.arrays import slices

LEAST_WORDS = 6
REPEATS = 4
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def word_runs(names: np.ndarray, longest: int, repeats: int, least: int) -> np.ndarray:
    """Runs (start, length, period), sorted, of a sequence of integers.

    Texts may follow one another if they have no integer in common; ``longest`` is the
    length of the longest. A run has at least ``least`` words and ``repeats`` (3 or more)
    times its period.
    """
    at, span, found = np.arange(len(names)), 1, [np.zeros((0, 3), np.int64)]
    place = np.zeros(len(names), np.int64)
    while len(at) and repeats * (span // 2 + 1) <= longest:
        order = np.argsort(names, kind="stable")
        ranked = names[order]
        same = ranked[1:] == ranked[:-1]
        first, after = order[:-1][same], order[1:][same]
        apart = at[after] - at[first]
        near = (apart <= span) & (apart > span // 2)
        period = np.zeros(len(at), np.int64)
        period[first[near]] = apart[near]
        start, period = at[period > 0], period[period > 0]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(start) != 1) | (np.diff(period) != 0)])[:len(start)])
        last = np.append(new[1:], len(start))[:len(new)] - 1
        length = start[last] - start[new] + span + period[new]
        long = length >= np.maximum(least, repeats * period[new])
        found.append(np.stack([start[new], length, period[new]], axis=1)[long])
        # Name the stretches of twice the length: both halves must occur again.
        again = np.zeros(len(at), bool)
        again[first] = again[after] = True
        names_now = np.zeros(len(at), np.int64)
        names_now[order] = np.cumsum(np.concatenate([[True], ~same]))
        at, names_now = at[again], names_now[again]
        place[:] = 0
        place[at] = names_now
        whole = at + span < len(place)
        at, names_now = at[whole], names_now[whole]
        other = place[at + span]
        at, names = at[other > 0], (names_now[other > 0] << 32) | other[other > 0]
        span *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least_words: int = LEAST_WORDS, repeats: int = REPEATS) -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and ``collapsed``.

    Words are what white space (space, tab to carriage return) separates. A run is a
    longest stretch of words with a smallest period, at least ``repeats`` (3 or more)
    periods and ``least_words`` words long; ``runs`` lists start (numbered from 0), length and
    period of each, by start, then period. ``collapsed`` has the words, joined by one
    space, without those that a run contains after its first period. A null text counts
    as empty; it has no runs and an empty ``collapsed``. Other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [data.split() for data in part.column("text").cast(pa.binary()).to_pylist()]
                number, names = count(), []
                for words in texts:
                    known = defaultdict(number.__next__)
                    names += map(known.__getitem__, words)
                ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
                begins = np.concatenate([[0], ends[:-1]])
                runs = word_runs(np.array(names, np.int64), int((ends - begins).max()), repeats, least_words)
                inside = np.zeros(len(names) + 1, np.int64)
                np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
                np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(inside)[:-1] == 0
                bounds = np.searchsorted(runs[:, 0], np.append(begins, len(names)))
                collapsed = [b" ".join(words if low == high else compress(words, kept[start:start + len(words)].tolist()))
                             for words, start, low, high in zip(texts, begins.tolist(), bounds[:-1], bounds[1:])]
                runs[:, 0] -= np.repeat(begins, np.diff(bounds))
                listed = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], names=RUN.names)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), listed),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], names=[id_column, "runs", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(find, T.StructType([
        T.StructField(id_column, rows.schema["id"].dataType), T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("collapsed", T.StringType())]))


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (then the first, then that of the smallest
    period), and checksums of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.array_max(ranked))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("-(1000 * best.length div best.period)").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
