"""Packing tokenised documents into fixed-length training sequences by best-fit decreasing.

Pieces of one length are interchangeable, so the plan is computed from the number
of pieces of each length (at most ``capacity`` numbers): from the longest down, each
piece goes to the open sequence with the least room that still holds it. A segment
tree over remaining capacities finds that room in logarithmic time, and whole runs
of equal pieces and equal sequences are placed at once. The plan is as small at any
corpus size; Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.arrays import PrefixHash, mix, slices, texts_of, word_bounds
from paddock.llm.tables import read_table, stored

CAPACITY = 2048
SEPARATOR = 0
TOKENIZER = "word_bpe_49k.json"
#: Distinct words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 600_000
#: A control character, which tokenizers take for a word of its own, marks the ends of words.
MARK = "\x01"
#: New words whose encodings exist at once.
LEARNT_TOGETHER = 20_000
#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 500_000


class WordTokenizer:
    """Token ids of many texts at once, for tokenizers that never join across white space.

    Words are told apart by 64-bit hashes; each is tokenised once and its ids are reused.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark_id = mark[0] if len(mark) == 1 else -1
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _tokenise(self, words: list[bytes]) -> np.ndarray:
        """Store the ids of words; returns the number of each one's entry.

        Many words are encoded at once, each followed by a mark. If a line has other than one
        mark per word, a word holds it or something that looks like it, and all of them go alone.
        """
        mark, sizes = f" {MARK} ".encode(), []
        for start in range(0, len(words), LEARNT_TOGETHER):
            block = words[start:start + LEARNT_TOGETHER]
            lines = [block[k:k + 256] for k in range(0, len(block), 256)]
            found = self.tokenizer.encode_batch_fast([mark.join([*line, b""]).decode() for line in lines], add_special_tokens=False)
            for line, encoding in zip(lines, found):
                ids = np.array(encoding.ids, np.uint32)
                ends = np.flatnonzero(ids == self.mark_id)
                if len(ends) == len(line):
                    ids, counts = ids[ids != self.mark_id], np.diff(ends, prepend=-1) - 1
                else:
                    alone = [self.tokenizer.encode(word.decode(), add_special_tokens=False).ids for word in line]
                    ids, counts = np.array(sum(alone, []), np.uint32), np.array(list(map(len, alone)))
                if self.used + len(ids) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
                self.ids[self.used:self.used + len(ids)] = ids
                self.used += len(ids)
                sizes.append(counts)
        first, sizes = len(self.sizes), np.concatenate([np.zeros(0, np.int64), *sizes])
        self.starts = np.concatenate([self.starts, self.used - sizes.sum() + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        return np.arange(first, len(self.sizes))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        texts = texts_of(column)
        starts, ends, first = word_bounds(texts)
        hashes, at, word = np.unique(mix(PrefixHash(texts.data).of(starts, ends)), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[place] != hashes
        new |= place == len(self.hashes)
        if new.any() and len(self.sizes) + new.sum() > REMEMBERED_WORDS:
            # These texts need all their words at once, however many they are.
            self._forget()
            place, new = np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        if new.any():
            data = texts.data.tobytes()
            entries = self._tokenise([data[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            self.hashes = np.insert(self.hashes, place[new], hashes[new])
            self.entries = np.insert(self.entries, place[new], entries)
            place = np.searchsorted(self.hashes, hashes)
        entry = self.entries[place][word]
        sizes = self.sizes[entry]
        last = np.cumsum(sizes)
        gather = np.repeat(self.starts[entry] - (last - sizes), sizes) + np.arange(last[-1] if len(last) else 0)
        return self.ids[gather], np.diff(np.concatenate([[0], last])[first])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, separator: int = SEPARATOR,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity`` into pieces of that length.

    A document's ids are those of the tokenizer file, without special tokens, then
    ``separator``; a null or empty text is the separator alone. Returns (id, piece,
    start, length, token_ids), the ids as little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                ids, counts = words.encode(part.column("text"))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, separator).astype("<u4")
                counts, ends = counts + 1, ends + np.arange(1, len(counts) + 1)
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, counts[row] - start)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                     pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                     pa.array(start.astype(np.int64)), pa.array(length.astype(np.int64)), data],
                    names=[id_column, "piece", "start", "length", "token_ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField(id_column, rows.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("token_ids", T.BinaryType())])
    return rows.mapInArrow(cut, schema)


class OpenSequences:
    """Open sequences by remaining capacity: a segment tree of counts over 0..capacity."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences numbered from ``first`` have ``room`` left."""
        self.runs[room].append((first, count))
        self._change(room, count)

    def _change(self, room: int, count: int) -> None:
        at = room + self.width
        while at:
            self.open[at] += count
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        at = length + self.width
        if not self.open[at]:
            while at > 1 and (at % 2 or not self.open[at + 1]):
                at //= 2
            if at == 1:
                return None
            at += 1
        while at < self.width:
            at = 2 * at + (not self.open[2 * at])
        return at - self.width

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Close up to ``most`` sequences with this room; returns the first and how many."""
        first, count = self.runs[room].pop()
        if count > most:
            self.runs[room].append((first + most, count - most))
        self._change(room, -min(count, most))
        return first, min(count, most)


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length. Rows of the plan, sorted: length, number of
    the first piece, its sequence, its offset there, pieces in a row per sequence."""
    rooms, plan, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room = capacity
                rooms.add(room, used, -(-left // (capacity // length)))
                used += -(-left // (capacity // length))
            each = min(room // length, left)
            first, taken = rooms.take(room, left // each)
            plan.append((length, placed, first, capacity - room, each))
            rooms.add(room - each * length, first, taken)
            placed, left = placed + taken * each, left - taken * each
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow one another without gaps from offset 0. All
    other columns are kept; repeated rows are packed as often as they occur. Which
    of several pieces of equal length takes which place is arbitrary.
    """
    whole = F.struct("*")
    kept = stored(pieces.select(F.monotonically_increasing_id().alias("id"), "length",
                                F.xxhash64(*pieces.columns).alias("order"), whole.alias("piece")), "pieces")
    # Only lengths are sorted and numbered; the pieces themselves, with their token ids, stay out of it.
    rows = kept.drop("piece")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = best_fit_plan(counts, capacity)
    keys = (plan[:, 0] << 44) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, (length.to_numpy() << 44) + number.to_numpy(), side="right") - 1]
        turn, length = number.to_numpy() - row[:, 1], length.to_numpy()
        return pd.DataFrame({"sequence_id": row[:, 2] + turn // row[:, 4],
                             "offset": row[:, 3] + turn % row[:, 4] * length})

    # A length that very many pieces have is numbered in several groups, one after the other.
    group = F.pmod("order", F.lit(1 + max(counts.values(), default=0) // NUMBERED_TOGETHER)).alias("group")
    sizes = rows.groupBy("length", group).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    rank = F.row_number().over(Window.partitionBy("length", "group").orderBy("order"))
    numbered = rows.select("*", group).withColumn("rank", rank).join(
        sizes.select("length", "group", before.alias("before")), ["length", "group"])
    places = numbered.select("id", place("length", F.col("before") + F.col("rank") - 1).alias("place"))
    # Pieces pass by a table of their places one by one, where a merge join would hold and sort them.
    return kept.select("id", "piece").join(places.hint("shuffle_hash"), "id").select("piece.*", "place.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every piece of the ``documents`` table; the ids themselves are reduced to their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
