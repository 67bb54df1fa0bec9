"""Removal of passages that repeat across documents, exact to the byte.

Two 50-byte strings are compared by a suffix sort whose comparisons rest on prefix
polynomial hashes: a binary search over hashes finds how far two suffixes agree, and
equal hashes are confirmed byte by byte. So that no task holds the whole corpus,
every 50-byte string is filed under its anchor, the 18-byte string in it with the
smallest hash; equal strings have equal anchors. Anchors that occur only once in the
corpus are found first, from four bytes each, and only the text around the others is
sorted. Texts travel in chunks of about 2 MB, and a chunk sends each distinct
stretch of text once, however many of its documents hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.arrays import PrefixHash, Texts, mix, slices, texts_of
from paddock.llm.tables import read_table, stored

LENGTH = 50
ANCHOR = 18
#: Bits of a sort key that hold a place in a chunk; the others order the anchors.
PLACE_BITS = 30
#: Bytes of text for each of the groups by which anchors are dealt out.
BYTES_PER_GROUP = 8_000_000
#: Windows that are sorted at once.
WINDOWS = 1_000_000
#: First bits of a window's hash by which windows without an equal are told.
SLOT_BITS = 22
NO_ID = 2**63 - 1


class Stretches(NamedTuple):
    """Runs of window starts (first to last) that share an anchor, and the anchor's hash."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def stretches(texts: Texts, hashes: PrefixHash) -> Stretches:
    """Cut all LENGTH-byte windows of the texts into runs with one anchor."""
    none = np.zeros(0, np.int64)
    size = len(texts.data)
    if size < LENGTH:
        return Stretches(none, none, none.astype(np.uint64))
    at = np.arange(size - ANCHOR + 1)
    grams = mix(hashes.of(at, at + ANCHOR))
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (grams & ~low) | at.astype(np.uint64)
    step, span = 1, LENGTH - ANCHOR + 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:len(least) - (span - step)], least[span - step:])
    place = (least & low).astype(np.int64)
    # Windows must not run over the end of a text.
    ok = np.ones(len(place) + 1, bool)
    for back in range(1, LENGTH):
        cuts = texts.bounds[1:-1] - back
        ok[cuts[(cuts >= 0) & (cuts < len(place))]] = False
    ok[-1] = False
    edge = np.flatnonzero((place[1:] != place[:-1]) | (ok[1:-1] != ok[:-2])) + 1
    first = np.concatenate([[0], edge])
    last = np.concatenate([edge, [len(place)]]) - 1
    kept = ok[first]
    return Stretches(first[kept], last[kept], grams[place[first[kept]]])


def first_owners(data: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each LENGTH-byte string at ``starts``, the smallest owner of an equal one.

    Strings are dealt out by their hashes, which equal ones share, and sorted about WINDOWS
    at a time, so that memory beyond the text itself hardly depends on their number. Those
    whose hash shares its first bits with no other have no equal and need no sorting.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    hashes, parts = PrefixHash(data), 1 + len(starts) // WINDOWS
    keys = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WINDOWS):
        some = starts[at:at + WINDOWS]
        keys[at:at + WINDOWS] = mix(hashes.of(some, some + LENGTH))
    part = (keys % np.uint64(parts)).astype(np.uint16)
    slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    del keys
    out = owners.copy()
    for number in range(parts):
        mine = np.flatnonzero(part == number)
        mine = mine[np.bincount(slots[mine], minlength=1 << SLOT_BITS)[slots[mine]] > 1]
        if len(mine):
            order, same = sorted_windows(hashes, words, starts[mine])
            mine = mine[order]
            out[mine] = np.minimum.reduceat(owners[mine], np.flatnonzero(~same))[np.cumsum(~same) - 1]
    return out


def first_copies(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each of the pieces that make up ``data``, the equal one of the smallest owner; all have LENGTH bytes or more."""
    starts = np.cumsum(sizes) - sizes
    content = mix(PrefixHash(data).of(starts, starts + sizes)) ^ sizes.astype(np.uint64)
    order = np.lexsort((owners, content))
    new = np.concatenate([[True], content[order[1:]] != content[order[:-1]]])
    leader = np.empty(len(order), np.int64)
    leader[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    # Pieces whose hashes alone agree stand for themselves.
    words, equal = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)), sizes == sizes[leader]
    for at in range(0, int(sizes.max()), 8):
        place = np.minimum(at, np.minimum(sizes, sizes[leader]) - 8)
        equal &= words[starts + place] == words[starts[leader] + place]
    return np.where(equal, leader, np.arange(len(leader)))


def sorted_windows(hashes: PrefixHash, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the LENGTH-byte strings at ``starts``; also tells which equal the one before them.

    ``words`` has the eight bytes from each place of the text on.
    """
    # Places in a group's text fit 32 bits, which halves the memory of the largest step.
    order, same = np.arange(len(starts), dtype=np.int32), np.zeros(len(starts), bool)
    todo, group, depth = order.copy(), np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
    while len(todo):
        key = words[starts[order[todo]] + depth].astype(np.uint64)
        key >>= (8 * np.maximum(0, 8 - (LENGTH - depth))).astype(np.uint64)
        by = np.argsort(key, kind="mergesort")
        by = by[np.argsort(group[by], kind="mergesort")]
        order[todo], key, group, depth = order[todo][by], key[by], group[by], depth[by]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        heads = np.flatnonzero(new)
        run = np.cumsum(new, dtype=np.int32) - np.int32(1)
        mine, theirs = starts[order[todo]], starts[order[todo[heads]]][run]
        reach = common_extension(hashes, words, mine, theirs, depth + 8)
        shared = np.minimum.reduceat(reach, heads)[run]
        same[todo[~new & (shared >= LENGTH)]] = True
        alone = np.diff(np.append(heads, len(todo)))[run] == 1
        left = (shared < LENGTH) & ~alone
        todo, group, depth = todo[left], run[left], shared[left]
    return order, same


def common_extension(hashes: PrefixHash, words: np.ndarray, one: np.ndarray, other: np.ndarray,
                     known: np.ndarray) -> np.ndarray:
    """How many bytes, at most LENGTH, two suffixes share; at least ``known`` are."""
    low = np.minimum(known, LENGTH)
    alike = hashes.of(one, one + LENGTH) == hashes.of(other, other + LENGTH)
    equal = alike.copy()
    for at in range(0, LENGTH, 8):
        at = min(at, LENGTH - 8)
        equal &= words[one + at] == words[other + at]
    differ = np.flatnonzero(~alike)
    a, b, lo, hi = one[differ], other[differ], low[differ].copy(), np.full(len(differ), LENGTH - 1)
    while (lo < hi).any():
        middle = (lo + hi + 1) // 2
        match = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        lo, hi = np.where(match, middle, lo), np.where(match, hi, np.maximum(middle - 1, lo))
    # Where only the hashes agree, nothing beyond the known part is taken as shared.
    out = np.where(equal, LENGTH, low)
    out[differ] = lo
    return out


def _packed(data: np.ndarray) -> bytes:
    """Compressed bytes: texts are shuffled several times, and shuffles compress them less."""
    return pa.compress(data.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True) if size else b"", np.uint8)


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts in chunks: (chunk, ids, bounds, data), one row for about 2 MB of UTF-8."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                texts = texts_of(part.column("text"))
                ids = np.asarray(part.column("id").to_numpy(zero_copy_only=False), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([ids.tobytes()]), pa.array([texts.bounds.tobytes()]),
                     pa.array([_packed(texts.data)]), pa.array([len(texts.data)])], names=["chunk", "ids", "bounds", "data", "size"])
                number += 1

    return stored(docs.mapInArrow(gather, "chunk long, ids binary, bounds binary, data binary, size long"), "chunks")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Texts, np.ndarray, PrefixHash, Stretches]]:
    for batch in batches:
        for row in range(batch.num_rows):
            values = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            texts = Texts(_unpacked(values.pop("data"), values.pop("size")), np.frombuffer(values.pop("bounds"), np.int64))
            hashes = PrefixHash(texts.data)
            yield values, texts, np.frombuffer(values.pop("ids"), np.int64), hashes, stretches(texts, hashes)


def _dealt(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort keys by group; returns their order and where each group that has some begins and ends."""
    group = (keys % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((keys, group))
    edges = np.flatnonzero(np.diff(group[order], prepend=-1))
    return order, edges, np.append(edges, len(keys))[1:]


def _groups_of(keys: np.ndarray, groups: int, edges: np.ndarray) -> list[int]:
    return (keys[edges] % np.uint64(groups)).astype(np.int64).tolist()


def _distinct(texts: Texts, ids: np.ndarray, hashes: PrefixHash, runs: Stretches) -> tuple[np.ndarray, ...]:
    """Which stretch stands for each (the same text, smallest id), and the id of every stretch."""
    owner = ids[np.searchsorted(texts.bounds, runs.first, side="right") - 1]
    content = mix(hashes.of(runs.first, runs.last + LENGTH)) ^ (runs.last - runs.first).astype(np.uint64)
    order = np.lexsort((owner, content))
    new = np.diff(content[order].astype(np.uint64), prepend=~content[order[:1]]) != 0
    leader = np.empty(len(order), np.int64)
    leader[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return leader, owner


def _repeated(runs: Stretches, answers: list[dict] | None, groups: int) -> np.ndarray:
    """Which stretches have an anchor that occurs more than once, here or in other chunks."""
    keys, back, counts = np.unique(runs.anchor, return_inverse=True, return_counts=True)
    again = counts > 1
    order, edges, ends = _dealt(keys, groups)
    found = {a["group"]: a["bits"] for a in answers or []}
    for group, start, stop in zip(_groups_of(keys[order], groups, edges), edges, ends):
        if group in found:
            again[order[start:stop]] |= np.unpackbits(np.frombuffer(found[group], np.uint8), count=stop - start).astype(bool)
    return again[back]


def _cut(texts: Texts, ids: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    """One row per text, without the bytes marked in ``gone``."""
    bounds = texts.bounds
    edge = np.diff(gone.astype(np.int8), prepend=0, append=0)
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(gone))]
    cuts = np.unique(inner[gone[inner] & gone[inner - 1]]) if len(inner) else inner
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), cuts]))
    stops = np.sort(np.concatenate([np.flatnonzero(edge == -1), cuts]))
    row = np.searchsorted(bounds, starts, side="right") - 1
    offsets = pa.array(np.searchsorted(starts, bounds).astype(np.int32))
    pairs = pa.StructArray.from_arrays([pa.array(starts - bounds[row]), pa.array(stops - bounds[row])], ["start", "stop"])
    ends = np.concatenate([[0], np.cumsum(~gone)])[bounds].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(texts.data[~gone])])
    whole = texts.data.tobytes()
    digests = [hashlib.md5(whole[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.diff(bounds)), pa.array(digests, pa.string()),
                                       pa.ListArray.from_arrays(offsets, pairs), kept],
                                      names=["id", "n_bytes", "text_hash", "spans", "kept"])


def _by_chunk(answers: DataFrame) -> DataFrame:
    return answers.groupBy("chunk").agg(F.collect_list(F.struct("group", "bits")).alias("answers"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every byte covered by a 50-byte string that also starts in a document with a smaller id.

    One row per row of ``docs``: its id, ``n_bytes``, ``text_hash`` (MD5 of the whole
    text), ``spans`` (first byte and end of each maximal run of such bytes) and
    ``kept`` (the other bytes, joined). Strings are judged on the texts as they came
    and never cross documents. Ids must be integers. A null text counts as empty, a
    null id as larger than all others, and rows that share an id never remove
    anything from one another. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    chunks = _chunks(rows)
    groups = 1 + (chunks.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_GROUP

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, _, _, _, runs in _opened(batches):
            keys = np.unique(runs.anchor)
            order, edges, ends = _dealt(keys, groups)
            short = (keys[order] >> np.uint64(32)).astype(np.uint32)
            blobs = [short[a:b].tobytes() for a, b in zip(edges, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([values["chunk"]] * len(blobs), pa.int64()), pa.array(_groups_of(keys[order], groups, edges), pa.int64()),
                 pa.array(blobs, pa.binary())], names=["chunk", "group", "keys"])

    def seen_twice(table: pa.Table) -> pa.Table:
        blobs = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("keys")]
        _, back, counts = np.unique(np.concatenate(blobs), return_inverse=True, return_counts=True)
        parts = np.split(counts[back] > 1, np.cumsum([len(b) for b in blobs])[:-1])
        return pa.table({"chunk": table.column("chunk"), "group": table.column("group"),
                         "bits": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, texts, ids, hashes, runs in _opened(batches):
            again = np.flatnonzero(_repeated(runs, values["answers"], groups))
            runs = Stretches(*(x[again] for x in runs))
            leader, owner = _distinct(texts, ids, hashes, runs)
            own = np.flatnonzero(leader == np.arange(len(leader)))
            order, edges, ends = _dealt(runs.anchor[own], groups)
            own = own[order]
            out = {"chunk": [], "group": [], "places": [], "sizes": [], "owners": [], "data": []}
            for group, a, b in zip(_groups_of(runs.anchor[own], groups, edges), edges, ends):
                part = own[a:b]
                sizes = runs.last[part] - runs.first[part] + LENGTH
                at = np.repeat(runs.first[part] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                for name, value in (("chunk", values["chunk"]), ("group", group), ("places", runs.first[part].tobytes()),
                                    ("sizes", sizes.astype(np.int32).tobytes()), ("owners", owner[part].tobytes()),
                                    ("data", _packed(texts.data[at]))):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=sent)

    def compared(table: pa.Table) -> pa.Table:
        join = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table.column(name)]
        sizes, owners = join("sizes", np.int32), np.concatenate(join("owners", np.int64))
        pieces, size = [len(x) for x in sizes], np.concatenate(sizes).astype(np.int64)
        data = np.concatenate([_unpacked(x.as_py(), int(s.sum())) for x, s in zip(table.column("data"), sizes)])
        leader = first_copies(data, size, owners)
        # Of equal pieces, only the windows of the first are sorted.
        own = np.flatnonzero(leader == np.arange(len(leader)))
        windows = size[own] - LENGTH + 1
        piece = np.repeat(own.astype(np.int32), windows)
        offset = np.arange(len(piece), dtype=np.int32) - np.repeat((np.cumsum(windows) - windows).astype(np.int32), windows)
        starts = (np.cumsum(size) - size).astype(np.int32)[piece] + offset
        owner = owners[piece]
        hit = owner > first_owners(data, starts, owner)
        masks = np.zeros(len(size), np.uint64)
        np.bitwise_or.at(masks, piece[hit], np.uint64(1) << offset[hit].astype(np.uint64))
        every = (np.uint64(1) << (size - LENGTH + 1).astype(np.uint64)) - np.uint64(1)
        masks = np.where(owners > owners[leader], every, masks[leader])
        places, cuts = join("places", np.int64), np.cumsum(pieces)[:-1]
        found = [np.stack([p[m > 0].astype(np.uint64), m[m > 0]]).tobytes() for p, m in zip(places, np.split(masks, cuts))]
        return pa.table({"chunk": table.column("chunk"), "group": table.column("group"), "bits": pa.array(found, pa.binary())})

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, texts, ids, hashes, runs in _opened(batches):
            again = np.flatnonzero(_repeated(runs, values["answers"], groups))
            runs = Stretches(*(x[again] for x in runs))
            leader, owner = _distinct(texts, ids, hashes, runs)
            # Each place in the chunk at which a repeated window starts.
            found = [np.frombuffer(a["bits"], np.uint64).reshape(2, -1) for a in values["masks"] or []]
            place, mask = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)
            of = np.zeros(len(texts.data) + 1, np.uint64)
            of[place.astype(np.int64)] = mask
            mask = of[runs.first[leader]]
            mask[owner > owner[leader]] = np.uint64(2**64 - 1)
            change = np.zeros(len(texts.data) + 1, np.int64)
            for k in range(LENGTH - ANCHOR + 1):
                hit = runs.first[((mask >> np.uint64(k)) & np.uint64(1) == 1) & (runs.first + k <= runs.last)] + k
                np.add.at(change, hit, 1)
                np.add.at(change, hit + LENGTH, -1)
            yield _cut(texts, ids, np.cumsum(change)[:-1] > 0)

    sent = pa.schema([("chunk", pa.int64()), ("group", pa.int64()), ("places", pa.binary()), ("sizes", pa.binary()),
                      ("owners", pa.binary()), ("data", pa.binary())])
    answer = "chunk long, group long, bits binary"
    twice = chunks.mapInArrow(anchors, "chunk long, group long, keys binary").groupBy("group").applyInArrow(seen_twice, answer)
    known = stored(_by_chunk(twice), "repeated-anchors")
    marked = chunks.join(known, "chunk", "left")
    kinds = "chunk long, group long, places binary, sizes binary, owners binary, data binary"
    masks = stored(_by_chunk(marked.mapInArrow(passages, kinds).groupBy("group").applyInArrow(compared, answer))
                   .withColumnRenamed("answers", "masks"), "repeated-windows")
    out = marked.join(masks, "chunk", "left").mapInArrow(
        removed, "id long, n_bytes long, text_hash string, spans array<struct<start: long, stop: long>>, kept binary")
    return out.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document, and the checksum of what is left."""
    found = repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def _whole_characters(part: pa.RecordBatch) -> pa.Array:
    """The ``kept`` texts without the bytes of characters that a span cuts through."""
    data, bounds = texts_of(part.column("kept"))
    size = np.array([len(s) for s in part.column("starts").to_pylist()])
    starts, stops = (np.array(part.column(c).flatten(), np.int64) for c in ("starts", "stops"))
    # Where each span was, in the bytes that are left.
    gone = np.concatenate([[0], np.cumsum(stops - starts)])
    first = np.cumsum(size) - size
    cuts = np.repeat(bounds[:-1] + gone[first], size) + starts - gone[:-1]
    begins = (data & 0xC0) != 0x80
    edges = np.concatenate([bounds, cuts])
    begins[edges[edges < len(data)]] = True
    at = np.flatnonzero(begins)
    sizes = np.diff(np.append(at, len(data)))
    lead = data[at]
    due = np.select([lead < 0x80, lead < 0xC0, lead < 0xE0, lead < 0xF0], [1, 0, 2, 3], 4)
    whole = np.repeat(sizes == due, sizes)
    ends = np.concatenate([[0], np.cumsum(whole)])[bounds]
    left = data[whole].tobytes()
    return pa.array([left[a:b].decode("utf-8", "ignore") for a, b in zip(ends[:-1], ends[1:])], pa.string())


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without the bytes that ``repeated_passages`` finds, other columns as they came.

    Where a cut goes through a character, its remaining bytes go too. No row is dropped, even if no text is left.
    """
    found = repeated_passages(docs, id_column, text_column).where(F.size("spans") > 0)

    def trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "kept"):
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_hash"), _whole_characters(part)],
                                                 names=["id", "text_hash", "rest"])

    spans = found.select(F.col(id_column).alias("id"), "text_hash", F.col("spans.start").alias("starts"),
                         F.col("spans.stop").alias("stops"), "kept")
    cut = spans.mapInArrow(trimmed, spans.select("id", "text_hash").schema.add("rest", "string")).dropDuplicates(["id", "text_hash"])
    rows = docs.select(F.struct("*").alias("doc"), F.md5(F.coalesce(F.col(text_column), F.lit(""))).alias("hash"))
    same = F.col(f"doc.`{id_column}`").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash"))
    text = F.coalesce("rest", F.col(f"doc.`{text_column}`"))
    return rows.join(cut, same, "left").select(F.col("doc").withField(f"`{text_column}`", text).alias("doc")).select("doc.*")
