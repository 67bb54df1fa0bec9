"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton names every vocabulary piece that ends at each character,
and dynamic programming carries the best score and its number of pieces. Ties go to
the piece that starts first, as in the unigram tokenizer itself. Words are split at
spaces, so each distinct word is counted once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.arrays import slices
from paddock.llm.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: How far below the lowest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1_000_000


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class PieceCounter:
    """Counts the pieces of the best segmentation; an unknown character counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: dict[str, float]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece in vocabulary if len(piece) == 1}
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        size = len(word)
        best, count = [None] * (size + 1), [0] * (size + 1)
        best[0] = 0.0
        done = 0
        for end, (length, score) in self.pieces.iter(word):
            while done < end:
                self._unknown(word, done, best, count)
                done += 1
            # Longer pieces come first, so an equal score does not replace one that starts earlier.
            start = end + 1 - length
            total = best[start] + score
            if best[end + 1] is None or total > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[start] + 1
        for at in range(done, size):
            self._unknown(word, at, best, count)
        return count[size]

    def _unknown(self, word: str, at: int, best: list, count: list) -> None:
        if word[at] not in self.single:
            total = best[at] + self.unknown
            if best[at + 1] is None or total > best[at + 1]:
                best[at + 1], count[at + 1] = total, count[at] + len(word[at].encode())

    def texts(self, texts: list[str]) -> np.ndarray:
        # A text that starts with a space has its first word mark already.
        split = [(t[1:] if t[:1] == " " else t).split(" ") if t else [] for t in texts]
        words = [w for part in split for w in part]
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, set(words)
        for word in new:
            self.known[word] = self.word(SPACE + word.replace(" ", SPACE))
        ends = np.cumsum([0, *map(len, split)])
        total = np.concatenate([[0], np.cumsum(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))])
        return np.diff(total[ends])


def token_counts(docs: DataFrame, vocabulary: dict[str, float], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``n_tokens``, the size of its best segmentation.

    A null or empty text has no tokens. Whole texts are counted, repeated rows each
    get their count, and other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_column), pa.array(counter.texts(part.column("text").to_pylist()))],
                    names=[id_column, "n_tokens"])

    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(count, rows.select(id_column).schema.add("n_tokens", "long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_counts(read_table(spark, folder, "documents"), vocabulary)
