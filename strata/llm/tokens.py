"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text in one pass.
Dynamic programming carries, for each position, the best total score and the
number of pieces that reach it.  Of equally good segmentations the tokenizer
takes the one whose last piece is longest, and so does this count.

No piece spans the end of a word followed by a space, so a text's count is the
sum over its words, and each distinct word is counted once for a batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from strata.llm import words
from strata.llm.store import type_of
from strata.session import read_table

SPACE = "▁"
#: What an unknown character costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
_ONLY_SPACE = words.byte_class(b" ")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores.  With ``bytes_for_unknown`` an unknown character
    becomes one token for each byte, else a run of them becomes one token."""

    pieces: dict[str, float]
    bytes_for_unknown: bool

    def __post_init__(self) -> None:
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("a piece spans two words; words cannot be counted alone")


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file, read as a unigram vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = {model.id_to_piece(i): model.get_score(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return Vocabulary(plain, any(model.is_byte(i) for i in ids))


class Counter:
    """Counts the tokens of single words; a leading space is part of a word."""

    def __init__(self, vocabulary: Vocabulary):
        self.find = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.find.add_word(piece, (len(piece), score))
        self.find.make_automaton()
        self.single = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self.unknown = min(vocabulary.pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.bytes = vocabulary.bytes_for_unknown

    def count(self, word: str) -> int:
        ends: list[list] = [[] for _ in word]
        for end, piece in self.find.iter(word):
            ends[end].append(piece)
        best, pieces, unknown = [0.0], [0], [False]
        for end, char in enumerate(word):
            top, number, odd = None, 0, False
            # The automaton gives the longest piece first.
            for length, score in ends[end]:
                total = best[end + 1 - length] + score
                if top is None or total > top:
                    top, number, odd = total, pieces[end + 1 - length] + 1, False
            if char not in self.single:
                total = best[end] + self.unknown
                if top is None or total > top:
                    more = len(char.encode()) if self.bytes else int(not unknown[end])
                    top, number, odd = total, pieces[end] + more, True
            best.append(top)
            pieces.append(number)
            unknown.append(odd)
        return pieces[-1]


def _count_tokens(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)
        for batch in batches:
            texts = batch.column(1)
            data, bounds = words.text_buffer(texts)
            starts, ends = words.word_bounds(data, bounds, _ONLY_SPACE) if len(data) else (np.zeros(0, np.int64),) * 2
            firsts = np.searchsorted(starts, bounds)
            # Spaces before a word; a text begins with one that is not written.
            text = np.repeat(np.arange(len(texts)), np.diff(firsts))
            before = np.where(np.arange(len(starts)) == firsts[text], bounds[text] - 1, np.append(0, ends[:-1])[: len(starts)])
            spaces = starts - before
            keys = words.hash_exact(data, starts, ends) + words.mix(spaces)
            _, first, number = np.unique(keys, return_index=True, return_inverse=True)
            counts = np.array([counter.count(SPACE * int(spaces[i]) + data[starts[i] : ends[i]].tobytes().decode()) for i in first], dtype=np.int64)
            sums = np.concatenate([[0], np.cumsum(counts[number])])
            total = sums[firsts[1:]] - sums[firsts[:-1]]
            tails = bounds[1:] - np.where(np.diff(firsts) > 0, np.append(ends, 0)[firsts[1:] - 1], bounds[:-1] - 1)
            for i in np.flatnonzero((tails > 0) & (np.diff(bounds) > 0)):
                total[i] += counter.count(SPACE * int(tails[i]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total)], names=["id", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_tokens)`` for each row; null and empty texts have none.

    Texts are taken as they are, with one space put before them.
    """
    counted = docs.select(id_column, text_column).mapInArrow(_count_tokens(vocabulary), f"id {type_of(docs, id_column)}, n_tokens long")
    return counted.withColumnRenamed("id", id_column)


def document_tokens(spark: SparkSession, tables: str, model_file: str = "") -> DataFrame:
    """Tokens of all documents; by default of the piece model in the folder TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables, "documents"), read_vocabulary(path))
