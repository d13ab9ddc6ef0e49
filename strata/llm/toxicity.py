"""Toxic texts, found by a support vector machine on a subsequence string kernel.

The kernel of two strings counts their common subsequences of three characters;
each character that a subsequence spans, gaps included, costs a factor.  So
``stu-pid`` stays close to ``stupid``.  The Nyström method turns the kernel into
a few numbers for each text: its closest word to each of some landmark strings,
decorrelated by the kernel of the landmarks.

Landmarks are words, or beginnings of words with many endings, that set toxic
training texts apart.  Each distinct word of a batch is compared once, and only with
landmarks of which it lacks at most one letter and has enough pairs of letters in
order; for others its kernel counts as 0.  So the kernel runs on few pairs of word and
landmark.  Single letters in a row are compared as one word.  So are two or three neighbouring
words made of a landmark's letters alone, if together they hold all of them and are
about as long as the landmark.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.languages import held_out
from strata.llm.store import keep, type_of
from strata.session import read_table

DECAY = 0.6
SUBSEQUENCE = 3
#: Longer words are compared piece by piece; pieces overlap by half.
PIECE = 32
#: Letters up to this far apart are a pair; a word has a landmark's pairs in one of 256 slots each.
REACH = 3
#: The part of a landmark's pairs that a word must have.
LEAST_PAIRS = 1 / 3
#: Sizes of the beginnings of words that may become landmarks.
STEM = range(4, 13)
#: A landmark has at least so many contexts in toxic texts, and so high a log-likelihood ratio:
#: chance gives one word in a billion as much.
LEAST_CONTEXTS, SURPRISE = 5, 40
_WORD = re.compile(r"[^\W\d_]{4,}")


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks, their whitening, and the weights, bias and steepness of the classifier."""

    landmarks: tuple[bytes, ...]
    whitening: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _kernel(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Subsequence kernel of rows of ``strings`` with rows of ``others``; 0 pads both."""
    n, width = others.shape
    lower = [np.ones((n, width + 1))] + [np.zeros((n, width + 1)) for _ in range(SUBSEQUENCE - 1)]
    total = np.zeros(n)
    for i in range(strings.shape[1]):
        equal = (strings[:, i : i + 1] == others) & (others > 0)
        if not equal.any():
            for q in range(1, SUBSEQUENCE):
                lower[q] *= DECAY
            continue
        total += DECAY**2 * (equal * lower[SUBSEQUENCE - 1][:, :-1]).sum(axis=1)
        for q in range(SUBSEQUENCE - 1, 0, -1):
            gained = DECAY**2 * equal * lower[q - 1][:, :-1]
            for j in range(1, width):
                gained[:, j] += DECAY * gained[:, j - 1]
            lower[q] *= DECAY
            lower[q][:, 1:] += gained
    return total


def _padded(pieces: list[bytes]) -> np.ndarray:
    width = max(map(len, pieces), default=1)
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(len(pieces), width)


def _similarities(strings: list[bytes], marks: list[bytes]) -> np.ndarray:
    """Normalised kernel, from 0 to 1, of each string with the landmark beside it."""
    found = np.zeros(len(strings))
    order = np.argsort([len(s) for s in strings], kind="stable")
    for a in range(0, len(order), 4096):
        part = order[a : a + 4096]
        own, others = _padded([strings[i] for i in part]), _padded([marks[i] for i in part])
        found[part] = _kernel(own, others) / np.sqrt(np.maximum(_kernel(own, own) * _kernel(others, others), 1e-12))
    return found


def similarity(pieces: list[bytes], landmark: bytes) -> np.ndarray:
    """Normalised kernel, from 0 to 1, of each string with one landmark."""
    return _similarities(pieces, [landmark] * len(pieces))


_LETTER_BITS = np.zeros(256, dtype=np.uint64)
_LETTER_BITS[97:123] = np.uint64(1) << np.arange(26, dtype=np.uint64)
# Other scripts and accents: each byte of a letter counts as a letter.
_LETTER_BITS[128:] = np.uint64(1) << (26 + np.arange(128, dtype=np.uint64) % np.uint64(38))


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each string of a buffer as bits, and its pairs of letters.

    A pair is two letters in order, at most ``REACH`` apart; pairs are 256 bits for each string.
    """
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(first - starts, sizes)
    last = np.repeat(ends, sizes)
    pairs = np.zeros((len(at), 4), dtype=np.uint64)
    for apart in range(1, REACH + 1):
        row = np.flatnonzero(at + apart < last)
        slot = (data[at[row]].astype(np.uint32) * 167 + data[at[row] + apart].astype(np.uint32) * 13) % 251
        pairs[row, slot >> 6] |= np.uint64(1) << (slot & 63).astype(np.uint64)
    return np.bitwise_or.reduceat(_LETTER_BITS[data[at]], first), np.bitwise_or.reduceat(pairs, first, axis=0)


@dataclass(frozen=True)
class LandmarkIndex:
    """Letters and letter pairs of all landmarks, to find those that a word may be close to."""

    landmarks: tuple[bytes, ...]
    lengths: np.ndarray
    letters: np.ndarray
    pairs: np.ndarray
    needed: np.ndarray

    def close(self, letters: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of strings and of the landmarks they are compared with."""
        string, mark = np.nonzero(np.bitwise_count(self.letters & ~letters[:, None]) <= 1)
        enough = np.bitwise_count(pairs[string] & self.pairs[mark]).sum(axis=1) >= self.needed[mark]
        return string[enough], mark[enough]


@functools.lru_cache(maxsize=2)
def index_landmarks(landmarks: tuple[bytes, ...]) -> LandmarkIndex:
    data, ends = np.frombuffer(b"".join(landmarks), dtype=np.uint8), np.cumsum([len(m) for m in landmarks])
    starts = ends - [len(m) for m in landmarks]
    letters, pairs = _letters(data, starts, ends)
    needed = np.maximum(SUBSEQUENCE, np.ceil(LEAST_PAIRS * np.bitwise_count(pairs).sum(axis=1)))
    return LandmarkIndex(landmarks, ends - starts, letters, pairs, needed)


def _compare(index: LandmarkIndex, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Numbers of words, landmarks and similarities, where a word may be close; and the letters of all words.

    Long words are compared piece by piece; of theirs only the first piece's letters are returned.
    """
    half = PIECE // 2
    number = np.maximum(1, -(-(ends - starts - half) // half))
    word = np.repeat(np.arange(len(starts)), number)
    begin = starts[word] + half * (np.arange(len(word)) - np.repeat(np.cumsum(number) - number, number))
    end = np.minimum(begin + PIECE, ends[word])
    found, letters = [], np.zeros(len(starts), dtype=np.uint64)
    for a in range(0, len(word), 1 << 15):
        part = slice(a, a + (1 << 15))
        own, pairs = _letters(data, begin[part], end[part])
        heads = begin[part] == starts[word[part]]
        letters[word[part][heads]] = own[heads]
        string, mark = index.close(own, pairs)
        string = a + string
        strings = [data[b:e].tobytes() for b, e in zip(begin[string], end[string])]
        found.append((word[string], mark, _similarities(strings, [index.landmarks[k] for k in mark])))
    return *(np.concatenate(x) for x in zip(*found)), letters


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> list[tuple[int, bytes]]:
    """Words written with spaces between their letters, with the number of their text."""
    single = ends - starts == 1
    # Whether each letter goes on from the one before it, in the same text.
    joined = np.concatenate([[False], single[1:] & single[:-1] & (text[1:] == text[:-1]), [False]])
    heads, tails = np.flatnonzero(single & ~joined[:-1]), np.flatnonzero(single & ~joined[1:])
    long = tails - heads >= 3
    return [(int(text[a]), data[starts[a : b + 1]].tobytes()) for a, b in zip(heads[long], tails[long])]


def _broken(index: LandmarkIndex, sizes: np.ndarray, text: np.ndarray, number: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Runs of two or three words that may be a landmark broken by spaces: first words, words in a run, landmarks.

    ``number`` is each word's number among the distinct words, which have ``letters``.
    """
    # For each distinct word, a bit for every landmark that has all its letters.
    fits = np.concatenate([np.packbits((letters[a : a + (1 << 15), None] & ~index.letters) == 0, axis=1) for a in range(0, len(letters), 1 << 15)])
    heads = np.flatnonzero(fits.any(axis=1)[number] & (sizes < index.lengths.max()))
    for a in range(0, len(heads), 1 << 17):
        first = heads[a : a + (1 << 17)]
        together, total, longest, held = fits[number[first]], sizes[first], sizes[first], letters[number[first]]
        for count in (2, 3):
            going = np.flatnonzero(first + count - 1 < len(text))
            last = first[going] + count - 1
            near = (text[first[going]] == text[last]) & (total[going] + sizes[last] <= index.lengths.max() + 2)
            going, last = going[near], last[near]
            both = together[going] & fits[number[last]]
            some = both.any(axis=1)
            going, last, together = going[some], last[some], both[some]
            first, total, longest, held = first[going], total[going] + sizes[last], np.maximum(longest[going], sizes[last]), held[going] | letters[number[last]]
            run, mark = np.nonzero(np.unpackbits(together, axis=1, count=len(index.landmarks)))
            length = index.lengths[mark]
            whole = (total[run] >= length) & (total[run] <= length + 2) & (longest[run] < length) & (held[run] == index.letters[mark])
            yield first[run[whole]], count, mark[whole]


def close_words(texts: pa.Array, landmarks: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, landmark and similarity of the closest word, where a word comes close at all."""
    data, bounds = words.text_buffer(texts)
    hashes, firsts = words.hash_words(texts)
    if not len(hashes) or not landmarks:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    index = index_landmarks(landmarks)
    data = words._LOWER[data]
    starts, ends = words.word_bounds(data, bounds, words.SPACE)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    _, once, number = np.unique(hashes, return_index=True, return_inverse=True)
    word, mark, value, letters = _compare(index, data, starts[once], ends[once])

    # Every occurrence of a word has what was found for it.
    by_word = np.argsort(number, kind="stable")
    begins = np.searchsorted(number[by_word], np.arange(len(once) + 1))
    times = begins[word + 1] - begins[word]
    occurs = by_word[np.repeat(begins[word] - np.cumsum(times) + times, times) + np.arange(times.sum())]
    found = [(text[occurs], np.repeat(mark, times), np.repeat(value, times))]

    if spelled := _spelled(data, starts, ends, text):
        stops = np.cumsum([len(w) for _, w in spelled])
        word, mark, value, _ = _compare(index, np.frombuffer(b"".join(w for _, w in spelled), dtype=np.uint8), stops - [len(w) for _, w in spelled], stops)
        found.append((np.array([t for t, _ in spelled])[word], mark, value))
    for head, count, mark in _broken(index, ends - starts, text, number, letters):
        runs = [b"".join(data[starts[j] : ends[j]].tobytes() for j in range(h, h + count)) for h in head]
        found.append((text[head], mark, _similarities(runs, [landmarks[k] for k in mark])))

    where, which, value = (np.concatenate(x) for x in zip(*found))
    pairs, position = np.unique(where * len(landmarks) + which, return_inverse=True)
    best = np.zeros(len(pairs))
    np.maximum.at(best, position, value)
    return pairs // len(landmarks), pairs % len(landmarks), best


def text_features(texts: pa.Array, landmarks: tuple[bytes, ...]) -> np.ndarray:
    """For each text and landmark the similarity of the closest word."""
    result = np.zeros((len(texts), len(landmarks)))
    where, which, value = close_words(texts, landmarks)
    result[where, which] = value
    return result


def _stems(text: str) -> dict[str, str]:
    """Beginnings of all words in a text, each with the words around it where it first occurs."""
    found: dict[str, str] = {}
    own = ["", "", *_WORD.findall(text.lower()), ""]
    for first, second, word, following in zip(own, own[1:], own[2:], own[3:]):
        for size in range(STEM.start, min(len(word) + 1, STEM.stop)):
            found.setdefault(word[:size], f"{first} {second} {word[size:]} {following}")
    return found


def _count_stems(known: frozenset[str] | None):
    """Texts for each stem and context; for ``known`` stems only, whatever the context, if they are given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[str, str]] = Counter()
            for text in batch.column(0).to_pylist():
                stems = _stems(text)
                counts.update(stems.items() if known is None else [(stem, "") for stem in stems.keys() & known])
            stems, contexts = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array(contexts, pa.string()), pa.array(counts.values(), pa.int64())], names=["stem", "context", "n"])

    return run


def choose_landmarks(labelled: DataFrame) -> tuple[bytes, ...]:
    """Beginnings of words that are surely more frequent in toxic texts, none close to a better one.

    Copies of one toxic text share all their words.  So what counts is in how many
    different contexts a beginning occurs.  For every five texts that repeat a context
    one is taken off, as in near copies some contexts are changed.
    """
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ()
    schema, total = "stem string, context string, n bigint", F.sum("n").alias("n")
    contexts = labelled.where("toxic = 1").select("text").mapInArrow(_count_stems(None), schema).groupBy("stem", "context").agg(total)
    spread = contexts.groupBy("stem").agg((F.count("*") - (F.sum("n") - F.count("*")) / 5).alias("spread")).where(F.col("spread") >= LEAST_CONTEXTS)
    # Both results are bounded by the labelled sample.
    found = {r["stem"]: r["spread"] for r in spread.collect()}
    ordinary = labelled.where("toxic = 0").select("text").mapInArrow(_count_stems(frozenset(found)), schema).groupBy("stem").agg(total)
    elsewhere = {r["stem"]: r["n"] for r in ordinary.collect()}

    def surprise(stem: str) -> float:
        """Log-likelihood ratio of the stem being more frequent in toxic texts."""
        a, b = found[stem], elsewhere.get(stem, 0)
        expected = (a + b) * toxic / (toxic + clean)
        return 2 * (a * math.log(a / expected) + (b * math.log(b / (a + b - expected)) if b else 0)) if a > expected else 0

    ranked = sorted((-value, -len(stem), stem) for stem in found if (value := surprise(stem)) > SURPRISE)
    left, chosen = [stem.encode() for *_, stem in ranked], []
    while left:
        chosen.append(left[0])
        left = [stem for stem, close in zip(left, similarity(left, left[0])) if close < 0.5]
    return tuple(chosen)


def _fit(features: np.ndarray, toxic: np.ndarray, cost: float = 1e-3) -> tuple[np.ndarray, float, float, float]:
    """A linear support vector machine with squared hinge loss, and a logistic curve over its margins."""
    rows = np.column_stack([features, np.ones(len(features))])
    sign = np.where(toxic == 1, 1.0, -1.0)
    w = np.zeros(rows.shape[1])
    for _ in range(50):
        active = sign * (rows @ w) < 1
        part = rows[active]
        step = np.linalg.solve(part.T @ part / len(rows) + cost * np.eye(len(w)), part.T @ sign[active] / len(rows))
        if np.allclose(step, w, atol=1e-8):
            break
        w = step
    margins = np.column_stack([rows @ w, np.ones(len(rows))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(margins @ curve, -30, 30)))
        hessian = (margins * (p * (1 - p))[:, None]).T @ margins + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(hessian, margins.T @ (p - toxic) + 1e-3 * curve)
    return w[:-1], float(w[-1]), float(curve[0]), float(curve[1])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", texts: int = 12_000) -> ToxicityModel:
    """Learn from about ``texts`` whole labelled texts, chosen by a hash of the id.

    ``labels`` has ``toxic``, 0 or 1, by id; rows without label or text teach
    nothing.  Without labelled texts the model scores everything 0.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["id"])
    share = min(1.0, texts / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).hint("shuffle_hash")
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL").join(chosen, "id")
    sample = keep(sample.select("text", "toxic"), "labelled-texts")
    marks = choose_landmarks(sample)
    if not marks:
        return ToxicityModel((), np.zeros((0, 0)), np.zeros(0), -1.0, 1.0, -10.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(text_features(batch.column(0), marks)), pa.list_(pa.float64()))], names=["toxic", "features"])

    # About ``texts`` rows of one number for each landmark.
    rows = sample.mapInArrow(describe, "toxic int, features array<double>").toPandas()
    values, vectors = np.linalg.eigh(np.stack([similarity(list(marks), m) for m in marks]))
    whitening = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    return ToxicityModel(marks, whitening, *_fit(np.stack(rows["features"]) @ whitening, rows["toxic"].to_numpy()))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where, which, value = close_words(batch.column(1), model.landmarks)
            margin = np.bincount(where, value * (model.whitening @ model.weights)[which], len(batch)) + model.bias
            score = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability that each text is toxic: ``(id_column, score)`` for each row.

    Null and empty texts get the score of a text without any suspicious word.
    """
    scored = docs.select(id_column, text_column).mapInArrow(_score(model), f"id {type_of(docs, id_column)}, score double")
    return scored.withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from labels of those that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = train(docs, read_table(spark, tables, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
