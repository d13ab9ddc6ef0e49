"""Languages of mixed-language texts.

Every word gets a score for each language from its letter trigrams.  The scripts
that a language is written in rule out the other languages for a word.  A Viterbi
search then labels the words of a text; a change of language costs a fixed
penalty, so single odd words do not break a span.

The search runs over many texts at once: step ``t`` handles word ``t`` of every
text that is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.store import type_of
from strata.session import read_table

UNKNOWN = "und"
FEATURE_BITS = 15
#: Natural-log cost of changing the language between two words.
SWITCH_PENALTY = 12.0

_NOT_LETTER = words.byte_class(bytes(b for b in range(128) if not chr(b).isalpha()))

#: First UTF-8 bytes of letters, by script.
_SCRIPT_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], "greek": [0xCE, 0xCF], "cyrillic": range(0xD0, 0xD4),
    "armenian": [0xD5], "hebrew": [0xD6, 0xD7], "arabic": range(0xD8, 0xDC), "indic": [0xE0], "asian": range(0xE3, 0xEE), "other": [0xE1],
}


def _script_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint16)
    for i, first_bytes in enumerate(_SCRIPT_BYTES.values()):
        table[list(first_bytes)] = 1 << i
    return table


_SCRIPTS = _script_table()


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of letter trigrams by language, and each language's scripts."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A feature for every byte: itself and its neighbours, with one symbol for all that is no letter."""
    letters = np.where(_NOT_LETTER[data], 32, words._LOWER[data]).astype(np.uint32)
    before, after = np.full_like(letters, 32), np.full_like(letters, 32)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before[cuts] = after[cuts - 1] = 32
    code = (before << np.uint32(16)) | (letters << np.uint32(8)) | after
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    size = 1 << FEATURE_BITS
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, bounds = words.text_buffer(pa.array([text.as_py()], pa.string()))
            if len(data):
                own = totals.setdefault(lang, np.zeros(size + 16, dtype=np.int64))
                own[:size] += np.bincount(_trigrams(data, bounds)[~_NOT_LETTER[data]], minlength=size)
                own[size:] += [np.count_nonzero(_SCRIPTS[data] == 1 << i) for i in range(16)]
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["lang", "feature", "n"])


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang", texts_per_language: int = 2000) -> LanguageModel:
    """Learn from about ``texts_per_language`` whole texts of each language, chosen by a hash of the id.

    Rows without a label or text teach nothing.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = {r["lang"]: min(1.0, texts_per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(share))
    size = 1 << FEATURE_BITS
    counts = np.zeros((size + 16, max(1, len(languages))))
    if languages:
        wanted = F.create_map(*[F.lit(x) for item in share.items() for x in item])[F.col("lang")]
        sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < wanted * (1 << 20))
        found = sample.select("lang", "text").mapInArrow(_feature_counts, "lang string, feature int, n long")
        for r in found.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[r["feature"], languages.index(r["lang"])] = r["n"]
    letters, scripts = counts[:size], counts[size:]
    scores = np.log((letters + 0.5) / (letters.sum(axis=0) + 0.5 * size)).astype(np.float32)
    known = scripts > 0.01 * np.maximum(1, scripts.sum(axis=0))
    return LanguageModel(languages, scores, (known * (1 << np.arange(16))[:, None]).sum(axis=0).astype(np.uint16))


def _word_scores(model: LanguageModel, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-likelihood of every word in every language."""
    scores = np.empty((len(starts), len(model.languages)), dtype=np.float32)
    step = words.PIECE_BYTES // 8
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + step, side="right")))
        stop = ends[upto - 1]
        a, b = max(0, begin - 1), min(len(data), stop + 1)
        features = _trigrams(data[a:b], bounds - a)[begin - a : stop - a]
        edges = np.stack([starts[done:upto], ends[done:upto]], axis=1).reshape(-1) - begin
        for k in range(len(model.languages)):
            padded = np.append(model.scores[features, k], np.float32(0))
            scores[done:upto, k] = np.add.reduceat(padded, edges)[::2]
        own = np.bitwise_or.reduceat(np.append(_SCRIPTS[data[begin:stop]], np.uint16(0)), edges)[::2]
        fits = (own[:, None] & model.scripts) != 0
        scores[done:upto] -= np.where(fits | ~fits.any(axis=1, keepdims=True), 0, 1000).astype(np.float32)
        scores[done:upto][~fits.any(axis=1)] = 0
        done = upto
    return scores


def _best_path(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of every word; all texts advance together, longest first."""
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = firsts[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    came_from = np.empty(scores.shape, dtype=np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(order), scores.shape[1]))
    for t in range(steps):
        n = active[t]
        at, now = begins[:n] + t, total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        change = now < switched
        came_from[at] = np.where(change, best[:, None], stay)
        np.maximum(now, switched, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), dtype=np.int16)
    state = total.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = begins[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def _has_letter(data: bytes) -> bool:
    return any(c.isalpha() for c in data.decode("utf-8", "replace"))


def _label(model: LanguageModel, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch.column(0))
            data, bounds = words.text_buffer(batch.column(1))
            starts, ends = words.word_bounds(data, bounds, _NOT_LETTER) if len(data) else (np.zeros(0, np.int64),) * 2
            firsts = np.searchsorted(starts, bounds)
            weight = np.zeros((n, len(model.languages)), dtype=np.int64)
            labels = _best_path(_word_scores(model, data, bounds, starts, ends), firsts, penalty)
            text = np.repeat(np.arange(n), np.diff(firsts))
            np.add.at(weight, (text, labels), ends - starts)
            plain = np.zeros(n, dtype=bool)
            full = np.flatnonzero(np.diff(firsts))
            if len(full):
                plain[full] = np.logical_or.reduceat(data[starts] < 128, firsts[full])
            known = np.array([plain[i] or (firsts[i + 1] > firsts[i] and _has_letter(data[bounds[i] : bounds[i + 1]].tobytes())) for i in range(n)], dtype=bool)
            best = weight.argmax(axis=1)
            share = np.where(known, weight[np.arange(n), best] / np.maximum(1, weight.sum(axis=1)), 0.0)
            names = np.array([*model.languages, UNKNOWN], dtype=object)

            # A span ends where the label or the text changes.
            fresh = np.ones(len(labels), dtype=bool)
            fresh[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
            fresh &= known[text]
            heads = np.flatnonzero(fresh)
            spans = pa.StructArray.from_arrays(
                [pa.array((heads - firsts[text[heads]]).astype(np.int32)), pa.array(names[labels[heads]], pa.string())], names=["word", "lang"])
            offsets = np.searchsorted(text[heads], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(known, best, len(model.languages))], pa.string()), pa.array(share),
                 pa.ListArray.from_arrays(pa.array(offsets), spans)],
                names=["id", "lang_pred", "score", "spans"],
            )

    return run


def label_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label each text with its languages.

    Returns ``(id_column, lang_pred, score, spans)`` for each row: the language of
    most of the text's letters, their share of the text, and where each span
    begins, counted in words, with its language.  A null text, or one without
    letters, is ``und`` with score 0 and no spans.
    """
    if not model.languages:
        return docs.select(id_column, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast("array<struct<word:int,lang:string>>").alias("spans"))
    schema = f"id {type_of(docs, id_column)}, lang_pred string, score double, spans array<struct<word:int,lang:string>>"
    return docs.select(id_column, text_column).mapInArrow(_label(model, penalty), schema).withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of all documents, learned from those that are not held out."""
    docs = read_table(spark, tables, "documents")
    found = label_languages(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
