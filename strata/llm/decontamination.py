"""Benchmark passages in training documents, found by winnowing.

A text is cut into overlapping runs of five words.  Of every six neighbouring
runs the one with the smallest hash is a fingerprint.  Six runs of five words
span ten words, so two texts that share ten words in a row share a fingerprint
at the same place in that passage.  Fingerprints of documents and benchmark
items are joined; around each hit the ten-word windows are then compared as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.store import keep, type_of
from strata.session import read_table

WINDOW = 10
RUN = 5
_GUARANTEE = WINDOW - RUN + 1


def _winnow(runs: np.ndarray) -> np.ndarray:
    """Positions of the rightmost smallest run in every group of neighbouring runs."""
    count = len(runs) - _GUARANTEE + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    best, at = runs[:count].copy(), np.arange(count)
    for k in range(1, _GUARANTEE):
        other = runs[k : k + count]
        lower = other <= best
        best[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + k
    return at


def _fingerprints(hashes: np.ndarray, firsts: np.ndarray, short: list[int]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(size, text numbers, word positions)`` and hashes of what identifies passages.

    Size 0 stands for winnowed runs; other sizes for whole items of so many words.
    """
    found = []
    runs = words.hash_shingles(hashes, RUN)
    starts = _winnow(runs)
    for size, at, reach in [(0, starts, RUN)] + [(n, np.arange(max(0, len(hashes) - n + 1)), n) for n in short]:
        value = runs[at] if size == 0 else words.mix(words.hash_shingles(hashes, size) + np.uint64(size))
        if size == 0:
            at, first = np.unique(at, return_index=True)
            value = value[first]
        text = np.searchsorted(firsts, at, side="right") - 1
        inside = at + reach <= firsts[text + 1]
        found.append((size, text[inside], at[inside], value[inside]))
    return found


def _document_prints(short: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            hashes, firsts = words.hash_words(batch.column(1), words.NOT_WORD)
            marks = words.mix(np.arange(len(ids), dtype=np.uint64) + (hashes[:1].sum() | np.uint64(1)))
            yield _prints(ids, np.diff(firsts), np.zeros(len(ids), np.int32), np.zeros(len(ids), np.int32), marks)
            for size, text, at, value in _fingerprints(hashes, firsts, short):
                for a in range(0, len(at), 1 << 18):
                    cut = slice(a, a + (1 << 18))
                    yield _prints(ids.take(pa.array(text[cut])), None, (at - firsts[text])[cut], np.full(len(at[cut]), size), value[cut])

    return run


def _prints(ids, counts, at, size, value) -> pa.RecordBatch:
    counts = pa.nulls(len(ids), pa.int64()) if counts is None else pa.array(counts, pa.int64())
    return pa.RecordBatch.from_arrays(
        [ids, counts, pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(value.astype(np.int64))],
        names=["id", "n_words", "at", "size", "print"],
    )


def _lower_words(text: str) -> list[str]:
    data, bounds = words.text_buffer(pa.array([text]))
    data = words._LOWER[data]
    starts, ends = words.word_bounds(data, bounds, words.NOT_WORD)
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip(starts, ends)]


def _windows_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of a document that contain one of its fingerprints."""
    for batch in batches:
        rows: dict[str, list] = {"id": [], "start": [], "stop": [], "passage": []}
        for doc, text, hits in zip(*(batch.column(i).to_pylist() for i in range(3))):
            own = _lower_words(text)
            spans = set()
            for hit in hits:
                at, size = hit["at"], hit["size"]
                begins = range(max(0, at + RUN - WINDOW), min(at, len(own) - WINDOW) + 1) if size == 0 else [at]
                spans.update((b, b + (size or WINDOW)) for b in begins)
            for start, stop in sorted(spans):
                rows["id"].append(doc)
                rows["start"].append(start)
                rows["stop"].append(stop)
                rows["passage"].append(" ".join(own[start:stop]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["id"], batch.schema.field(0).type), pa.array(rows["start"], pa.int32()), pa.array(rows["stop"], pa.int32()), pa.array(rows["passage"], pa.string())],
            names=list(rows),
        )


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item, with the size of items that are shorter than one, and all fingerprints."""
    for batch in batches:
        for i, text in enumerate(batch.column(1)):
            own = _lower_words(text.as_py() or "")
            if not own:
                continue
            length = min(WINDOW, len(own))
            passages = [" ".join(own[a : a + length]) for a in range(len(own) - length + 1)]
            hashes, firsts = words.hash_words(pa.array([text.as_py()]), words.NOT_WORD)
            short = [length] if length < WINDOW else []
            size, _, _, value = _fingerprints(hashes, firsts, short)[-1 if short else 0]
            count = max(len(passages), len(value))
            pad = lambda x, kind: pa.array(list(x) + [None] * (count - len(x)), kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0)[i].as_py()] * count, batch.schema.field(0).type), pa.array([size] * count, pa.int32()),
                 pad(passages, pa.string()), pad(value.astype(np.int64).tolist(), pa.int64())],
                names=["item", "size", "passage", "print"],
            )


def find_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find every ten-word window of ``items`` in ``docs``.

    Returns the number of words of each document, ``(id, n_words)``, and the
    occurrences, ``(id, start, stop, item)``, in word positions.  Words are runs
    of letters, digits and non-ASCII characters; A-Z are compared in lower case.
    An item of fewer than ten words is one window; items without words and null
    texts match nothing.  Documents with a null id are counted, not matched.
    Repeated items and documents give repeated occurrences.
    """
    kind = type_of(docs, id_column)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = keep(items.select(item_column, item_text).mapInArrow(_item_windows, f"item {type_of(items, item_column)}, size int, passage string, print long"), "item-windows")
    short = [r["size"] for r in known.where("size > 0").select("size").distinct().collect()]

    wanted = keep(known.where("print IS NOT NULL").select("print", F.lit(True).alias("hit")).distinct(), "item-prints")
    prints = texts.mapInArrow(_document_prints(short), f"id {kind}, n_words long, at int, size int, print long")
    read = keep(prints.join(wanted, "print", "left").where("n_words IS NOT NULL OR hit").drop("print"), "print-hits")

    hits = read.where("n_words IS NULL").groupBy("id").agg(F.collect_set(F.struct("at", "size")).alias("hits"))
    near = texts.join(keep(hits, "hits-by-document").hint("shuffle_hash"), "id").mapInArrow(_windows_around, f"id {kind}, start int, stop int, passage string")
    passages = known.where("passage IS NOT NULL").select("passage", "item").distinct()
    return read.where("n_words IS NOT NULL").select("id", "n_words"), near.join(passages, "passage").select("id", "start", "stop", "item")


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document consists of benchmark passages.

    Returns ``(id_column, n_words, n_hit, n_items, items_sha256, contaminated)``
    for each row of ``docs``: its words, those inside any occurrence of an item's
    window, the number of such items and a digest of their sorted ids.
    """
    counts, found = find_passages(docs, items, id_column, text_column, item_column, item_text)
    step = lambda seen, x: F.struct(
        (seen["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(seen["upto"], x["start"]))).cast("long").alias("n"),
        F.greatest(seen["upto"], x["stop"]).alias("upto"),
    )
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")), step)["n"]
    totals = found.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"), F.collect_set(F.col("item").cast("string")).alias("items"))
    totals = keep(totals.select("id", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.array_join(F.array_sort("items"), ",").alias("items")), "contamination")
    return counts.join(totals, "id", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"), F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
