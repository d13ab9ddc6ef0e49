"""Groups of near-duplicate documents, found by a multi-index join of MinHash signatures.

Each text becomes a set of word shingles and a signature of 48 one-byte MinHash
symbols.  The signature is split into eight chunks of six symbols.  Two
signatures that differ in at most 15 symbols have, by the pigeonhole principle,
a chunk that differs in at most one.  Every chunk is therefore indexed once for
each symbol left out, so such a pair is sure to share an index key.  At a
similarity of 0.85 a pair misses all keys about once in 150,000 pairs, at 0.80
about once in 5,000.

Pairs that share a key are first ruled out by a bound that is never wrong: the
parity of a set's hashes in 1,024 bits; two sets differ in at least as many
elements as their parities differ in bits.  What is left is compared on full
sets.

No group is expanded into all its pairs.  Texts with equal sets are one node.
Every node is compared with the first node of its buckets, and the links found
join nodes to components.  Only nodes of different components that still share
a bucket are compared with each other, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.components import components
from strata.llm.store import keep, type_of
from strata.session import read_table

SHINGLE = 5
CHUNKS, PER_CHUNK = 8, 6
PARITY_BITS = 1024
_SEEDS = words.mix(np.arange(1, CHUNKS * PER_CHUNK + 1, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 1 << 16


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and where each text's set begins.

    A text of fewer words than ``size`` has its whole word sequence as the only element.
    """
    hashes, firsts = words.hash_words(texts)
    counts = np.diff(firsts)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    full = words.hash_shingles(hashes, size)
    flat = np.empty(bounds[-1], dtype=np.uint64)
    for i in np.flatnonzero(counts >= size):
        part = flat[bounds[i] : bounds[i + 1]]
        part[:] = full[firsts[i] : firsts[i] + lengths[i]]
        part.sort()
    for short in range(1, size):
        which = np.flatnonzero(counts == short)
        if len(which):
            flat[bounds[which]] = words.hash_shingles(hashes, short)[firsts[which]]
    fresh = np.ones(len(flat), dtype=bool)
    fresh[1:] = flat[1:] != flat[:-1]
    fresh[bounds[:-1][lengths > 0]] = True
    return flat[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def _signatures(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One byte for each MinHash function and set; ``starts`` are those of non-empty sets."""
    out = np.empty((len(starts), len(_SEEDS)), dtype=np.uint64)
    for k, seed in enumerate(_SEEDS):
        out[:, k] = np.minimum.reduceat(flat * seed, starts)
    return (words.mix(out) >> np.uint64(56)).astype(np.uint64)


def _index_keys(symbols: np.ndarray) -> np.ndarray:
    """A key for each chunk and each of its symbols left out."""
    keys = []
    for chunk in range(CHUNKS):
        for gap in range(PER_CHUNK):
            key = np.full(len(symbols), chunk * PER_CHUNK + gap, dtype=np.uint64)
            for k in range(PER_CHUNK):
                if k != gap:
                    key = (key << np.uint64(8)) | symbols[:, chunk * PER_CHUNK + k]
            keys.append(words.mix(key))
    return np.stack(keys, axis=1).astype(np.int64) if keys else np.zeros((0, 0), np.int64)


def _list_column(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    offsets = np.arange(0, width * len(rows) + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two hashes, parity bits and index keys of each text's set."""
    for batch in batches:
        flat, bounds = shingle_sets(batch.column(1))
        n = len(batch.column(1))
        sizes = np.diff(bounds)
        sums = np.zeros((n, 2), dtype=np.uint64)
        parity = np.zeros((n, PARITY_BITS // 64), dtype=np.int64)
        keys = np.zeros((n, CHUNKS * PER_CHUNK), dtype=np.int64)
        done = 0
        while done < n:
            upto = max(done + 1, int(np.searchsorted(bounds, bounds[done] + _BLOCK, side="right")) - 1)
            part = flat[bounds[done] : bounds[upto]]
            full = done + np.flatnonzero(sizes[done:upto])
            if len(full):
                starts = bounds[full] - bounds[done]
                sums[full, 0] = np.add.reduceat(words.mix(part), starts)
                sums[full, 1] = np.add.reduceat(words.mix(part ^ _SEEDS[0]), starts)
                keys[full] = _index_keys(_signatures(part, starts))
                rows = np.repeat(np.arange(upto - done), sizes[done:upto])
                cells = rows * PARITY_BITS + (part >> np.uint64(54)).astype(np.int64)
                odd = np.bincount(cells, minlength=(upto - done) * PARITY_BITS) & 1
                parity[done:upto] = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(upto - done, -1)
            done = upto
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1].astype(np.int64)),
             _list_column(parity), _list_column(keys)],
            names=["id", "size", "sum1", "sum2", "parity", "keys"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat, bounds = shingle_sets(batch.column(1))
        sets = [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "elements"])


def _similar(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, two in zip(batch.column("set_a"), batch.column("set_b")):
                a = np.frombuffer(one.as_buffer(), dtype=np.uint64)
                b = np.frombuffer(two.as_buffer(), dtype=np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return compare


def _may_be_similar(percent: int) -> Column:
    """False only where the similarity of two sets is surely below the limit."""
    apart = reduce(lambda x, y: x + y, [F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_BITS // 64)])
    # With u elements in the union, at most (100 - percent) % of them may differ; u = (sizes + difference) / 2.
    return apart * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``(id_column, n_shingles, component_id, kept)`` with one row for
    each input row.  ``component_id`` is the smallest id that can be reached by
    links, ``kept`` marks it.  Null and empty texts have no shingles and are
    linked with nothing.  Rows with the same id count as one document; a row
    with a null id is kept and linked with nothing.  Other columns are ignored.
    """
    kind = type_of(docs, id_column)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, size long, sum1 long, sum2 long, parity array<long>, keys array<long>"
    sketches = keep(texts.mapInArrow(_sketch, schema), "sketches")
    whole = sketches.where("size > 0 AND id IS NOT NULL")

    same = ["size", "sum1", "sum2"]
    copies = keep(whole.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    nodes = whole.join(copies, same, "left").where("first IS NULL OR id = first").select("id", "size", "parity", "keys")

    indexed = nodes.select("id", F.explode("keys").alias("key"))
    shared = keep(indexed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").drop("last"), "shared-keys")
    members = keep(indexed.join(shared, "key"), "bucket-members")
    known = keep(nodes.drop("keys").join(members.select("id").distinct(), "id", "left_semi"), "bucket-nodes")
    sets = keep(texts.join(known.select("id").hint("shuffle_hash"), "id", "left_semi").mapInArrow(_full_sets, f"id {kind}, elements binary"), "full-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        one, two = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
        return keep(pairs.join(one, "a").join(two, "b").mapInArrow(_similar(percent), f"a {kind}, b {kind}"), "links")

    def near(pairs: DataFrame) -> DataFrame:
        """Drop pairs that the parity bound rules out."""
        one, two = known.alias("a"), known.alias("b")
        return pairs.join(one, F.col("one") == F.col("a.id")).join(two, (F.col("two") == F.col("b.id")) & _may_be_similar(percent)).select(F.col("one").alias("a"), F.col("two").alias("b"))

    stars = members.where("id != first").select(F.col("first").alias("one"), F.col("id").alias("two")).distinct()
    links = confirmed(near(stars))
    groups = keep(components(links), "groups")

    placed = members.select("id", "key").join(groups, "id", "left").select("id", "key", F.coalesce("component", "id").alias("part"))
    open_keys = keep(placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("key"), "open-keys")
    rest = keep(placed.join(open_keys, "key", "left_semi").join(known, "id"), "open-members")
    a, b = rest.alias("a"), rest.alias("b")
    across = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") < F.col("b.part")) & _may_be_similar(percent))
    more = confirmed(across.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
    if not more.isEmpty():
        groups = keep(components(links.union(more)), "groups")

    found = sketches.select("id", *same).join(copies, same, "left").select("id", "size", F.coalesce("first", "id").alias("node"))
    placed = found.join(groups.toDF("node", "component"), "node", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "node").alias("component_id")
    )
    return placed.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables, "documents"))
