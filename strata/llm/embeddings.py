"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

A vector's bucket in a table is the signs of its products with some random
directions.  Bits and tables follow from the number of vectors and from the part
of the pairs at the limit that may be missed.  Vectors of one bucket are compared
by matrix products in blocks of bounded size, so that a bucket with a third of
all vectors is spread over many tasks.

A pair counts in the first table in which it shares a bucket, hence once.  Tasks
return link counts and, for the components, one link for each vector, never all
pairs.  Equal vectors are one node with a multiplicity.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.store import keep, type_of
from strata.session import read_table

BLOCK = 256
_GROUP = ["label", "dim", "table", "code", "one", "two"]


def hashing_plan(vectors: int, cosine: float, missed: float = 1e-4) -> tuple[int, int]:
    """Bits of a bucket number and tables, so that a pair at the limit is missed in at most ``missed`` of all cases."""
    bits = max(4, min(24, math.ceil(math.log2(max(1, vectors) / 1000))))
    alike = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - alike))


@functools.lru_cache(maxsize=8)
def _directions(dim: int, bits: int, tables: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((dim, bits * tables))


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components end to end, and each vector's length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), column.value_lengths().to_numpy(zero_copy_only=False)


def _buckets(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(bits)
        for batch in batches:
            flat, lengths = _rows(batch.column(1))
            starts = np.cumsum(lengths) - lengths
            codes = np.zeros((len(lengths), tables), dtype=np.int32)
            for dim in np.unique(lengths):
                which = np.flatnonzero(lengths == dim)
                signs = flat[starts[which][:, None] + np.arange(dim)] @ _directions(int(dim), bits, tables) > 0
                codes[which] = signs.reshape(len(which), tables, bits) @ powers
            offsets = pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(codes.reshape(-1)))], names=["id", "codes"])

    return run


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it reaches by the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_block(rows: pa.Table, cosine: float) -> pa.RecordBatch | None:
    table, one, two = (rows.column(c)[0].as_py() for c in ("table", "one", "two"))
    flat, lengths = _rows(rows.column("vector").combine_chunks())
    vectors = flat.reshape(len(lengths), -1)
    vectors = vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)
    block = rows.column("block").to_numpy()
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= cosine)
    a, b = left[a], right[b]
    if one == two:
        a, b = a[a < b], b[a < b]
    codes = rows.column("codes").combine_chunks().flatten().to_numpy().reshape(len(lengths), -1)
    fresh = np.ones(len(a), dtype=bool)
    for earlier in range(table):
        fresh &= codes[a, earlier] != codes[b, earlier]
    a, b = a[fresh], b[fresh]
    if not len(a):
        return None
    copies = rows.column("copies").to_numpy()
    links = np.bincount(a, copies[b], len(lengths)) + np.bincount(b, copies[a], len(lengths))
    root = _spanning(len(lengths), a, b)
    linked = np.flatnonzero(links)
    ids = rows.column("id").combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked])), pa.array(links[linked].astype(np.int64))], names=["id", "near", "links"])


def _link_blocks(cosine: float):
    """Compare block by block; the rows of a block follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        key = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            keys = list(zip(*(batch.column(c).to_pylist() for c in _GROUP)))
            cuts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if keys[start] != key and waiting:
                    if found := _link_block(pa.concat_tables(waiting), cosine):
                        yield found
                    waiting = []
                key = keys[start]
                waiting.append(rows.slice(start, stop - start))
        if waiting and (found := _link_block(pa.concat_tables(waiting), cosine)):
            yield found

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns ``(id_column, n_links, component_id, kept)`` for each row: how many
    other vectors it is linked with, and the smallest id it reaches.  A vector
    that is null, empty, zero or holds a null or non-finite component, or whose
    label or id is null, is linked with nothing; so are vectors of different
    lengths.  Equal vectors are links, repeated rows included.
    """
    kind = type_of(vectors, id_column)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable & F.col("id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    marked = rows.withColumn("usable", usable).withColumn("sum1", F.xxhash64("vector")).withColumn("sum2", F.xxhash64(F.lit(1), "vector"))
    same = ["label", "sum1", "sum2"]
    rows = keep(marked, "vectors")
    nodes = keep(rows.where("usable").groupBy(*same).agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    several = rows.where("usable").join(nodes, same).where("id = node").dropDuplicates(["id", "label"]).select("id", "label", "copies", F.size("vector").alias("dim"), "vector")
    single = keep(several, "distinct-vectors")

    bits, tables = hashing_plan(single.count(), cosine)
    coded = keep(single.select("id", "vector").mapInArrow(_buckets(bits, tables), f"id {kind}, codes array<int>"), "vector-codes")
    placed = coded.join(single.select("id", "label", "dim"), "id").select("id", "label", "dim", "codes", F.posexplode("codes").alias("table", "code"))
    bucket = ["label", "dim", "table", "code"]
    sizes = keep(placed.groupBy(*bucket).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")), "bucket-sizes")
    members = placed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("id", "table"), "blocks").cast("int"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = paired.select("id", *bucket, "codes", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    full = blocks.join(single.select("id", "copies", "vector"), "id").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    links = keep(full.mapInArrow(_link_blocks(cosine), f"id {kind}, near {kind}, links long"), "vector-links")

    groups = keep(components(links.select("id", "near")).toDF("node", "component"), "vector-groups")
    counts = keep(links.groupBy("id").agg(F.sum("links").alias("links")).toDF("node", "links"), "link-counts")
    known = keep(nodes.join(groups, "node", "left").join(counts, "node", "left"), "linked-nodes")
    found = rows.drop("vector").withColumn("label", F.when(F.col("usable"), F.col("label"))).join(known, same, "left")
    result = found.select(
        F.col("id").alias(id_column), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, tables, "embeddings"))
