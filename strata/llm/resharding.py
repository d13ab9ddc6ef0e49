"""Move a corpus from its old shards to new ones with the fewest bytes moved.

This is a minimum-cost flow from old shard sizes to new capacities: a byte that
stays in its shard costs nothing, a byte that moves costs one.  With these costs
the flow needs no search.  Whatever exceeds a shard's capacity must leave once,
and sending it straight to shards with room reaches that bound.

What flows are blocks: documents with neighbouring text hashes, so equal texts
stay together.  Only blocks that hold a good part of a shard are divided.  The
number of blocks has a fixed bound, so the plan is made on the driver from one
size for each block, whatever the number of documents.

The shards that gain or lose documents are then written anew, each as files of
whole rows in the order of their slots.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.store import keep
from strata.session import read_table, run_dir

BLOCKS_PER_SHARD = 1024
#: A block is divided when it holds more than this part of a shard.
DIVIDE = 8
#: Text in one file of a shard, as far as blocks can be parted.
FILE_BYTES = 128 << 20


def block_transfers(blocks: Sequence[tuple[int, int]], capacities: Sequence[float]) -> list[int]:
    """The new shard of every block ``(old shard, bytes)``.

    Each shard keeps its largest blocks that fit; the rest goes, largest first,
    to the shard with the most room.  Old shards beyond the new ones are emptied.
    """
    room = list(capacities)
    placed = [-1] * len(blocks)
    leaving = []
    for i in sorted(range(len(blocks)), key=lambda i: (-blocks[i][1], i)):
        old, size = blocks[i]
        if old < len(room) and size <= room[old]:
            placed[i] = old
            room[old] -= size
        else:
            leaving.append(i)
    roomiest = [(-free, shard) for shard, free in enumerate(room)]
    heapq.heapify(roomiest)
    for i in leaving:
        free, shard = roomiest[0]
        placed[i] = shard
        heapq.heapreplace(roomiest, (free + blocks[i][1], shard))
    return placed


def _block(text: Column, old_shards: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(BLOCKS_PER_SHARD * old_shards)).cast("int")


def _shard_of(block: Column) -> Column:
    return F.floor(block / BLOCKS_PER_SHARD).cast("int")


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _size(text: Column) -> Column:
    return (F.octet_length(text) + 8).cast("long")


def reshard(docs: DataFrame, shards: int = 24, old_shards: int = 16, id_column: str = "doc_id", text_column: str = "text",
            whole_rows: bool = False) -> DataFrame:
    """Give every document a new shard of nearly equal size and a slot in it.

    The old layout is ``old_shards`` ranges of the text's hash.  A document's
    size is its text in UTF-8 plus eight bytes for the id; a null text has no
    bytes and the checksum of nothing, 0.  Returns ``(id_column, size,
    text_crc32, old_shard, shard, slot)`` with one row for each input row.
    Slots count from 0 without gaps.  Repeated rows are stored repeatedly.  With
    ``whole_rows`` the result has all columns of ``docs`` instead, then ``shard``
    and ``slot``.
    """
    text = _text(text_column)
    carried = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if whole_rows else []
    rows = docs.select(
        *carried, F.col(id_column).alias("id"), _size(text).alias("size"), F.crc32(text).alias("text_crc32"),
        _block(text, old_shards).alias("block"), F.xxhash64(F.lit("place"), id_column).alias("place"),
    )
    if not whole_rows:
        rows = keep(rows, "document-sizes")
    sizes = rows.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # At most one row for each block.
    found = sizes.collect()
    bytes_, count = sum(r["bytes"] for r in found), sum(r["rows"] for r in found)
    most = max(1, bytes_ // (shards * DIVIDE)), max(1, count // (shards * DIVIDE))
    heavy = {r["block"]: max(-(-r["bytes"] // most[0]), -(-r["rows"] // most[1])) for r in found if r["rows"] > 1}
    heavy = [(block, int(parts)) for block, parts in heavy.items() if parts > 1]

    spark = docs.sparkSession
    divided = F.broadcast(spark.createDataFrame(heavy, "block int, parts int"))
    parted = rows.join(divided, "block", "left").withColumn("part", F.coalesce(F.pmod("place", "parts"), F.lit(0)).cast("int")).drop("parts")
    blocks = sorted(parted.groupBy("block", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
    moves = block_transfers([(r["block"] // BLOCKS_PER_SHARD, r["bytes"]) for r in blocks], [bytes_ / shards] * shards)
    filled, written, plan = [0] * shards, [0] * shards, []
    for row, shard in zip(blocks, moves):
        plan.append((row["block"], row["part"], shard, filled[shard], written[shard] // FILE_BYTES))
        filled[shard] += row["rows"]
        written[shard] += row["bytes"]
    target = F.broadcast(spark.createDataFrame(plan, "block int, part int, shard int, first_slot long, file long"))

    located = parted.join(target, ["block", "part"])
    if whole_rows:
        # Slots and files then need only this one shuffle of the texts.
        located = located.repartition("shard", "file")
    order = Window.partitionBy("shard", "file", "block", "part").orderBy("place", "id", "size")
    slot = (F.col("first_slot") + F.col("nth") - 1).alias("slot")
    placed = located.withColumn("nth", F.row_number().over(order))
    if whole_rows:
        own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
        return placed.select(*own, "shard", slot)
    return placed.select(
        F.col("id").alias(id_column), "size", "text_crc32", _shard_of(F.col("block")).alias("old_shard"),
        "shard", slot,
    )


def write_shards(rows: DataFrame, path: str) -> DataFrame:
    """Write whole rows with ``shard`` and ``slot`` as folders ``shard=N`` under ``path``; the stored rows."""
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select([f"`{c}`" for c in rows.columns])


def rewrite_shards(docs: DataFrame | None, placed: DataFrame, path: str, id_column: str = "doc_id") -> list[int]:
    """Write the shards that gained or lost documents, as folders ``shard=N`` under ``path``.

    Returns their numbers.  The files of other shards stay valid as they are.
    ``docs`` needs unique ids; it is None if ``placed`` holds whole rows.
    """
    moved = placed.where("old_shard != shard").select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
    affected = sorted(r["shard"] for r in moved.collect())
    rows = placed.where(F.col("shard").isin(affected))
    if docs is not None:
        rows = docs.drop("shard", "slot").join(rows.select(id_column, "shard", "slot"), id_column).repartition("shard", F.floor(F.col("slot") / 100_000))
    write_shards(rows, path)
    return affected


def document_shards(spark: SparkSession, tables: str, shards: int = 24, old_shards: int = 16) -> DataFrame:
    """All documents, moved from 16 shards to 24 of equal size; the figures are those of the stored rows."""
    text = _text("text")
    docs = read_table(spark, tables, "documents").withColumn("old_shard", _shard_of(_block(text, old_shards)))
    placed = reshard(docs, shards, old_shards, whole_rows=True)
    path = run_dir(spark, "document-shards")
    rewritten = rewrite_shards(None, placed, path)
    stored = spark.read.schema(placed.schema).parquet(path)
    if len(rewritten) < shards:
        # Documents of the other shards stay where they are.
        stored = stored.unionByName(placed.where(~F.col("shard").isin(rewritten)))
    return stored.select(
        "doc_id", _size(text).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
