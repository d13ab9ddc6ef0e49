"""Mix sources to target weights by weighted fair queueing.

Documents of a source stand in a fixed random order.  A document's virtual
finish time is the number of its source's words up to its end, divided by the
source's target; further passes over the source go on counting.  All sources
reach their targets at about the same virtual time, so sorting all documents by
finish time and cutting at the total budget mixes them in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.store import keep
from strata.session import read_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, passes: int) -> DataFrame:
    """Words to take from each source of ``(source, source_size)``.

    Sources in code-point order, null last, get the weights in turn.  Together
    they get ``share`` of all words.  No target exceeds ``passes`` times its
    source; what is above goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cyclic = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))]
    ranked = sizes.withColumn("weight", cyclic).withColumn("most", F.col("source_size") * F.lit(float(passes)))
    # In the order in which sources fill up, each sees what is left for it and for those after it.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")).alias("target"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, passes: int = 3, seed: int = 7) -> DataFrame:
    """Decide how often each document goes into the mix.

    Returns ``(id_column, size, source_size, target, taken, copies)`` for each row
    of ``docs``: its words, those of its source, the source's target, and what the
    mix takes of the document, at most ``passes`` whole copies.  Null and empty
    texts have size 0 and are never taken.  A null source is a source of its own.
    The result depends on ids and sizes only, so every run gives the same; of
    repeated rows each counts.
    """
    counted = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), counted.alias("size"))
    place = F.xxhash64(F.lit(seed), "id")
    spread = sized.withColumn("place", place).repartitionByRange("source", "place", "id")
    rows = keep(spread.withColumn("part", F.spark_partition_id()), "sized-documents")

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keep(parts.select("source", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset")), "part-offsets")
    targets = keep(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes), "source-targets")

    within = Window.partitionBy("source", "part").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("upto", F.sum("size").over(within)).alias("r")
    same = lambda other: F.col("r.source").eqNullSafe(F.col(f"{other}.source"))
    queued = summed.join(offsets.alias("o"), same("o") & (F.col("r.part") == F.col("o.part"))).join(targets.alias("t"), same("t"))
    queued = keep(queued.select("id", "size", "place", "source_size", "target", (F.col("upto") + F.col("offset")).alias("upto")), "queued-documents")

    finish = lambda turn: (F.col("upto") + turn * F.col("source_size")) / F.col("target")
    turns = queued.where("size > 0 AND target > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    ranged = turns.select(finish(F.col("turn")).alias("finish"), "place", "size").repartitionByRange("finish", "place")
    ranged = keep(ranged.withColumn("part", F.spark_partition_id()), "finish-times")

    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # One row for each partition, not for each document.
    last = None
    for part, size in sorted((r["part"], r["size"]) for r in ranged.groupBy("part").agg(F.sum("size").alias("size")).collect()):
        if size > budget:
            running = F.sum("size").over(Window.partitionBy("part").orderBy("finish", "place").rowsBetween(Window.unboundedPreceding, 0))
            inside = ranged.where(F.col("part") == part).withColumn("running", running).where(F.col("running") > budget)
            last = inside.agg(F.min(F.struct("finish", "place")).alias("cut")).first()["cut"]
            break
        budget -= size
    taken = F.lit(0)
    for turn in range(passes):
        when = finish(F.lit(turn))
        fits = F.lit(True) if last is None else (when < last["finish"]) | ((when == last["finish"]) & (F.col("place") < last["place"]))
        taken = taken + F.when((F.col("size") > 0) & (F.col("target") > 0), fits.cast("int")).otherwise(0)
    result = queued.withColumn("copies", taken)
    return result.select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents at the default weights."""
    return mix(read_table(spark, tables, "documents")).drop("copies")
