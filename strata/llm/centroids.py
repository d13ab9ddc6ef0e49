"""Centroid clustering of embeddings in whole numbers, by SQL expressions.

Components are scaled and floored to integers, so every sum is exact and a run
gives the same clusters on any number of machines.  A round compares each vector
with the centroids, which are constants of the plan, and adds up the components of
every cluster's vectors; those sums, one row for each cluster, are all that leaves
the executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.store import keep
from strata.session import read_table


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``(id, v)`` with ``v`` the floored multiples of ``scale``; only full, finite vectors stay."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("x")).where(F.size("x") == dimensions).where(~F.exists("x", broken))
    return usable.select("id", F.transform("x", lambda x: F.floor(x * scale)).alias("v"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> list[tuple[int, ...]]:
    """The vectors with the smallest hashes of seed and id; rows that share an id are ordered by content."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [tuple(r["v"]) for r in whole.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()]


def _constant(values: Sequence[object], kind: str = "bigint") -> str:
    """An array that the planner folds into a constant."""
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<{kind}>)"


def nearest(vector: str, centroids: Sequence[tuple[int, ...]]) -> Column:
    """``(distance, cluster)`` of the closest centroid; of equally close ones, the first."""
    distance = "aggregate(zip_with({0}, {1}, (a, b) -> (a - b) * (a - b)), 0L, (total, square) -> total + square)"
    found = (f"struct({distance.format(vector, _constant(c))} AS distance, {k} AS cluster)" for k, c in enumerate(centroids))
    return F.expr(f"array_min(array({', '.join(found)}))")


def move_centroids(whole: DataFrame, centroids: Sequence[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Each centroid becomes the floored mean of the vectors closest to it; one without vectors stays."""
    sums = [F.expr(f"sum(get(v, {i}))") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for cluster, count, *totals in whole.groupBy(nearest("v", centroids)["cluster"].alias("cluster")).agg(F.count("*"), *sums).collect():
        moved[cluster] = tuple(total // count for total in totals)
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster vectors around centroids that move ``rounds`` times.

    Returns ``(id_column, cluster, distance, cluster_inertia, inertia,
    centroid_sha256)`` for each vector with ``dimensions`` finite components; null
    vectors and those of another length or with a null or non-finite component are
    left out.  Distances are squared.  Repeated rows count each time.  With fewer
    vectors than ``clusters`` each starts a cluster of its own, and an empty table
    gives an empty result.  Components so large that a squared distance passes 64
    bits stop the run with an overflow error.
    """
    whole = keep(whole_vectors(vectors, id_column, vector_column, dimensions, scale), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed) or [(0,) * dimensions]
    for _ in range(rounds):
        centroids = move_centroids(whole, centroids)
    found = keep(whole.select("id", nearest("v", centroids).alias("near")).select("id", "near.cluster", "near.distance"), "clusters")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.expr(f"get({_constant(values, kind)}, cluster)")
    return found.select(
        F.col("id").alias(id_column), "cluster", "distance",
        of_cluster([inertia.get(k, 0) for k in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in 16 clusters, for sampling a corpus evenly over its topics."""
    return cluster_vectors(read_table(spark, tables, "embeddings"))
