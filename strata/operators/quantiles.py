"""Exact quantiles that never gather a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, which fails when one group holds a large share of the data.
``exact_percentile`` takes a narrow value bracket around the wanted rank from a
sketch, counts the distinct values inside it, and finds the rank by running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.drift import running_sums
from strata.session import materialize

ACCURACY = 20000
#: Half the bracket's width in units of the sketch's largest rank error.
MARGIN = 4


def bracket_aggs(value, q: float) -> list:
    """Aggregates ``_k`` (non-NULL count) and ``_b`` (a value bracket around
    the q-quantile from a sketch), to add to any ``groupBy`` over the data.

    In groups of few values a bracket of ranks may miss the interpolated
    position, so there it is NULL and takes in everything."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    ends = [F.lit(max(0.0, q - MARGIN / ACCURACY)), F.lit(min(1.0, q + MARGIN / ACCURACY))]
    bracket = F.when(F.count(v) > 2 * ACCURACY, F.percentile_approx(v, F.array(*ends), ACCURACY))
    return [F.count(v).alias("_k"), bracket.alias("_b")]


def resolve_percentile(vals: DataFrame, bounds: DataFrame, by: Sequence[str], q: float,
                       alias: str) -> DataFrame:
    """Exact q-quantiles from ``vals`` ``(by..., _v)`` and per-group
    ``bounds`` ``(by..., _k, _b)``.  Values below the bracket count at its lower
    end, those above it not at all."""
    by = list(by)
    near = vals.join(bounds.select(*by, "_k", "_b"), by).where(F.col("_b").isNull() | (F.col("_v") <= F.col("_b")[1]))
    counts = near.groupBy(*by, "_k", F.greatest("_v", F.col("_b")[0]).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    pos = F.lit(q) * (F.col("_k") - 1)
    at = lambda rank: F.min(F.when(F.col("cum__n") > rank, F.col("_v")))
    ends = running_sums(counts, by, "_v", ["_n"]).groupBy(*by, "_k").agg(at(F.floor(pos)).alias("_low"), at(F.ceil(pos)).alias("_high"))
    return ends.select(*by, (F.col("_low") + (pos - F.floor(pos)) * (F.col("_high") - F.col("_low"))).alias(alias))


def exact_percentile(df: DataFrame, by: Sequence[str], value: str, q: float,
                     alias: str = "percentile") -> DataFrame:
    """``(by..., alias)``: the q-quantile with linear interpolation between
    closest ranks (position q * (k - 1) of the sorted non-NULL values),
    identical to ``percentile`` and NumPy's default."""
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    bounds = materialize(vals.groupBy(*by).agg(*bracket_aggs("_v", q)))
    return resolve_percentile(vals, bounds, by, q, alias)
