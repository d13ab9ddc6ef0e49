"""Joins that stay balanced when one key carries a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of a sample of the big side.
HOT_SHARE = 0.001
# Upper bound on hot keys handled separately; beyond it the adaptive
# planner's skew-join handling remains.
MAX_HOT_KEYS = 1000
# Join partitions a hot key's rows are spread over.
SALTS = 64


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 17) -> list:
    """Keys holding at least ``HOT_SHARE`` of a random sample of ``df``.

    Only the sampled key counts are aggregated; at most ``MAX_HOT_KEYS`` keys
    come back to the driver.
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return []
    floor = max(3, int(total * HOT_SHARE))
    rows = counts.where(F.col("count") >= floor).orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    return [r[key] for r in rows if r[key] is not None]


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                fraction: float = 0.01, salts: int = SALTS, hot: list | None = None) -> DataFrame:
    """Join a large table to a lookup keyed by ``key``, salting hot keys.

    Rows of the big side whose key is hot get a salt from a hash of the row
    (0 to ``salts`` - 1), and the lookup rows of hot keys are repeated once
    per salt, so a hot key's rows spread over ``salts`` join partitions
    instead of one.  Cold keys keep salt 0 and join as usual.  One scan of
    each side; the result equals ``big.join(lookup, key, how)`` for ``how``
    in left/inner.  Only the (at most ``MAX_HOT_KEYS``) hot keys come to the
    driver; the repeated lookup rows number at most ``salts`` per hot lookup
    row.  ``hot`` passes keys found elsewhere (say, on a cheaper upstream
    table) instead of sampling ``big``.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    if hot is None:
        hot = hot_keys(big, key, fraction)
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    salted_big = big.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))).otherwise(0).cast("int"),
    )
    spread = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.withColumn("_salt", F.explode(spread))
    return salted_big.join(salted_lookup, [key, "_salt"], how).drop("_salt")
