"""Where served models err: accuracy by ranges of the features they were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.drift import running_sums
from strata.plans import serving
from strata.plans.sql import typed
from strata.session import read_table

RANGES = 10


def _values(samples: DataFrame, features: list[str]) -> DataFrame:
    """``(sample_id, feature, value)``; NaN counts as missing."""
    value = lambda name: F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), value(name).alias("value")) for name in features])
    return samples.dropDuplicates(["sample_id"]).select("sample_id", "source", F.inline(pairs))


def range_cuts(values: DataFrame, ranges: int = RANGES) -> dict[str, list[float]]:
    """For each feature the smallest values that 1/ranges, 2/ranges, ... of all values do not exceed."""
    counts = values.where("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias("n"))
    sums = running_sums(counts, ["feature"], "value", ["n"])
    total = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    reached = lambda k: F.min(F.when(F.col("cum_n") * ranges >= F.col("total") * k, F.col("value")))
    cuts = sums.join(total, "feature").groupBy("feature").agg(F.array(*[reached(k) for k in range(1, ranges)]).alias("cuts"))
    return {r["feature"]: r["cuts"] for r in cuts.collect()}


def accuracy_by_range(scored: DataFrame, samples: DataFrame, features: list[str]) -> DataFrame:
    """Accuracy of each model version for every range of every feature, next to its overall accuracy.

    A value equal to a cut belongs to the lower range; range 0 has requests whose
    sample or value is missing.  Requests are counted by sample first, so one that is
    scored again and again joins as one row.
    """
    values = _values(samples, features)
    cuts = range_cuts(values.where("source = 'train'"))
    empty = F.array().cast("array<double>")
    table = F.coalesce(*[F.when(F.col("feature") == name, F.array(*map(F.lit, found))) for name, found in cuts.items()], empty)
    number = F.when(F.col("value").isNull(), 0).otherwise(1 + F.size(F.filter(table, lambda cut: cut < F.col("value"))))
    ranges = values.select("sample_id", F.struct("feature", number.alias("feature_range")).alias("r")).groupBy("sample_id").agg(F.collect_list("r").alias("ranges"))

    right = F.count_if(F.col("prediction") == F.col("label")).alias("right")
    counts = scored.groupBy("model", "version", "sample_id").agg(F.count("*").alias("n"), right)
    missing = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(0).alias("feature_range")) for name in features])
    found = counts.join(ranges, "sample_id", "left").select("model", "version", "n", "right", F.inline(F.coalesce("ranges", missing)))
    found = found.groupBy("model", "version", "feature", "feature_range").agg(F.sum("n").alias("requests"), F.sum("right").alias("right"))
    overall = counts.groupBy("model", "version").agg((F.sum("right") / F.sum("n")).alias("overall"))
    accuracy = F.col("right") / F.col("requests")
    return found.join(overall, ["model", "version"]).select(
        "model", "version", "feature", "feature_range", "requests", accuracy.alias("accuracy"), (accuracy - F.col("overall")).alias("accuracy_gap")
    )


def accuracy_by_feature_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy of served models in ten ranges of every feature."""
    return accuracy_by_range(serving.scored(read_table(spark, sf_dir, "prediction_log")), read_table(spark, sf_dir, "wine_samples"), serving.FEATURES)


# ---------------------------------------------------------------------------
# The same question in plain SQL (DuckDB dialect), used to check the job.

_LONG = f"""
SELECT sample_id, source, feature, CASE WHEN NOT isnan(value) THEN value END AS value
FROM (SELECT DISTINCT ON (sample_id) * FROM wine_samples) UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(serving.FEATURES)}))
"""
ACCURACY_BY_RANGE_SQL = typed(f"""
WITH v AS ({_LONG}),
c AS (SELECT feature, unnest([{', '.join(f'quantile_disc(value, {k / RANGES})' for k in range(1, RANGES))}]) AS cut
      FROM v WHERE source = 'train' AND value IS NOT NULL GROUP BY feature),
f AS (SELECT unnest({serving.FEATURES}) AS feature),
s AS (SELECT model, version, sample_id, prediction = label AS ok FROM ({serving.OK_SQL})),
r AS (SELECT sample_id, feature, CASE WHEN value IS NULL THEN 0 ELSE 1 + (SELECT count(*) FROM c WHERE c.feature = v.feature AND cut < value) END AS rng FROM v),
o AS (SELECT model, version, avg(ok::INT) AS overall FROM s GROUP BY ALL)
SELECT model, version, f.feature, coalesce(rng, 0), count(*), avg(ok::INT), avg(ok::INT) - any_value(overall)
FROM s CROSS JOIN f LEFT JOIN r ON r.sample_id = s.sample_id AND r.feature = f.feature JOIN o USING (model, version)
GROUP BY ALL
""", "model string, version int, feature string, feature_range int, requests bigint, accuracy double, accuracy_gap double")
