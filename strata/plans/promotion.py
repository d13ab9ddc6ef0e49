"""Promoting challengers in the model registry, and taking promotions back.

Aliases are rows ``(model, alias, version)`` here: giving an alias to a version takes
it from the one that had it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import registry, serving
from strata.plans.sql import typed
from strata.session import materialize, read_table
from strata.sources.tables import Lake

ALIAS = ["model", "alias"]


def _named(aliases: DataFrame, alias: str, given: str | None = None) -> DataFrame:
    """The versions with an alias, as rows that give them another."""
    return aliases.where(F.col("alias") == alias).select("model", F.lit(given or alias).alias("alias"), "version")


def _give(aliases: DataFrame, given: DataFrame) -> DataFrame:
    return aliases.join(given.select(ALIAS), ALIAS, "left_anti").unionByName(given)


def promote(aliases: DataFrame, models: DataFrame) -> DataFrame:
    """Aliases after the challengers of ``models`` became champions; the old champions are kept ready."""
    chosen = _named(aliases, "challenger", "champion").join(models.select("model"), "model", "left_semi")
    old = _named(aliases, "champion", "previous_champion").join(chosen, "model", "left_semi")
    over = chosen.select("model", F.lit("challenger").alias("alias"))
    return _give(aliases.join(over, ALIAS, "left_anti"), old.unionByName(chosen.select("model", "alias", "version")))


def roll_back(aliases: DataFrame, models: DataFrame) -> DataFrame:
    """Aliases after the previous champions of ``models`` came back; a model without one stays as it is."""
    back = _named(aliases, "previous_champion", "champion").join(models.select("model"), "model", "left_semi")
    lost = _named(aliases, "champion", "rolled_back").join(back, ["model", "version"], "left_anti").join(back, "model", "left_semi")
    return _give(aliases, back.unionByName(lost.select("model", "alias", "version")))


def _lists(aliases: DataFrame, name: str) -> DataFrame:
    return aliases.groupBy("model", "version").agg(F.array_sort(F.collect_set("alias")).alias(name))


def winning_challengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Models whose challenger meets the release bar and beats the champion on the same live requests."""
    better = serving.champion_challenger_compare(spark, sf_dir).where("decision = 'promote'")
    return registry.promotion_gate(spark, sf_dir).where("passes").join(better, "model", "left_semi").select("model")


def promoted_registry(versions: DataFrame, models: DataFrame, clock: Column | None = None) -> DataFrame:
    """The registry after the promotions, with ``promoted`` and ``aliases_if_rolled_back``.

    A promoted version's description says when it was promoted and which version it replaced.
    """
    before = registry.aliases(versions).select("model", "alias", "version").distinct()
    after = materialize(promote(before, models))
    chosen = _named(before, "challenger").join(models, "model", "left_semi").select("model", "version", F.lit(True).alias("won"))
    old = _named(before, "champion").select("model", F.col("version").alias("replaced"))
    back = roll_back(after, chosen)
    rows = registry.versions(versions).drop("aliases").join(chosen, ["model", "version"], "left").join(old, "model", "left")
    rows = rows.join(_lists(after, "aliases"), ["model", "version"], "left").join(_lists(back, "aliases_if_rolled_back"), ["model", "version"], "left")
    at = F.date_format(clock if clock is not None else F.current_timestamp(), "yyyy-MM-dd HH:mm")
    note = F.concat_ws(", ", F.concat(F.lit("Promoted "), at), F.concat(F.lit("replacing version "), F.col("replaced").cast("string")))
    none = F.array().cast("array<string>")
    return rows.select(
        *[c for c in versions.columns if c not in ("aliases", "description")],
        F.when(F.col("won"), F.concat_ws(". ", F.nullif("description", F.lit("")), note)).otherwise(F.col("description")).alias("description"),
        F.coalesce("aliases", none).alias("aliases"), F.coalesce("won", F.lit(False)).alias("promoted"),
        F.coalesce("aliases_if_rolled_back", none).alias("aliases_if_rolled_back"),
    )


def promote_challengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote every winning challenger, write the changed registry and return what became of each version."""
    lake = Lake.for_job(spark, "model_registry")
    lake.overwrite(promoted_registry(read_table(spark, sf_dir, "model_versions"), materialize(winning_challengers(spark, sf_dir))), "model_versions")
    return lake.read("model_versions").select("model", "version", "promoted", "aliases", "aliases_if_rolled_back")


def take_back_promotions(spark: SparkSession, lake: Lake) -> None:
    """Give the promoted models of the stored registry back to their previous champions."""
    stored = lake.read("model_versions")
    after = roll_back(registry.aliases(stored).select("model", "alias", "version").distinct(), stored.where("promoted").select("model").distinct())
    rows = stored.drop("aliases").join(_lists(after, "aliases"), ["model", "version"], "left")
    lake.overwrite(rows.withColumns({"aliases": F.coalesce("aliases", F.array().cast("array<string>")), "promoted": F.lit(False)}).select(stored.columns), "model_versions")


# ---------------------------------------------------------------------------
# The same question in plain SQL (DuckDB dialect), used to check the job.

PROMOTED_SQL = typed(f"""
WITH mv AS (SELECT DISTINCT ON (model, version) * FROM model_versions),
a AS (SELECT DISTINCT model, version, unnest(aliases) AS alias FROM mv),
w AS (SELECT g.model, g.challenger_version AS new, (SELECT min(version) FROM a WHERE a.model = g.model AND alias = 'champion') AS old
      FROM ({registry.PROMOTION_SQL}) g
      WHERE g.passes AND g.model IN (SELECT model FROM ({serving.COMPARE_SQL}) WHERE decision = 'promote')),
p AS (SELECT a.* FROM a LEFT JOIN w USING (model)
      WHERE w.model IS NULL OR NOT (alias IN ('champion', 'challenger') OR (alias = 'previous_champion' AND old IS NOT NULL))
      UNION SELECT model, new, 'champion' FROM w UNION SELECT model, old, 'previous_champion' FROM w WHERE old IS NOT NULL),
k AS (SELECT w.model, new, p.version AS prev FROM w JOIN p ON p.model = w.model AND alias = 'previous_champion'),
b AS (SELECT p.* FROM p LEFT JOIN k USING (model) WHERE k.model IS NULL OR alias NOT IN ('champion', 'rolled_back')
      UNION SELECT model, prev, 'champion' FROM k UNION SELECT model, new, 'rolled_back' FROM k)
SELECT model, version, EXISTS (SELECT 1 FROM w WHERE w.model = mv.model AND w.new = mv.version),
  coalesce((SELECT list_sort(list(alias)) FROM p WHERE p.model = mv.model AND p.version = mv.version), CAST([] AS VARCHAR[])),
  coalesce((SELECT list_sort(list(alias)) FROM b WHERE b.model = mv.model AND b.version = mv.version), CAST([] AS VARCHAR[]))
FROM mv
""", "model string, version int, promoted boolean, aliases array<string>, aliases_if_rolled_back array<string>")
