"""Named data-quality rules ("expectations").

A rule is ``(name, constraint)`` where the constraint is a SQL boolean
expression.  Rules never drop rows: they are counted.  A rule passes on a
row only when it evaluates to true; false and NULL are failures, so
``passed + failed`` always equals the row count.

Counting rides on the write that materialises a table (``DataFrame.observe``),
so checking rules costs no extra scan.  For a stand-alone report the same
counts come from one aggregate over the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


def holds(constraint: str) -> Column:
    """True only where the constraint is true (NULL counts as failing)."""
    return F.coalesce(F.expr(constraint), F.lit(False))


def _check_names(rules: Mapping[str, str] | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    items = list(rules.items()) if isinstance(rules, Mapping) else [tuple(r) for r in rules]
    names = [n for n, _ in items]
    if len(set(names)) != len(names):
        raise ValueError(f"rule names must be unique: {names}")
    return items


def rule_counts(df: DataFrame, rules: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """One aggregate pass: ``(rule, passed, failed)`` per rule."""
    items = _check_names(rules)
    spark = df.sparkSession
    if not items:
        return spark.createDataFrame([], RULE_REPORT_SCHEMA)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(holds(sql)).alias(f"_p{i}") for i, (_, sql) in enumerate(items)]
    totals = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(f"_p{i}").alias("passed"))
                for i, (name, _) in enumerate(items)
            ]
        )
    ).alias("r")
    return totals.select("_rows", stack).select(
        F.col("r.rule").alias("rule"),
        F.col("r.passed").cast("bigint").alias("passed"),
        (F.col("_rows") - F.col("r.passed")).cast("bigint").alias("failed"),
    )


class RuleObserver:
    """Counts rule results while the DataFrame is being written.

    ``df = obs.attach(df)`` returns a DataFrame that counts as a side effect of
    whatever action runs it (typically the table write); ``obs.report()`` then
    returns the counts without touching the data again.
    """

    def __init__(self, name: str, rules: Mapping[str, str] | Sequence[tuple[str, str]]):
        self.name = name
        self.rules = _check_names(rules)
        self._obs = Observation(name)

    def attach(self, df: DataFrame) -> DataFrame:
        exprs = [F.count(F.lit(1)).alias("_rows")]
        exprs += [F.count_if(holds(sql)).alias(f"_p{i}") for i, (_, sql) in enumerate(self.rules)]
        return df.observe(self._obs, *exprs)

    def counts(self) -> list[tuple[str, int, int]]:
        got = self._obs.get
        rows = int(got["_rows"])
        return [
            (name, int(got[f"_p{i}"]), rows - int(got[f"_p{i}"]))
            for i, (name, _) in enumerate(self.rules)
        ]


def rule_set_frame(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "name string, constraint string, tag string")


def counts_by_tag(df: DataFrame, rule_set: DataFrame) -> DataFrame:
    """``(tag, rule, passed, failed)`` for every tag of the rule set, in one pass.

    Each distinct rule is evaluated once over ``df``; the tag mapping is then a
    join with the (small) rule table.
    """
    rows = rule_set.select("name", "constraint").distinct().collect()
    rules = _check_names([(r["name"], r["constraint"]) for r in rows])
    counts = rule_counts(df, rules)
    return (
        rule_set.select("tag", F.col("name").alias("rule"))
        .join(counts, "rule")
        .select("tag", "rule", "passed", "failed")
    )


def failed_rules(rules: Sequence[tuple[str, str]]) -> Column:
    """Array of the names of the rules a row fails, in the order given."""
    return F.array_compact(
        F.array(*[F.when(~holds(sql), F.lit(name)) for name, sql in rules])
    )
