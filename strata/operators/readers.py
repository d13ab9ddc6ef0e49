"""Views of protected tables whose rows and masks follow the reader's current groups.

A view is stored as SQL text and planned anew at every read.  Memberships,
entitlements and policies' readers are looked up in that plan, so a reader who
is removed from a group loses its rows at the next read, without republishing.
Readers are matched by name; a reader who is not in ``principals`` has no groups.
A view is made for one reader, or for ``WHOEVER_READS``: then all readers share it, and
each read finds out who is reading.

Tables are named as SQL relations: a catalog table, or ``parquet_relation(path)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import register_sql_function
from strata.operators.access import FULL_ACCESS_GROUP
from strata.session import materialize

MASK_EMAIL = "mask_email"
HIDE = "hide_value"
LISTED_STATE = "listed_state"
ENTITLED_STATE = "entitled_state"
#: The session's user, whom Spark looks up anew at every read of a view.
WHOEVER_READS = None


def parquet_relation(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def text_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _reader_name(reader: str | None) -> str:
    return "current_user()" if reader is WHOEVER_READS else text_literal(reader)


@contextmanager
def reading_as(spark: SparkSession, reader: str) -> Iterator[None]:
    """Run reads on behalf of ``reader``, for trusted services that know who asks.

    Sets the name that Spark's own servers set when a user logs in.  It holds for
    queries that this thread runs inside the block.
    """
    user = spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    before = user.get()
    user.set(reader)
    try:
        yield
    finally:
        user.set(before)


def _listed(column: str, values: Iterable[str]) -> str:
    return f"coalesce({column} IN ({', '.join(map(text_literal, values))}), false)"


def member(principals: str, reader: str | None, groups: Sequence[str] = (FULL_ACCESS_GROUP,), unknown: bool = False) -> str:
    """SQL condition: the reader is in one of ``groups``; ``unknown`` for a reader who is not in ``principals``."""
    found = f"SELECT bool_or(coalesce(exists(groups, g -> {_listed('g', groups)}), false)) FROM {principals} WHERE principal = {_reader_name(reader)}"
    return f"coalesce(({found}), {str(unknown).lower()})"


def listed_rows(column: str, allowed: Sequence[str]) -> str:
    """SQL condition: the value is exactly one of ``allowed``; NULL never is."""
    return _listed(column, allowed)


def entitled_rows(column: str, entitlements: str, principals: str, reader: str | None) -> str:
    """SQL condition: one of the reader's groups is entitled to the value.

    Repeated entitlements never repeat a row, and NULL matches nothing.
    """
    groups = f"SELECT explode(groups) FROM {principals} WHERE principal = {_reader_name(reader)}"
    return f"{column} IN (SELECT explode(states) FROM {entitlements} WHERE group_name IN ({groups}))"


def masked_email(address: str) -> str:
    """SQL for an address with what stands before the '@' hidden."""
    return f"CASE WHEN instr({address}, '@') > 0 THEN concat('***@', get(split({address}, '@', -1), 1)) END"


def register_masks(spark: SparkSession) -> None:
    """Name the masks that views use: ``mask_email`` hides what stands before the
    '@', and ``hide_value`` shows NULL."""
    register_sql_function(spark, HIDE, "value STRING", "STRING", "CAST(NULL AS STRING)")
    register_sql_function(spark, MASK_EMAIL, "address STRING", "STRING", masked_email("address"))


def register_state_filters(spark: SparkSession, listed: Sequence[str], entitlements: str, principals: str) -> None:
    """Name the row filters on states: ``listed_state(state)`` for a fixed list, and
    ``entitled_state(state, reader)`` for what the reader's groups are entitled to."""
    register_sql_function(spark, LISTED_STATE, "state STRING", "BOOLEAN", listed_rows("state", listed))
    register_sql_function(
        spark, ENTITLED_STATE, "state STRING, reader STRING", "BOOLEAN",
        f"state IN (SELECT granted FROM (SELECT principal, explode(groups) AS member_of FROM {principals}) "
        f"JOIN (SELECT group_name, explode(states) AS granted FROM {entitlements}) ON member_of = group_name "
        "WHERE principal = reader)",
    )


def publish_view(spark: SparkSession, view: str, table: str, conditions: Sequence[str] = (), masks: Mapping[str, str] | None = None, lasting: bool = False) -> DataFrame:
    """Publish ``table`` as ``view``: rows that meet all conditions, with masked columns.

    Conditions see clear values.  A predicate on the view sees masked ones.  A
    ``lasting`` view belongs to the catalog and serves all its sessions.
    """
    masks = masks or {}
    columns = ", ".join(f"{masks[c]} AS `{c}`" if c in masks else f"`{c}`" for c in spark.sql(f"SELECT * FROM {table}").columns)
    where = " AND ".join(f"({c})" for c in conditions) or "true"
    spark.sql(f"CREATE OR REPLACE {'' if lasting else 'TEMPORARY'} VIEW {view} AS SELECT {columns} FROM {table} WHERE {where}")
    return spark.table(view)


@dataclass(frozen=True)
class Policy:
    """A row filter or a column mask for every table in ``scope`` that carries a tag.

    ``scope`` names a catalog, schema or table.  The table's effective tag
    ``tag[0]`` must equal ``tag[1]``.  ``row_filter`` is an SQL condition.  ``mask``
    names an SQL function of one argument, for columns tagged ``mask_tag``.
    ``readers`` and ``exempt`` list readers or groups: no ``readers`` means everybody,
    and who is exempt is never covered.  An unknown reader is always covered.
    """

    name: str
    scope: str
    tag: tuple[str, str]
    row_filter: str | None = None
    mask: str | None = None
    mask_tag: str | None = None
    readers: tuple[str, ...] = ()
    exempt: tuple[str, ...] = ()

    def covers(self, principals: str, reader: str) -> str:
        """SQL condition: the policy holds for the reader."""
        if reader in self.exempt:
            return "false"
        everybody = not self.readers or reader in self.readers
        covered = "true" if everybody else member(principals, reader, self.readers, unknown=True)
        return f"({covered} AND NOT {member(principals, reader, self.exempt)})" if self.exempt else covered

    def holds(self) -> Column:
        """Whether the policy covers the reader of a ``(principal, groups)`` row."""
        def among(names: tuple[str, ...]) -> Column:
            in_group = F.exists("groups", lambda g: F.coalesce(g.isin(*names), F.lit(False)))
            return F.col("principal").isin(*names) | F.coalesce(in_group, F.lit(False))

        return (among(self.readers) if self.readers else F.lit(True)) & ~among(self.exempt)


def covering(policies: Sequence[Policy], assignments: DataFrame, table: str) -> list[Policy]:
    """The policies whose scope and tag condition fit ``table``.

    A table inherits the tags of its schema and catalog, whether or not it has
    tags itself; the nearest level wins.
    """
    catalog, schema = table.split(".")[0], table.rpartition(".")[0]
    levels = {"CATALOG": catalog, "SCHEMA": schema, "TABLE": table}
    tags: dict[str, set[str]] = {}
    for level, name in levels.items():
        own = assignments.where((F.col("securable_type") == level) & (F.col("securable_name") == name))
        found: dict[str, set[str]] = {}
        for r in own.select("tag_key", "tag_value").distinct().collect():
            found.setdefault(r["tag_key"], set()).add(r["tag_value"])
        tags |= found
    return [p for p in policies if f"{table}.".startswith(f"{p.scope}.") and p.tag[1] in tags.get(p.tag[0], ())]


def masking(active: Sequence[Policy], assignments: DataFrame, table: str) -> dict[str, dict[str, list[Policy]]]:
    """For each column that a policy may mask: the masks, and the policies that ask for each."""
    tagged = assignments.where((F.col("securable_type") == "COLUMN") & (F.col("securable_name") == table))
    wanted: dict[str, dict[str, list[Policy]]] = {}
    for column, key in {(r["column_name"], r["tag_key"]) for r in tagged.select("column_name", "tag_key").collect()}:
        for p in active:
            if p.mask and p.mask_tag == key:
                wanted.setdefault(column, {}).setdefault(p.mask, []).append(p)
    return wanted


def _conflict(column: str, table: str) -> str:
    return f"several masks cover column {column} of {table}"


def publish_with_policies(
    spark: SparkSession, view: str, table: str, table_name: str, policies: Sequence[Policy], assignments: DataFrame, principals: str, reader: str,
) -> DataFrame:
    """Publish ``table`` under every policy that covers ``table_name`` and the reader.

    A row must pass all row filters.  Where two different masks would cover one
    column for one reader, reading that column raises an error.
    """
    active = covering(policies, assignments, table_name)
    conditions = [f"NOT {p.covers(principals, reader)} OR ({p.row_filter})" for p in active if p.row_filter]

    wanted = {
        column: {function: [p.covers(principals, reader) for p in having] for function, having in functions.items()}
        for column, functions in masking(active, assignments, table_name).items()
    }
    masks = {}
    for column, functions in wanted.items():
        holds = {name: f"({' OR '.join(covers)})" for name, covers in functions.items()}
        cases = "".join(f" WHEN {condition} THEN {name}(`{column}`)" for name, condition in sorted(holds.items()))
        if len(holds) > 1:
            several = " + ".join(f"int({condition})" for condition in holds.values())
            cases = f" WHEN {several} > 1 THEN raise_error({text_literal(_conflict(column, table_name))})" + cases
        masks[column] = f"CASE{cases} ELSE `{column}` END"
    return publish_view(spark, view, table, conditions, masks)


def access_per_reader(
    table: DataFrame, table_name: str, column: str, policies: Sequence[Policy], allowed: Mapping[str, DataFrame], assignments: DataFrame, principals: DataFrame,
) -> DataFrame:
    """What every reader gets from ``table``: ``(principal, visible_rows, masked_columns)``.

    The row filters decide on ``column`` alone; ``allowed`` holds, by policy name,
    the values that each reader may see, as ``(principal, value)``.  The table is
    counted by value once, so readers do not multiply its rows.  Two different
    masks on one column for one reader are an error.
    """
    active = covering(policies, assignments, table_name)
    filters = [p for p in active if p.row_filter]
    counts = materialize(table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    everything = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    masked = []
    for name, functions in sorted(masking(active, assignments, table_name).items()):
        asked = [reduce(Column.__or__, [p.holds() for p in having]).cast("int") for having in functions.values()]
        several = reduce(Column.__add__, asked)
        masked.append(F.when(several > 1, F.raise_error(_conflict(name, table_name))).when(several == 1, F.lit(name)))
    readers = principals.select(
        "principal",
        reduce(Column.__add__, [p.holds().cast("int") for p in filters], F.lit(0)).alias("filters"),
        F.array_compact(F.array(*masked)).cast("array<string>").alias("masked_columns"),
    )
    visible = readers.where("filters = 0").select("principal", F.lit(everything).alias("visible_rows"))
    if filters:
        passed = reduce(DataFrame.unionAll, [
            allowed[p.name].select("principal", "value").distinct().join(principals.where(p.holds()), "principal", "left_semi") for p in filters
        ])
        seen = passed.groupBy("principal", "value").agg(F.count(F.lit(1)).alias("passed")).join(readers, "principal").where("passed = filters")
        visible = visible.unionAll(seen.join(counts, "value").groupBy("principal").agg(F.sum("rows")))
    return readers.join(visible, "principal", "left").select(
        "principal", F.coalesce("visible_rows", F.lit(0)).cast("bigint").alias("visible_rows"), "masked_columns"
    )
