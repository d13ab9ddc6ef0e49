"""Memberships, masks, bindings, audits and inherited tags of protected tables.

Views that follow a reader's current groups are in ``strata.operators.readers``.
They are only a boundary for readers who cannot reach the base table, and the
reader's identity is trusted as given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions import mask_email

FULL_ACCESS_GROUP = "full_access_group"


# ---------------------------------------------------------------- memberships


def memberships(principals: DataFrame) -> DataFrame:
    """``(principal, group_name, privileged_group)``, one row per distinct pair.

    NULL or empty group arrays give no rows; NULL elements are dropped.
    """
    return (
        principals.select("principal", F.explode("groups").alias("group_name"))
        .where(F.col("group_name").isNotNull())
        .distinct()
        .withColumn("privileged_group", F.col("group_name") == F.lit(FULL_ACCESS_GROUP))
    )


# ---------------------------------------------------------------- masks


def mask_columns(df: DataFrame, masks: dict[str, callable]) -> DataFrame:
    """Apply ``{column: fn(Column) -> Column}``, keeping names, order and types."""
    out = []
    for f in df.schema.fields:
        if f.name in masks and masks[f.name] is not None:
            out.append(masks[f.name](F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def publish(df: DataFrame, view: str) -> DataFrame:
    """Bind a secured plan to a name: every read of ``view`` applies it.

    Re-publishing with another plan (or the base table) replaces or removes
    the binding.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.table(view)


class SecuredView:
    """A base table published under a name with an attachable row filter and
    column masks, the way a catalog binds them to a table.

    ``set_row_filter(fn)`` and ``set_mask(column, fn)`` attach (``None``
    detaches) and republish, so every later read of the name applies the
    current bindings; the filter sees clear values, masks apply after it.
    """

    def __init__(self, base: DataFrame, name: str):
        self.base = base
        self.name = name
        self.row_filter = None
        self.masks: dict[str, callable] = {}
        self.publish()

    def set_row_filter(self, fn) -> DataFrame:
        self.row_filter = fn
        return self.publish()

    def set_mask(self, column: str, fn) -> DataFrame:
        if column not in self.base.columns:
            raise ValueError(f"no column {column!r}")
        if fn is None:
            self.masks.pop(column, None)
        else:
            self.masks[column] = fn
        return self.publish()

    def publish(self) -> DataFrame:
        df = self.base if self.row_filter is None else self.row_filter(self.base)
        return publish(mask_columns(df, self.masks), self.name)


# ---------------------------------------------------------------- audits


def visible_rows_per_principal(
    people: DataFrame,
    principals: DataFrame,
    entitlements: DataFrame,
    state_column: str = "state",
    bypass_group: str = FULL_ACCESS_GROUP,
) -> DataFrame:
    """Rows each principal would see through the mapped state filter.

    The data is reduced to one count per state first; principals are then
    joined to their granted states and the state counts, so the work does not
    multiply the data by the number of readers.
    """
    state_counts = people.groupBy(F.col(state_column).alias("_state")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    total = people.agg(F.count(F.lit(1)).alias("_total"))
    member = memberships(principals)
    grants = (
        entitlements.select("group_name", F.explode("states").alias("_state"))
        .where(F.col("_state").isNotNull())
        .distinct()
    )
    seen = (
        member.join(grants, "group_name")
        .select("principal", "_state")
        .distinct()
        .join(state_counts, "_state")
        .groupBy("principal")
        .agg(F.sum("_rows").alias("_mapped"))
    )
    privileged = member.groupBy("principal").agg(F.bool_or("privileged_group").alias("_priv"))
    total_rows = total.first()["_total"]
    return (
        principals.select("principal")
        .join(privileged, "principal", "left")
        .join(seen, "principal", "left")
        .select(
            "principal",
            F.coalesce(F.col("_priv"), F.lit(False)).alias("privileged"),
            F.when(F.col("_priv"), F.lit(total_rows))
            .otherwise(F.coalesce(F.col("_mapped"), F.lit(0)))
            .cast("bigint")
            .alias("visible_rows"),
        )
    )


def masked_domain_counts(people: DataFrame, email_column: str = "email") -> DataFrame:
    """People per masked e-mail domain (the masked value without '***@')."""
    masked = mask_email(F.col(email_column))
    domain = F.when(masked.isNotNull(), F.substring(masked, 5, 1 << 30))
    return people.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("people"))


# ---------------------------------------------------------------- tags and policies


def tag_violations(assignments: DataFrame, key: str, allowed: Sequence[str]) -> DataFrame:
    """Assignments of a governed key whose value is NULL or not allowed."""
    return assignments.where(
        (F.col("tag_key") == F.lit(key))
        & ~F.coalesce(F.col("tag_value").isin(list(allowed)), F.lit(False))
    ).select("securable_type", "securable_name", "column_name", "tag_value")


#: One '@' between two parts without white space.
EMAIL_LIKE = r"^[^@ \t\r\n]+@[^@ \t\r\n]+\z"


def email_like_values(table: DataFrame, name: str) -> DataFrame:
    """``(securable_name, column_name, filled, email_like)`` for each text column
    of a table, counted in one pass.  Spaces around an address do not matter."""
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
    counts = [
        F.struct(F.lit(name).alias("securable_name"), F.lit(c).alias("column_name"), F.count(table[c]).alias("filled"),
                 F.count_if(F.trim(table[c]).rlike(EMAIL_LIKE)).alias("email_like"))
        for c in texts
    ]
    return table.agg(F.array(*counts).alias("found")).select(F.inline("found"))


def untagged_emails(tables: Mapping[str, DataFrame], assignments: DataFrame, email_tag: str) -> DataFrame:
    """Text columns with their e-mail addresses; ``needs_tag`` where most values
    are addresses and the column lacks ``email_tag``."""
    found = reduce(DataFrame.unionAll, [email_like_values(table, name) for name, table in tables.items()])
    tagged = assignments.where((F.col("securable_type") == "COLUMN") & (F.col("tag_key") == email_tag)).select(
        "securable_name", "column_name", F.lit(True).alias("tagged")
    ).distinct()
    return found.join(tagged, ["securable_name", "column_name"], "left").withColumns({
        "tagged": F.coalesce("tagged", F.lit(False)),
        "needs_tag": (2 * F.col("email_like") > F.col("filled")) & F.col("tagged").isNull(),
    })


def effective_tags(assignments: DataFrame) -> DataFrame:
    """Tags in force on every tagged object, inherited catalog -> schema -> table.

    Each catalog, schema or table object lists its ancestors (itself
    included) with their depth; joining those to the assignments and keeping,
    per object and key, the value of the deepest level gives the nearest tag.
    Columns keep their own tags only.
    """
    own = assignments.select("securable_type", "securable_name", "column_name")
    objects = own.unionByName(
        assignments.where(F.col("securable_type") == "COLUMN").select(
            F.lit("TABLE").alias("securable_type"),
            "securable_name",
            F.lit(None).cast("string").alias("column_name"),
        )
    ).distinct()

    parts = F.split(F.col("securable_name"), r"\.", -1)
    catalog = F.get(parts, 0)
    schema = F.concat_ws(".", F.get(parts, 0), F.get(parts, 1))
    level = lambda t, name, d: F.struct(F.lit(t).alias("lt"), name.alias("ln"), F.lit(d).alias("ld"))
    ancestors = (
        F.when(F.col("securable_type") == "CATALOG", F.array(level("CATALOG", catalog, 0)))
        .when(
            F.col("securable_type") == "SCHEMA",
            F.array(level("CATALOG", catalog, 0), level("SCHEMA", schema, 1)),
        )
        .when(
            F.col("securable_type") == "TABLE",
            F.array(
                level("CATALOG", catalog, 0),
                level("SCHEMA", schema, 1),
                level("TABLE", F.col("securable_name"), 2),
            ),
        )
    )
    containers = objects.where(F.col("securable_type") != "COLUMN").select(
        "securable_type", "securable_name", "column_name", F.explode(ancestors).alias("a")
    )
    level_tags = assignments.where(F.col("securable_type") != "COLUMN").select(
        F.col("securable_type").alias("lt"),
        F.col("securable_name").alias("ln"),
        "tag_key",
        "tag_value",
    )
    inherited = (
        containers.join(
            level_tags,
            (F.col("a.lt") == level_tags["lt"]) & (F.col("a.ln") == level_tags["ln"]),
        )
        .groupBy("securable_type", "securable_name", "column_name", "tag_key")
        .agg(
            F.max_by(
                F.struct(F.col("tag_value"), F.col("a.lt").alias("inherited_from")),
                F.col("a.ld"),
            ).alias("w")
        )
        .select(
            "securable_type", "securable_name", "column_name", "tag_key",
            F.col("w.tag_value").alias("tag_value"),
            F.col("w.inherited_from").alias("inherited_from"),
        )
    )
    column_tags = assignments.where(F.col("securable_type") == "COLUMN").select(
        "securable_type", "securable_name", "column_name", "tag_key", "tag_value",
        F.lit("COLUMN").alias("inherited_from"),
    )
    return inherited.unionByName(column_tags)


def resolve_masked_columns(
    assignments: DataFrame,
    catalog: str,
    table_key: str,
    table_value: str,
    column_key: str,
) -> DataFrame:
    """``(securable_name, column_name)`` masked by a catalog-scoped policy:
    tables of the catalog whose effective ``table_key`` equals ``table_value``
    exactly, and their columns carrying ``column_key`` (any value, even empty
    or NULL)."""
    eff = effective_tags(assignments)
    tables = eff.where(
        (F.col("securable_type") == "TABLE")
        & (F.col("tag_key") == F.lit(table_key))
        & (F.col("tag_value") == F.lit(table_value))
        & F.col("securable_name").startswith(catalog + ".")
    ).select("securable_name")
    cols = assignments.where(
        (F.col("securable_type") == "COLUMN") & (F.col("tag_key") == F.lit(column_key))
    ).select("securable_name", "column_name")
    return cols.join(tables, "securable_name", "left_semi").distinct()
