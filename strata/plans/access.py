"""Access-control jobs over the personal-data table.

Each job reads ``pii_people`` and the governance tables from a folder of
Parquet tables, publishes the secured view for one reader where that is the
point, and returns the rows or the audit it produces.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import mask_email
from strata.operators import access, readers
from strata.operators.access import FULL_ACCESS_GROUP
from strata.session import read_table, table_path, utc
from strata.sources.tables import Lake
from strata.plans.sql import typed

# Reader used when a job is run without naming one: a user in two ordinary
# groups, one of which lists a lower-case state and another a NULL element.
DEFAULT_READER = "user0000@corp.test"
# States visible through the static row filter, spelled exactly.
STATIC_STATES = ["Kentucky", "Texas", "Indiana"]
# Governed key for table sensitivity and its allowed values, case-sensitive.
SENSITIVITY_KEY = "table_sensitivity"
SENSITIVITY_VALUES = ["CONFIDENTIAL", "PII", "HIGHLYSENSITIVE", "P", "GB", "HP", "PHI"]
EMAIL_TAG = "class.email_address"
PEOPLE_TABLE = "lake.crm.pii_people"
PEOPLE_VIEW = "pii_people"


NATIONAL_ID_TAG = "class.national_id"
SCANNED_TABLES = {
    PEOPLE_TABLE: "pii_people", "lake.ops.fake_rows": "fake_rows", "lake.ops.drop_lines": "drop_lines",
    "lake.ml.prediction_log": "prediction_log", "lake.crm.principals": "principals",
}

# The catalog-wide e-mail mask, which covers every reader.
EMAIL_POLICY = readers.Policy("email_mask", "lake", (SENSITIVITY_KEY, "PII"), mask=readers.MASK_EMAIL, mask_tag=EMAIL_TAG)


def _relation(spark: SparkSession, sf_dir: str, name: str) -> str:
    utc(spark)
    return readers.parquet_relation(table_path(sf_dir, name))


def _entitled(spark: SparkSession, sf_dir: str, reader: str | None) -> str:
    """Condition for the rows that the reader's groups are entitled to; all rows for full access."""
    principals = _relation(spark, sf_dir, "principals")
    mapped = readers.entitled_rows("state", _relation(spark, sf_dir, "group_states"), principals, reader)
    return f"{readers.member(principals, reader)} OR {mapped}"


def _clear_for_members(spark: SparkSession, sf_dir: str, reader: str) -> dict[str, str]:
    readers.register_masks(spark)
    privileged = readers.member(_relation(spark, sf_dir, "principals"), reader)
    return {"email": f"CASE WHEN {privileged} THEN email ELSE {readers.MASK_EMAIL}(email) END"}


def state_row_filter_static(spark: SparkSession, sf_dir: str, reader: str = DEFAULT_READER) -> DataFrame:
    """pii_people as the reader sees it through the fixed state list."""
    privileged = readers.member(_relation(spark, sf_dir, "principals"), reader)
    rows = f"{privileged} OR {readers.listed_rows('state', STATIC_STATES)}"
    return readers.publish_view(spark, PEOPLE_VIEW, _relation(spark, sf_dir, "pii_people"), [rows])


def state_row_filter_mapped(spark: SparkSession, sf_dir: str, reader: str = DEFAULT_READER) -> DataFrame:
    """pii_people rows whose state any of the reader's groups is entitled to."""
    return readers.publish_view(spark, PEOPLE_VIEW, _relation(spark, sf_dir, "pii_people"), [_entitled(spark, sf_dir, reader)])


def email_mask_all_readers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """pii_people with every e-mail masked before the '@'."""
    people = read_table(spark, sf_dir, "pii_people")
    return access.publish(access.mask_columns(people, {"email": mask_email}), PEOPLE_VIEW)


def email_mask_unless_member(spark: SparkSession, sf_dir: str, reader: str = DEFAULT_READER) -> DataFrame:
    """Clear e-mails for full-access readers, masked for everyone else."""
    return readers.publish_view(spark, PEOPLE_VIEW, _relation(spark, sf_dir, "pii_people"), masks=_clear_for_members(spark, sf_dir, reader))


def protected_people_view(spark: SparkSession, sf_dir: str, reader: str = DEFAULT_READER) -> DataFrame:
    """The reader's secured view: mapped state filter, then conditional mask."""
    return readers.publish_view(
        spark, PEOPLE_VIEW, _relation(spark, sf_dir, "pii_people"), [_entitled(spark, sf_dir, reader)], _clear_for_members(spark, sf_dir, reader)
    )


def publish_people(spark: SparkSession, sf_dir: str) -> str:
    """Publish pii_people once for all readers; the lasting view's name.

    Each reader gets the rows and values of ``protected_people_view``.  Memberships
    and entitlements count as they are at the time of reading.
    """
    view = Lake.for_job(spark, "protected_people").name("people")
    privileged = readers.member(_relation(spark, sf_dir, "principals"), readers.WHOEVER_READS)
    email = f"CASE WHEN {privileged} THEN email ELSE {readers.masked_email('email')} END"
    readers.publish_view(spark, view, _relation(spark, sf_dir, "pii_people"), [_entitled(spark, sf_dir, readers.WHOEVER_READS)], {"email": email}, lasting=True)
    return view


def people_report(people: DataFrame) -> DataFrame:
    """People, their mean income and their distinct e-mail values, by state."""
    return people.groupBy("state").agg(F.count("*").alias("people"), F.avg("income").alias("mean_income"), F.count_distinct("email").alias("emails"))


def protected_people_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The report that each reader gets from the shared view, for all readers in one pass.

    What a reader sees of a state is all of it or nothing, with clear or masked
    e-mails.  So the table is reported on twice, however many readers there are, and
    each takes the lines of the states that are open to their groups.
    """
    publish_people(spark, sf_dir)
    people = read_table(spark, sf_dir, "pii_people")
    clear = people_report(people)
    masked = people_report(access.mask_columns(people, {"email": mask_email}))
    # A missing state is a place of its own, which no plain comparison would match.
    place = F.coalesce(F.concat(F.lit("="), F.col("state")), F.lit("")).alias("place")
    lines = clear.withColumn("privileged", F.lit(True)).unionByName(masked.withColumn("privileged", F.lit(False))).select("*", place)

    groups = access.memberships(read_table(spark, sf_dir, "principals"))
    full = groups.groupBy("principal").agg(F.bool_or("privileged_group").alias("privileged"))
    granted = read_table(spark, sf_dir, "group_states").select("group_name", F.explode("states").alias("state")).where("state IS NOT NULL")
    # To the full-access group every state is open, also a missing one.
    everything = clear.select(F.lit(FULL_ACCESS_GROUP).alias("group_name"), F.lit(True).alias("privileged"), place)
    opened = granted.select("group_name", F.lit(False).alias("privileged"), place).unionByName(everything)
    seen = groups.join(full, "principal").join(opened, ["group_name", "privileged"]).select("principal", "privileged", "place").distinct()
    return seen.join(lines, ["privileged", "place"]).select("principal", "state", "people", "mean_income", "emails")


def visible_rows_per_principal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each principal, how many pii_people rows the mapped filter shows."""
    return access.visible_rows_per_principal(
        read_table(spark, sf_dir, "pii_people"),
        read_table(spark, sf_dir, "principals"),
        read_table(spark, sf_dir, "group_states"),
    )


def masked_email_domain_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People per e-mail domain as the masked view shows it."""
    return access.masked_domain_counts(read_table(spark, sf_dir, "pii_people"))


def tag_value_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sensitivity tags whose value is not one of the allowed values."""
    return access.tag_violations(
        read_table(spark, sf_dir, "tag_assignments"), SENSITIVITY_KEY, SENSITIVITY_VALUES
    )


def effective_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tags in force on every tagged object, with the level that supplied each."""
    return access.effective_tags(read_table(spark, sf_dir, "tag_assignments"))


def tag_policy_email_mask(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns the catalog-wide e-mail policy masks; publishes pii_people with
    those masks applied for every reader."""
    readers.register_masks(spark)
    tags = read_table(spark, sf_dir, "tag_assignments")
    people, principals = _relation(spark, sf_dir, "pii_people"), _relation(spark, sf_dir, "principals")
    readers.publish_with_policies(spark, PEOPLE_VIEW, people, PEOPLE_TABLE, [EMAIL_POLICY], tags, principals, DEFAULT_READER)
    return access.resolve_masked_columns(tags, EMAIL_POLICY.scope, *EMAIL_POLICY.tag, EMAIL_TAG)


def tag_policy_row_filter(
    spark: SparkSession,
    sf_dir: str,
    reader: str = DEFAULT_READER,
    scope: str = "lake.crm",
    table_value: str = "PII",
    exempt: tuple[str, ...] = (),
) -> DataFrame:
    """Rows of pii_people a reader keeps under a tag-driven row-filter policy.

    The policy is scoped to a catalog, schema or table name and applies the
    mapped state filter to tables whose effective sensitivity tag equals
    ``table_value``.  Tables it does not cover, and readers or groups that are
    ``exempt``, are not filtered.
    """
    policy = readers.Policy("entitled_states", scope, (SENSITIVITY_KEY, table_value), row_filter=_entitled(spark, sf_dir, reader), exempt=exempt)
    people, principals = _relation(spark, sf_dir, "pii_people"), _relation(spark, sf_dir, "principals")
    tags = read_table(spark, sf_dir, "tag_assignments")
    return readers.publish_with_policies(spark, PEOPLE_VIEW, people, PEOPLE_TABLE, [policy], tags, principals, reader)


def people_policies(reader: str) -> list[readers.Policy]:
    """The policies on personal data, with row filters bound to ``reader``."""
    rule = functools.partial(readers.Policy, scope="lake", tag=(SENSITIVITY_KEY, "PII"))
    exempt = (FULL_ACCESS_GROUP,)
    return [
        rule("entitled_states", row_filter=f"{readers.ENTITLED_STATE}(state, {readers.text_literal(reader)})", exempt=exempt),
        rule("listed_states", row_filter=f"{readers.LISTED_STATE}(state)", readers=("analysts",), exempt=exempt),
        rule("email", mask=readers.MASK_EMAIL, mask_tag=EMAIL_TAG, exempt=exempt),
        rule("national_id", mask=readers.HIDE, mask_tag=NATIONAL_ID_TAG, readers=("support",)),
    ]


def governed_people(spark: SparkSession, sf_dir: str, reader: str = DEFAULT_READER) -> DataFrame:
    """pii_people published for a reader with all policies on personal data applied."""
    people, principals, entitlements = (_relation(spark, sf_dir, t) for t in ("pii_people", "principals", "group_states"))
    readers.register_masks(spark)
    readers.register_state_filters(spark, STATIC_STATES, entitlements, principals)
    tags = read_table(spark, sf_dir, "tag_assignments")
    return readers.publish_with_policies(spark, PEOPLE_VIEW, people, PEOPLE_TABLE, people_policies(reader), tags, principals, reader)


def policy_access_per_reader(spark: SparkSession, sf_dir: str, reader: str = DEFAULT_READER) -> DataFrame:
    """For every reader, the pii_people rows and masked columns that the policies
    leave; publishes the table for ``reader`` under the same policies."""
    governed_people(spark, sf_dir, reader)
    people, principals, entitlements, tags = (
        read_table(spark, sf_dir, t) for t in ("pii_people", "principals", "group_states", "tag_assignments")
    )
    grants = entitlements.select("group_name", F.explode("states").alias("value"))
    allowed = {
        "entitled_states": access.memberships(principals).join(grants, "group_name"),
        "listed_states": principals.select("principal", F.explode(F.array(*map(F.lit, STATIC_STATES))).alias("value")),
    }
    return readers.access_per_reader(people, PEOPLE_TABLE, "state", people_policies(reader), allowed, tags, principals)


def sensitive_column_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text columns that hold e-mail addresses, and whether they lack the tag that masks them."""
    tables = {name: read_table(spark, sf_dir, table) for name, table in SCANNED_TABLES.items()}
    return access.untagged_emails(tables, read_table(spark, sf_dir, "tag_assignments"), EMAIL_TAG)


def reader_group_memberships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every (principal, group) pair, flagged when it grants full access."""
    return access.memberships(read_table(spark, sf_dir, "principals"))


ENTITLEMENT_DDL = "group_name string, states array<string>"


def entitlement_table_load(spark: SparkSession, sf_dir: str, runs: int = 2) -> DataFrame:
    """Create the entitlement table if absent and append group_states on each
    of ``runs`` loads; the effective (group, state) grants afterwards."""
    lake = Lake.for_run(spark, "entitlements")
    rows = read_table(spark, sf_dir, "group_states").select("group_name", "states")
    for _ in range(runs):
        lake.create_if_absent("group_states", ENTITLEMENT_DDL)
        lake.insert(rows, "group_states")
    return (
        lake.read("group_states")
        .select("group_name", F.explode("states").alias("state"))
        .where(F.col("state").isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------------------
# The same questions in plain SQL (DuckDB dialect), used to check the jobs.

PEOPLE_COLUMNS = (
    "id, first_name, last_name, {email} AS email, phone_number, ssn, address, city, state, "
    "postal_code, date_of_birth, income"
)
MASKED_EMAIL_SQL = (
    "CASE WHEN strpos(email, '@') > 0 THEN '***@' || split_part(email, '@', 2) END"
)


def _reader_groups_sql(reader: str) -> str:
    return (
        f"(SELECT DISTINCT g FROM (SELECT unnest(groups) AS g FROM principals "
        f"WHERE principal = '{reader}') WHERE g IS NOT NULL)"
    )


def _privileged_sql(reader: str) -> str:
    return f"EXISTS (SELECT 1 FROM {_reader_groups_sql(reader)} WHERE g = 'full_access_group')"


def _mapped_sql(reader: str) -> str:
    return (
        f"(SELECT DISTINCT s FROM (SELECT unnest(states) AS s FROM group_states "
        f"WHERE group_name IN {_reader_groups_sql(reader)}) WHERE s IS NOT NULL)"
    )


STATIC_FILTER_SQL = f"""
SELECT * FROM pii_people
WHERE {_privileged_sql(DEFAULT_READER)} OR state IN ('Kentucky', 'Texas', 'Indiana')
"""

MAPPED_FILTER_SQL = f"""
SELECT * FROM pii_people
WHERE {_privileged_sql(DEFAULT_READER)} OR state IN {_mapped_sql(DEFAULT_READER)}
"""

MASK_ALL_SQL = f"SELECT {PEOPLE_COLUMNS.format(email=MASKED_EMAIL_SQL)} FROM pii_people"

MASK_UNLESS_MEMBER_SQL = f"""
SELECT {PEOPLE_COLUMNS.format(
    email=f"CASE WHEN {_privileged_sql(DEFAULT_READER)} THEN email ELSE {MASKED_EMAIL_SQL} END")}
FROM pii_people
"""

PROTECTED_VIEW_SQL = f"""
SELECT {PEOPLE_COLUMNS.format(
    email=f"CASE WHEN {_privileged_sql(DEFAULT_READER)} THEN email ELSE {MASKED_EMAIL_SQL} END")}
FROM pii_people
WHERE {_privileged_sql(DEFAULT_READER)} OR state IN {_mapped_sql(DEFAULT_READER)}
"""

VISIBLE_ROWS_SQL = """
WITH m AS (SELECT DISTINCT principal, g FROM (SELECT principal, unnest(groups) AS g FROM principals)
           WHERE g IS NOT NULL),
e AS (SELECT DISTINCT group_name, s FROM (SELECT group_name, unnest(states) AS s FROM group_states)
      WHERE s IS NOT NULL),
ps AS (SELECT DISTINCT m.principal, e.s FROM m JOIN e ON m.g = e.group_name),
priv AS (SELECT principal, bool_or(g = 'full_access_group') AS p FROM m GROUP BY principal),
seen AS (SELECT ps.principal, count(*) AS n FROM ps JOIN pii_people p ON p.state = ps.s
         GROUP BY ps.principal)
SELECT pr.principal, coalesce(priv.p, false) AS privileged,
       CASE WHEN priv.p THEN (SELECT count(*) FROM pii_people) ELSE coalesce(seen.n, 0) END
FROM principals pr LEFT JOIN priv USING (principal) LEFT JOIN seen USING (principal)
"""

DOMAIN_COUNTS_SQL = f"""
SELECT CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS domain, count(*)
FROM pii_people GROUP BY 1
"""

TAG_VIOLATIONS_SQL = """
SELECT securable_type, securable_name, column_name, tag_value FROM tag_assignments
WHERE tag_key = 'table_sensitivity'
  AND (tag_value IS NULL
       OR tag_value NOT IN ('CONFIDENTIAL', 'PII', 'HIGHLYSENSITIVE', 'P', 'GB', 'HP', 'PHI'))
"""

EFFECTIVE_TAGS_SQL = """
WITH objs AS (
  SELECT DISTINCT securable_type, securable_name, column_name FROM (
    SELECT securable_type, securable_name, column_name FROM tag_assignments
    UNION ALL
    SELECT 'TABLE', securable_name, NULL FROM tag_assignments WHERE securable_type = 'COLUMN')),
anc AS (
  SELECT o.*, 'CATALOG' AS lt, split_part(securable_name, '.', 1) AS ln, 0 AS d FROM objs o
  WHERE securable_type IN ('CATALOG', 'SCHEMA', 'TABLE')
  UNION ALL
  SELECT o.*, 'SCHEMA', split_part(securable_name, '.', 1) || '.' || split_part(securable_name, '.', 2), 1
  FROM objs o WHERE securable_type IN ('SCHEMA', 'TABLE')
  UNION ALL
  SELECT o.*, 'TABLE', securable_name, 2 FROM objs o WHERE securable_type = 'TABLE'),
hits AS (
  SELECT a.securable_type, a.securable_name, a.column_name, t.tag_key, t.tag_value, a.lt, a.d
  FROM anc a JOIN tag_assignments t ON t.securable_type = a.lt AND t.securable_name = a.ln
  WHERE t.securable_type <> 'COLUMN'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY securable_type, securable_name, column_name, tag_key
                               ORDER BY d DESC) AS rn FROM hits)
SELECT securable_type, securable_name, column_name, tag_key, tag_value, lt FROM ranked WHERE rn = 1
UNION ALL
SELECT securable_type, securable_name, column_name, tag_key, tag_value, 'COLUMN'
FROM tag_assignments WHERE securable_type = 'COLUMN'
"""

POLICY_MASKED_COLUMNS_SQL = f"""
WITH eff AS ({EFFECTIVE_TAGS_SQL.replace('SELECT securable_type, securable_name, column_name, tag_key, tag_value, lt FROM ranked', 'SELECT securable_type, securable_name, column_name, tag_key, tag_value, lt AS inherited_from FROM ranked')})
SELECT DISTINCT c.securable_name, c.column_name
FROM tag_assignments c
WHERE c.securable_type = 'COLUMN' AND c.tag_key = 'class.email_address'
  AND c.securable_name LIKE 'lake.%'
  AND c.securable_name IN (SELECT securable_name FROM eff WHERE securable_type = 'TABLE'
                           AND tag_key = 'table_sensitivity' AND tag_value = 'PII')
"""

MEMBERSHIPS_SQL = """
SELECT DISTINCT principal, g AS group_name, g = 'full_access_group' AS privileged_group
FROM (SELECT principal, unnest(groups) AS g FROM principals) WHERE g IS NOT NULL
"""

ENTITLEMENTS_SQL = """
SELECT DISTINCT group_name, s AS state FROM (SELECT group_name, unnest(states) AS s FROM group_states)
WHERE s IS NOT NULL
"""

READER_ACCESS_SQL = f"""
WITH p AS (SELECT principal, coalesce(groups, []) AS g FROM principals),
t AS (SELECT tag_value = 'PII' AS governed FROM ({EFFECTIVE_TAGS_SQL})
      WHERE securable_type = 'TABLE' AND securable_name = '{PEOPLE_TABLE}' AND tag_key = '{SENSITIVITY_KEY}'),
k AS (SELECT principal, coalesce((SELECT bool_or(governed) FROM t), false) AS governed,
             coalesce(list_contains(g, 'full_access_group'), false) AS free,
             coalesce(list_contains(g, 'analysts'), false) AS analyst,
             coalesce(list_contains(g, 'support'), false) AS support FROM p),
e AS (SELECT DISTINCT m.principal, s.state FROM (SELECT principal, unnest(g) AS g FROM p) m
      JOIN (SELECT group_name, unnest(states) AS state FROM group_states) s ON s.group_name = m.g),
n AS (SELECT state, count(*) AS people FROM pii_people GROUP BY state),
v AS (SELECT k.principal, sum(n.people) AS seen FROM k CROSS JOIN n
      LEFT JOIN e ON e.principal = k.principal AND e.state = n.state
      WHERE NOT governed OR free OR (e.state IS NOT NULL AND (NOT analyst OR n.state IN ('Kentucky', 'Texas', 'Indiana')))
      GROUP BY k.principal),
c AS (SELECT DISTINCT column_name, tag_key FROM tag_assignments
      WHERE securable_type = 'COLUMN' AND securable_name = '{PEOPLE_TABLE}'),
m AS (SELECT k.principal, list(DISTINCT c.column_name ORDER BY c.column_name) AS masked FROM k CROSS JOIN c
      WHERE governed AND ((c.tag_key = '{EMAIL_TAG}' AND NOT free) OR (c.tag_key = '{NATIONAL_ID_TAG}' AND support))
      GROUP BY k.principal)
SELECT k.principal, coalesce(v.seen, 0), coalesce(m.masked, []) FROM k LEFT JOIN v USING (principal) LEFT JOIN m USING (principal)
"""


def _email_counts_sql(name: str, table: str, column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return (
        f"SELECT '{name}' AS securable_name, '{column}' AS column_name, count({column}) AS filled, "
        f"count(*) FILTER (WHERE length({trimmed}) - length(replace({trimmed}, '@', '')) = 1 AND {trimmed} NOT LIKE '@%' "
        f"AND {trimmed} NOT LIKE '%@' AND {trimmed} = translate({trimmed}, ' ' || chr(9) || chr(10) || chr(13), '')) AS email_like FROM {table}"
    )


_TEXT_COLUMNS = {
    "pii_people": ["first_name", "last_name", "email", "phone_number", "ssn", "address", "city", "state", "postal_code"],
    "fake_rows": ["name", "date", "zipcode", "state"], "drop_lines": ["file_name", "line"],
    "prediction_log": ["model", "arm"], "principals": ["principal"],
}
EMAIL_SCAN_SQL = f"""
WITH f AS ({' UNION ALL '.join(_email_counts_sql(n, t, c) for n, t in SCANNED_TABLES.items() for c in _TEXT_COLUMNS[t])}),
g AS (SELECT DISTINCT securable_name, column_name, true AS tagged FROM tag_assignments
      WHERE securable_type = 'COLUMN' AND tag_key = '{EMAIL_TAG}')
SELECT securable_name, column_name, filled, email_like, coalesce(tagged, false), 2 * email_like > filled AND tagged IS NULL
FROM f LEFT JOIN g USING (securable_name, column_name)
"""

PEOPLE_REPORT_SQL = """
WITH g AS (SELECT DISTINCT principal, unnest(groups) AS grp FROM principals),
f AS (SELECT DISTINCT principal FROM g WHERE grp = 'full_access_group'),
r AS (SELECT DISTINCT group_name, unnest(states) AS state FROM group_states),
seen AS (
  SELECT f.principal, p.state, p.income, p.email FROM f, pii_people p
  UNION ALL
  SELECT a.principal, p.state, p.income, CASE WHEN contains(p.email, '@') THEN '***@' || split_part(p.email, '@', 2) END
  FROM (SELECT DISTINCT principal, state FROM g JOIN r ON grp = group_name WHERE principal NOT IN (SELECT principal FROM f)) a
  JOIN pii_people p ON p.state = a.state)
SELECT principal, state, count(*), avg(income), count(DISTINCT email) FROM seen GROUP BY ALL
"""

# Each statement above named and typed as its job returns the rows.
STATIC_FILTER_SQL = typed(
    STATIC_FILTER_SQL,
    "id bigint, first_name string, last_name string, email string, phone_number string, ssn string, address string, city string, state string, postal_code string, date_of_birth date, income double",
)
MAPPED_FILTER_SQL = typed(
    MAPPED_FILTER_SQL,
    "id bigint, first_name string, last_name string, email string, phone_number string, ssn string, address string, city string, state string, postal_code string, date_of_birth date, income double",
)
MASK_ALL_SQL = typed(
    MASK_ALL_SQL,
    "id bigint, first_name string, last_name string, email string, phone_number string, ssn string, address string, city string, state string, postal_code string, date_of_birth date, income double",
)
MASK_UNLESS_MEMBER_SQL = typed(
    MASK_UNLESS_MEMBER_SQL,
    "id bigint, first_name string, last_name string, email string, phone_number string, ssn string, address string, city string, state string, postal_code string, date_of_birth date, income double",
)
PROTECTED_VIEW_SQL = typed(
    PROTECTED_VIEW_SQL,
    "id bigint, first_name string, last_name string, email string, phone_number string, ssn string, address string, city string, state string, postal_code string, date_of_birth date, income double",
)
VISIBLE_ROWS_SQL = typed(
    VISIBLE_ROWS_SQL,
    "principal string, privileged boolean, visible_rows bigint",
)
DOMAIN_COUNTS_SQL = typed(
    DOMAIN_COUNTS_SQL,
    "domain string, people bigint",
)
TAG_VIOLATIONS_SQL = typed(
    TAG_VIOLATIONS_SQL,
    "securable_type string, securable_name string, column_name string, tag_value string",
)
EFFECTIVE_TAGS_SQL = typed(
    EFFECTIVE_TAGS_SQL,
    "securable_type string, securable_name string, column_name string, tag_key string, tag_value string, inherited_from string",
)
POLICY_MASKED_COLUMNS_SQL = typed(
    POLICY_MASKED_COLUMNS_SQL,
    "securable_name string, column_name string",
)
MEMBERSHIPS_SQL = typed(
    MEMBERSHIPS_SQL,
    "principal string, group_name string, privileged_group boolean",
)
ENTITLEMENTS_SQL = typed(
    ENTITLEMENTS_SQL,
    "group_name string, state string",
)
READER_ACCESS_SQL = typed(
    READER_ACCESS_SQL,
    "principal string, visible_rows bigint, masked_columns array<string>",
)
EMAIL_SCAN_SQL = typed(
    EMAIL_SCAN_SQL,
    "securable_name string, column_name string, filled bigint, email_like bigint, tagged boolean, needs_tag boolean",
)
PEOPLE_REPORT_SQL = typed(
    PEOPLE_REPORT_SQL,
    "principal string, state string, people bigint, mean_income double, emails bigint",
)
