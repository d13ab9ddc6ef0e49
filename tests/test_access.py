"""Access-control jobs, checked against plain SQL and by their laws."""

import pytest
from pyspark.sql import functions as F

from strata.functions import mask_email, register_sql_function
from strata.operators import access as ops
from strata.operators import readers
from strata.plans import access
from tests.oracle import assert_same, duck

CASES = [
    (access.state_row_filter_static, access.STATIC_FILTER_SQL),
    (access.state_row_filter_mapped, access.MAPPED_FILTER_SQL),
    (access.email_mask_all_readers, access.MASK_ALL_SQL),
    (access.email_mask_unless_member, access.MASK_UNLESS_MEMBER_SQL),
    (access.protected_people_view, access.PROTECTED_VIEW_SQL),
    (access.protected_people_report, access.PEOPLE_REPORT_SQL),
    (access.visible_rows_per_principal, access.VISIBLE_ROWS_SQL),
    (access.masked_email_domain_counts, access.DOMAIN_COUNTS_SQL),
    (access.tag_value_violations, access.TAG_VIOLATIONS_SQL),
    (access.effective_tags, access.EFFECTIVE_TAGS_SQL),
    (access.tag_policy_email_mask, access.POLICY_MASKED_COLUMNS_SQL),
    (access.reader_group_memberships, access.MEMBERSHIPS_SQL),
    (access.entitlement_table_load, access.ENTITLEMENTS_SQL),
    (access.policy_access_per_reader, access.READER_ACCESS_SQL),
    (access.sensitive_column_scan, access.EMAIL_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, job, sql, which):
    folder = f"{tables_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_mask_cases(spark):
    # Made-up addresses covering each masking rule.
    df = spark.createDataFrame(
        [("x@y.z",), ("a@b@c",), ("a@",), (None,), ("nope",), ("Ab@ Dom.COM",)], "email string"
    )
    got = [r[0] for r in df.select(mask_email("email")).collect()]
    assert got == ["***@y.z", "***@b", "***@", None, None, "***@ Dom.COM"]


READER = "r@test"


@pytest.fixture
def people(spark, tmp_path):
    """Made-up people, entitlements and one reader's groups, stored as tables."""
    def store(name, rows, ddl):
        path = str(tmp_path / f"{name}.parquet")
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(path)
        return readers.parquet_relation(path)

    def groups(*rows):
        return store("principals", list(rows), "principal string, groups array<string>")

    store("pii_people", [(1, "Texas", "a@x"), (2, "texas", "b@x"), (3, "Ohio", "c@x"), (4, None, "d@x"), (5, "Utah", "e@x")],
          "id bigint, state string, email string")
    store("group_states", [("gulf", ["Texas"]), ("gulf", ["Texas"]), ("lakes", ["Ohio", "Ohio"]), ("aud", ["Utah", None]), ("empty", [])],
          "group_name string, states array<string>")
    groups((READER, ["gulf"]))
    return str(tmp_path), groups


@pytest.mark.parametrize(
    "groups,ids",
    [
        (["full_access_group"], [1, 2, 3, 4, 5]),
        (["gulf"], [1]),
        (["gulf", "lakes"], [1, 3]),
        (["aud", None, "gulf"], [1, 5]),
        ([], []),
        (None, []),
        (["empty"], []),
    ],
)
def test_mapped_filter_readers(spark, people, groups, ids):
    folder, set_groups = people
    set_groups((READER, groups), ("other@test", ["full_access_group"]))
    assert sorted(r.id for r in access.state_row_filter_mapped(spark, folder, READER).collect()) == ids


@pytest.mark.parametrize("job", [access.state_row_filter_static, access.state_row_filter_mapped, access.protected_people_view, access.tag_policy_row_filter])
def test_published_view_follows_current_groups(spark, people, job):
    folder, set_groups = people
    spark.createDataFrame([("TABLE", access.PEOPLE_TABLE, None, "table_sensitivity", "PII")], TAGS).write.parquet(f"{folder}/tag_assignments.parquet")
    set_groups((READER, ["full_access_group"]))
    job(spark, folder, READER)
    visible = lambda: {r.id for r in spark.sql(f"SELECT id FROM {access.PEOPLE_VIEW}").collect()}
    assert visible() == {1, 2, 3, 4, 5}
    set_groups(("other@test", ["full_access_group"]))
    assert visible() == ({1} if job is access.state_row_filter_static else set())


def test_masked_view_hides_clear_predicate(spark, people):
    folder, _ = people
    view = access.protected_people_view(spark, folder, READER)
    assert spark.sql("SELECT * FROM pii_people WHERE email = 'a@x'").count() == 0
    assert spark.sql("SELECT * FROM pii_people WHERE email = '***@x'").count() == 1
    assert view.columns == ["id", "state", "email"]


def test_mapped_filter_plans_no_nested_loop(spark, people):
    plan = access.state_row_filter_mapped(spark, people[0], READER)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


TAGS = "securable_type string, securable_name string, column_name string, tag_key string, tag_value string"


def _with_policies(spark, folder, policies):
    """The made-up people under policies for a table tagged by its catalog."""
    readers.register_masks(spark)
    register_sql_function(spark, "mask_all", "value STRING", "STRING", "'?'")
    tags = spark.createDataFrame([("CATALOG", "lake", None, "kind", "PII"), ("COLUMN", "lake.crm.people", "email", "mail", None)], TAGS)
    people, principals = (readers.parquet_relation(f"{folder}/{t}.parquet") for t in ("pii_people", "principals"))
    return readers.publish_with_policies(spark, "people_governed", people, "lake.crm.people", policies, tags, principals, READER)


def test_policies_combine_filters_and_spare_exempt_readers(spark, people):
    folder, set_groups = people
    rule = lambda name, condition, **more: readers.Policy(name, "lake.crm", ("kind", "PII"), row_filter=condition, **more)
    ids = lambda *policies: sorted(r.id for r in _with_policies(spark, folder, policies).collect())
    assert ids(rule("a", "id > 1"), rule("b", "id < 4")) == [2, 3]
    assert ids(rule("a", "id > 1"), rule("b", "id < 4", exempt=("gulf",))) == [2, 3, 4, 5]
    assert ids(rule("a", "id > 1", exempt=(READER,))) == [1, 2, 3, 4, 5]
    assert ids(rule("a", "id > 1", readers=("lakes",))) == [1, 2, 3, 4, 5]
    assert ids(rule("a", "id > 1", readers=("gulf",))) == [2, 3, 4, 5]
    assert ids(readers.Policy("other", "lake.cr", ("kind", "PII"), row_filter="false")) == [1, 2, 3, 4, 5]
    set_groups(("other@test", ["gulf"]))
    assert ids(rule("a", "id > 1", readers=("lakes",), exempt=("gulf",))) == [2, 3, 4, 5]


def test_different_masks_on_one_column_are_an_error(spark, people):
    mask = lambda name, function, **more: readers.Policy(name, "lake", ("kind", "PII"), mask=function, mask_tag="mail", **more)
    emails = lambda *policies: [r.email for r in _with_policies(spark, people[0], policies).orderBy("id").limit(1).collect()]
    assert emails(mask("a", "mask_email"), mask("b", "mask_email")) == ["***@x"]
    assert emails(mask("a", "mask_email", exempt=("gulf",)), mask("b", "mask_all")) == ["?"]
    with pytest.raises(Exception, match="several masks cover column email"):
        emails(mask("a", "mask_email"), mask("b", "mask_all"))


def test_row_filter_policy_keeps_entitled_states(spark, people):
    folder, _ = people
    spark.createDataFrame([("SCHEMA", "lake.crm", None, "table_sensitivity", "PII")], TAGS).write.parquet(f"{folder}/tag_assignments.parquet")
    ids = lambda **more: sorted(r.id for r in access.tag_policy_row_filter(spark, folder, READER, **more).collect())
    assert ids() == [1]
    assert ids(exempt=("gulf",)) == [1, 2, 3, 4, 5]
    assert ids(table_value="PHI") == [1, 2, 3, 4, 5]
    assert ids(scope="lake.sales") == [1, 2, 3, 4, 5]


def test_secured_view_bindings(spark):
    people = spark.createDataFrame([(i, "Texas" if i == 1 else "Ohio", "a@x" if i == 1 else "b@x") for i in range(1, 6)], "id bigint, state string, email string")
    view = ops.SecuredView(people, "people_bound")
    assert spark.table("people_bound").count() == 5
    view.set_row_filter(lambda df: df.where(readers.listed_rows("state", ["Texas"])))
    assert [r.id for r in spark.table("people_bound").collect()] == [1]
    view.set_mask("email", mask_email)
    assert [r.email for r in spark.table("people_bound").collect()] == ["***@x"]
    view.set_row_filter(None)
    view.set_mask("email", None)
    assert spark.table("people_bound").count() == 5
    assert spark.table("people_bound").where(F.col("email") == "a@x").count() == 1


def test_audit_counts_what_each_reader_can_read(spark, people):
    folder, set_groups = people
    spark.createDataFrame(
        [("CATALOG", "lake", None, "table_sensitivity", "PII"), ("COLUMN", access.PEOPLE_TABLE, "email", access.EMAIL_TAG, "")], TAGS
    ).write.parquet(f"{folder}/tag_assignments.parquet")
    groups = {"a": ["gulf", "lakes"], "b": ["analysts", "gulf", "lakes"], "c": ["full_access_group", "analysts"], "d": None, "e": [None, "aud"]}
    set_groups(*groups.items())
    audit = {r.principal: (r.visible_rows, r.masked_columns) for r in access.policy_access_per_reader(spark, folder).collect()}
    assert audit == {"a": (2, ["email"]), "b": (1, ["email"]), "c": (5, []), "d": (0, ["email"]), "e": (1, ["email"])}
    for reader, (visible, masked) in audit.items():
        rows = access.governed_people(spark, folder, reader).collect()
        assert len(rows) == visible and all(r.email.startswith("***") == bool(masked) for r in rows)


def test_email_like_values(spark):
    # Made-up values around the rules for addresses.
    values = ["a@b", " A@B.c ", "a@@b", "@b", "a@", "a b@c", "a@b\n", None, "", "a@b"]
    found = ops.email_like_values(spark.createDataFrame([(v, 1) for v in values], "v string, n int"), "t").collect()
    assert [tuple(r) for r in found] == [("t", "v", 9, 3)]


def test_all_readers_share_one_view(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    report = {}
    for r in access.protected_people_report(spark, folder).collect():
        report.setdefault(r.principal, set()).add((r.state, r.people, round(r.mean_income or 0, 4), r.emails))
    view = access.publish_people(spark, folder)
    privileged = spark.read.parquet(f"{folder}/principals.parquet").where(F.array_contains("groups", ops.FULL_ACCESS_GROUP)).first().principal
    for reader in (access.DEFAULT_READER, privileged, "nobody@test"):
        with readers.reading_as(spark, reader):
            got = {(r.state, r.people, round(r.mean_income or 0, 4), r.emails) for r in access.people_report(spark.table(view)).collect()}
        assert got == report.get(reader, set())
    assert len(report[access.DEFAULT_READER]) < len(report[privileged])
    assert spark.table(view).count() == 0


def test_shared_view_follows_memberships(spark, people):
    folder, set_groups = people
    view = access.publish_people(spark, folder)
    seen = lambda: {(r.id, r.email) for r in spark.table(view).collect()}
    with readers.reading_as(spark, READER):
        assert seen() == {(1, "***@x")}
        set_groups((READER, ["lakes"]), ("other@test", ["full_access_group"]))
        assert seen() == {(3, "***@x")}
        with readers.reading_as(spark, "other@test"):
            assert len(seen()) == 5 and (4, "d@x") in seen()
        set_groups((READER, None))
        assert seen() == set()
