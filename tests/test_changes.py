"""Change-data jobs: SQL checks and the laws of change application."""

import datetime as dt
import json
import random

import pytest

from strata.operators import cdc
from strata.plans import changes
from strata.streaming import cdc as stream_cdc
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (changes.cdc_apply_snapshot, changes.SNAPSHOT_SQL),
    (changes.cdc_batch_audit, changes.AUDIT_SQL),
    (changes.cdc_orphan_changes, changes.ORPHANS_SQL),
    (changes.person_history, changes.HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, job, sql, which):
    folder = f"{tables_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


SCHEMA = "id bigint, name string, age int, operation string, operation_date timestamp, batch_id int"


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def _log():
    # Made-up change log: reversed batches, a repeat, a tie at one instant,
    # a delete of an unknown key, an insert after a delete and a late update.
    return [
        (1, "ann", 19, "INSERT", _t(15), 1), (2, "bob", 31, "INSERT", _t(15), 1), (3, "cy", 26, " Insert", _t(15), 1),
        (1, "ann", 22, "update", _t(16), 2), (2, "bob", 35, "UPDATE", _t(16), 2), (3, None, None, "DELETE", _t(16), 2),
        (1, "ann", 22, "update", _t(16), 3), (9, None, None, "DELETE", _t(16), 3), (3, "cy", 27, "INSERT", _t(17), 3),
        (2, "bob", 40, "UPDATE", _t(16), 3), (4, "dee", None, "UPSERT", _t(16), 3),
        (5, "eve", 50, "UPDATE", _t(18), 4), (5, "eve", 51, "DELETE", _t(17), 5),
    ]


def test_snapshot_rules(spark):
    got = {r.id: (r.name, r.age) for r in cdc.apply_snapshot(spark.createDataFrame(_log(), SCHEMA)).collect()}
    assert got == {1: ("ann", 22), 2: ("bob", 40), 3: ("cy", 27), 5: ("eve", 50)}


def test_batch_order_and_repeats_do_not_matter(spark):
    rows = _log()
    want = rows_of_spark(cdc.apply_snapshot(spark.createDataFrame(rows, SCHEMA)))
    rng = random.Random(1)
    for _ in range(3):
        batches = sorted({r[-1] for r in rows})
        rng.shuffle(batches)
        state = None
        for b in batches + batches[:2]:
            state = cdc.merge_batch(state, spark.createDataFrame([r for r in rows if r[-1] == b], SCHEMA))
            state = spark.createDataFrame(state.collect(), state.schema)
        assert rows_of_spark(cdc.current_rows(state)) == want


def test_stream_merge_survives_restart(spark, tmp_path):
    rows = _log()
    landing = tmp_path / "landing"
    for b in sorted({r[-1] for r in rows}):
        spark.createDataFrame([r for r in rows if r[-1] == b], SCHEMA).coalesce(1).write.parquet(
            str(landing / f"batch={b:04d}"))
    schema = spark.read.parquet(str(landing / "batch=0001")).schema
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def run(max_files):
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(str(landing)))
        q = stream_cdc.start_merge(stream, state, ckpt, available_now=False)
        q.processAllAvailable()
        q.stop()

    run(1)
    run(1)
    got = rows_of_spark(stream_cdc.replica(spark, state))
    assert got == rows_of_spark(cdc.apply_snapshot(spark.createDataFrame(rows, SCHEMA)))
    assert len(stream_cdc.versions(spark, state)) >= 5


def test_bucketed_merge_survives_restart(spark, tmp_path):
    rows = _log()
    landing = tmp_path / "landing"
    for b in sorted({r[-1] for r in rows}):
        spark.createDataFrame([r for r in rows if r[-1] == b], SCHEMA).coalesce(1).write.parquet(
            str(landing / f"batch={b:04d}"))
    schema = spark.read.parquet(str(landing / "batch=0001")).schema
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    for _ in range(2):
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 2)
                  .option("recursiveFileLookup", "true").parquet(str(landing)))
        stream_cdc.start_merge(stream, state, ckpt, bucket_keys=4).awaitTermination()
    got = rows_of_spark(stream_cdc.replica(spark, state))
    assert got == rows_of_spark(cdc.apply_snapshot(spark.createDataFrame(rows, SCHEMA)))


def _send(spark, tmp_path, rows, state, bucket_keys=4):
    """Stream made-up changes into the replica as one batch of a stream of their own."""
    folder = str(tmp_path / f"changes-{len(list(tmp_path.iterdir()))}")
    changes = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    changes.write.parquet(folder)
    stream_cdc.start_merge(spark.readStream.schema(changes.schema).parquet(folder), state, f"{folder}-checkpoint", bucket_keys=bucket_keys).awaitTermination()


def test_replica_starts_from_a_copied_table(spark, tmp_path):
    state = str(tmp_path / "state")
    table = spark.createDataFrame([(1, "ann", 19, _t(15)), (2, "bob", 31, _t(15)), (3, "cy", 26, _t(15))], "id bigint, name string, age int, updated_at timestamp")
    stream_cdc.seed(table, state, bucket_keys=4)
    _send(spark, tmp_path, [(1, "ann", 20, "UPDATE", _t(16), 1), (2, None, None, "DELETE", _t(16), 1), (3, "old", 1, "UPDATE", _t(14), 1)], state)
    assert {(r.id, r.name, r.age) for r in stream_cdc.replica(spark, state).collect()} == {(1, "ann", 20), (3, "cy", 26)}


def test_crash_before_publishing_loses_nothing(spark, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    _send(spark, tmp_path, [(i, "ann", 19, "INSERT", _t(15), 1) for i in range(20)], state)
    change = [(1, "ann", 20, "UPDATE", _t(16), 2)]

    def crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as broken:
        broken.setattr(stream_cdc, "write_text", crash)
        with pytest.raises(Exception, match="made-up crash"):
            _send(spark, tmp_path, change, state)
    assert {r.age for r in stream_cdc.replica(spark, state).collect()} == {19}
    _send(spark, tmp_path, change, state)
    ages = {r.id: r.age for r in stream_cdc.replica(spark, state).collect()}
    assert ages == {i: 20 if i == 1 else 19 for i in range(20)}
    one, two = (json.loads((tmp_path / "state" / "versions" / v).read_text())["buckets"] for v in stream_cdc.versions(spark, state))
    assert len(one) > 4 and len(one.keys() - two.keys()) + sum(one[b] != two[b] for b in one.keys() & two.keys()) == 1


def test_buckets_stay_small_as_the_replica_grows(spark, tmp_path):
    state, most = str(tmp_path / "state"), 50
    rows = [(i, "ann", 19, "INSERT", _t(15), 1) for i in range(3000)]
    for part in (rows[:30], rows[30:300], rows[300:]):
        _send(spark, tmp_path, part, state, most)
    number, version = stream_cdc.current_version(spark, state)
    assert sum(keys for _, keys in version["buckets"].values()) == 3000
    assert max(keys for _, keys in version["buckets"].values()) <= 2 * most
    _send(spark, tmp_path, [(7, "ann", 20, "UPDATE", _t(16), 2), (5000, "new", 1, "INSERT", _t(16), 2)], state, most)
    after = stream_cdc.current_version(spark, state)[1]["buckets"]
    assert sum(keys for bucket, (folder, keys) in after.items() if version["buckets"].get(bucket, [None])[0] != folder) <= 4 * most
    assert {r.id: r.age for r in stream_cdc.replica(spark, state).collect()} == {i: 19 for i in range(3000)} | {7: 20, 5000: 1}


def test_history_periods(spark):
    got = sorted((r.id, r.age, r.valid_from, r.valid_to) for r in cdc.history(spark.createDataFrame(_log(), SCHEMA)).collect())
    assert got == [
        (1, 19, _t(15), _t(16)), (1, 22, _t(16), None),
        (2, 31, _t(15), _t(16)), (2, 40, _t(16), None),
        (3, 26, _t(15), _t(16)), (3, 27, _t(17), None),
        (5, 50, _t(18), None),
    ]


def test_history_within_one_day(spark):
    rows = [(1, "ann", h, "UPDATE", _t(15, h), 1) for h in (3, 9, 20)] + [(1, None, None, "DELETE", _t(17), 2)]
    got = sorted((r.age, r.valid_to) for r in cdc.history(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(3, _t(15, 9)), (9, _t(15, 20)), (20, _t(17))]


def test_copy_without_change_times_ignores_earlier_changes(spark, tmp_path):
    state = str(tmp_path / "state")
    table = spark.createDataFrame([(1, "ann", 19), (2, "bob", 31)], "id bigint, name string, age int")
    for _ in range(2):
        stream_cdc.seed(table, state, bucket_keys=4, copied_at=_t(15))
    _send(spark, tmp_path, [(1, "old", 1, "UPDATE", _t(14, 23), 1), (7, "gone", 1, "INSERT", _t(3), 1), (2, "bob", 32, "UPDATE", _t(15), 1)], state)
    stream_cdc.seed(table, state, bucket_keys=4, copied_at=_t(15))
    assert {(r.id, r.name, r.age, r.updated_at) for r in stream_cdc.replica(spark, state).collect()} == {(1, "ann", 19, None), (2, "bob", 32, _t(15))}
