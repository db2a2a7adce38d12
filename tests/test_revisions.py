"""Applying the revision feed: latest wins, deletes, unknown records, order independence."""

from __future__ import annotations

import datetime as dt
import itertools

from rehablens.operators.revisions import apply_revisions, latest_revisions, unknown_revisions
from rehablens.plans.intake import upsert_records
from rehablens.sources.export import RECORD_SCHEMA, REVISION_SCHEMA, SHEET_COLUMNS

T0 = dt.datetime(2024, 1, 1)


def _record(rid, treatment):
    vals = {c: None for c in SHEET_COLUMNS}
    vals.update(patient_id=rid * 10, treatment=treatment)
    return (rid, *[vals[c] for c in SHEET_COLUMNS], T0, T0)


def _revision(rev_id, rid, minutes, kind, treatment=None):
    vals = {c: None for c in SHEET_COLUMNS}
    if kind == "U":
        vals.update(patient_id=rid * 10, treatment=treatment)
    return (rev_id, rid, T0 + dt.timedelta(minutes=minutes), kind, *[vals[c] for c in SHEET_COLUMNS])


def test_latest_revision_wins_in_any_order(spark):
    records = spark.createDataFrame([_record(1, "a"), _record(1, "a"), _record(2, "b"), _record(3, "c")],
                                    RECORD_SCHEMA)
    revs = [
        _revision(10, 1, 5, "U", "a1"),
        _revision(11, 1, 5, "U", "a2"),   # same time, greater id wins
        _revision(12, 2, 1, "D"),
        _revision(13, 2, 0, "U", "b0"),   # older than the delete
        _revision(14, 9, 0, "U", "zz"),   # unknown record
        _revision(14, 9, 0, "U", "zz"),   # exact repeat
    ]
    results = set()
    for perm in itertools.islice(itertools.permutations(revs), 0, 720, 97):
        df = spark.createDataFrame(list(perm), REVISION_SCHEMA)
        out = apply_revisions(records, latest_revisions(df)).orderBy("record_id").collect()
        results.add(tuple((r["record_id"], r["treatment"], r["last_revision_id"]) for r in out))
    assert results == {((1, "a2", 11), (3, "c", None))}
    unknown = unknown_revisions(records, spark.createDataFrame(revs, REVISION_SCHEMA))
    assert [r["revision_id"] for r in unknown.collect()] == [14]


def test_update_can_set_null(spark):
    records = spark.createDataFrame([_record(1, "a")], RECORD_SCHEMA)
    revs = spark.createDataFrame([_revision(5, 1, 1, "U", None)], REVISION_SCHEMA)
    out = apply_revisions(records, latest_revisions(revs)).collect()[0]
    assert out["treatment"] is None and out["entered_at"] == T0
    assert out["last_revision_id"] == 5


def test_second_merge_updates_the_same_table(spark, tmp_path):
    table = str(tmp_path / "current")
    records = spark.createDataFrame([_record(1, "a"), _record(2, "b"), _record(2, "b")], RECORD_SCHEMA)
    first = spark.createDataFrame([_revision(10, 1, 5, "U", "a1"), _revision(11, 9, 0, "U", "zz")], REVISION_SCHEMA)
    upsert_records(records, first, table)
    # Record 3 is new, revision 9 is older than the one already merged.
    records = spark.createDataFrame([_record(2, "b"), _record(3, "c")], RECORD_SCHEMA)
    second = spark.createDataFrame([_revision(9, 1, 4, "U", "a0"), _revision(12, 2, 6, "D")], REVISION_SCHEMA)
    for _ in range(2):  # a repeated merge changes nothing
        out = upsert_records(records, second, table).orderBy("record_id").collect()
        assert [(r["record_id"], r["treatment"], r["last_revision_id"]) for r in out] == [(1, "a1", 10), (3, "c", None)]
    assert [r["revision_id"] for r in spark.read.parquet(f"{table}/unknown_revisions").collect()] == [11]
