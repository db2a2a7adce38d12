"""The review jobs against pandas on the raw tables, nulls and repeats included."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from rehablens.plans import episodes, records, reviews


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def clean(spark, folder):
    return records.clean_records(spark, folder).toPandas()


@pytest.fixture(scope="module")
def episode_rows(spark, folder):
    return episodes.episode_table(spark, folder).toPandas()


def test_first_records_list_the_conflicting_diagnoses(spark, folder, clean):
    got = reviews.first_record_per_diagnosis(spark, folder).toPandas()
    key = ["patient_id", "treatment", "sessions", "diagnoses"]
    conflicts = records.find_conflicts_job(spark, folder).toPandas()
    assert sorted(map(repr, got[key].itertuples(index=False))) == sorted(map(repr, conflicts[key].itertuples(index=False)))
    rows = clean.dropna(subset=key[:3]).sort_values(["entered_at", "record_id"])
    first = rows.drop_duplicates(key).set_index("record_id")
    assert set(got["record_id"]) <= set(first.index)


def test_monthly_counts_cover_all_episodes(spark, folder, clean, episode_rows):
    got = reviews.monthly_episode_counts(spark, folder).toPandas()
    assert got["n_episodes"].sum() == len(episode_rows)
    starts = clean.dropna(subset=["treatment", "sessions", "patient_id"]).groupby(["treatment", "sessions", "patient_id"])["entered_at"].min()
    want = starts.reset_index().assign(month=lambda d: d["entered_at"].dt.strftime("%Y-%m-01")).groupby(["treatment", "month"]).size()
    assert {(r.treatment, str(r.month)): r.n_episodes for r in got.itertuples()} == want.to_dict()


def test_patients(spark, folder, clean, episode_rows):
    got = reviews.patient_table(spark, folder).toPandas().set_index("patient_id")
    rows = clean.dropna(subset=["patient_id"]).groupby("patient_id")
    assert got["n_records"].to_dict() == rows["record_id"].nunique().to_dict()
    assert got["n_sexes"].to_dict() == rows["sex"].nunique().to_dict()
    assert got["n_episodes"].sum() == len(episode_rows)
    assert got["sessions_planned"].sum() == pytest.approx(episode_rows["sessions"].sum())
    # The most frequent value, ties to the smallest.
    want = rows["blood_type"].agg(lambda v: min(v.mode(), default=None))
    assert all(a == b or pd.isna(a) and pd.isna(b) for a, b in zip(got["blood_type"].reindex(want.index), want, strict=True))


def test_each_revised_record_has_one_latest_revision(spark, folder):
    got = reviews.revision_activity(spark, folder).toPandas()
    revisions = pd.read_parquet(os.path.join(folder, "record_revisions.parquet")).drop_duplicates("revision_id")
    assert (got.groupby("record_id")["is_latest"].sum() == 1).all()
    assert got["n_revisions"].sum() == len(revisions)


def test_sessions_by_sex_and_blood_type(spark, folder, episode_rows):
    got = reviews.sessions_by_sex_and_blood_type(spark, folder).toPandas().set_index(["sex", "blood_type"])
    groups = episode_rows.groupby(["sex", "blood_type"])["sessions"]
    assert got["n_episodes"].to_dict() == groups.size().to_dict()
    for column, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert got[column].to_dict() == pytest.approx(groups.quantile(q).to_dict())
