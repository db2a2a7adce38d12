"""The whole exploration, written as concurrent jobs, equals the standalone jobs."""

from __future__ import annotations

import math
import os
from collections import Counter

from rehablens.plans import episodes, explore, records


def _rows(df):
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) and not math.isnan(v) else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_exploration_tables_equal_standalone_jobs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    index = {r["name"]: r for r in explore.explore_treatments(spark, base).collect()}
    assert len(index) == 29
    standalone = {
        "describe_numeric": episodes.describe_numeric,
        "sessions_histogram": episodes.sessions_histogram,
        "sessions_density": episodes.sessions_density,
        "body_site_summary": episodes.body_site_summary,
        "treatment_profile": episodes.treatment_profile,
        "episode_anomalies": episodes.episode_anomalies,
        "top_condition_effects": episodes.top_condition_effects,
        "compare_nationality_cohorts": records.compare_nationality_cohorts,
    }
    for name, job in standalone.items():
        expected = job(spark, base)
        written = spark.read.parquet(index[name]["location"]).select(*expected.columns)
        assert index[name]["rows"] == written.count()
        assert _rows(written) == _rows(expected), name
