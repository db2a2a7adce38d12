"""Fitted preparation state and the trained regression can be found and used again."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rehablens.operators.regression import AdditiveModel, _products, fit_models
from rehablens.plans import prepare


def test_saved_state_transforms_new_rows(spark, data_dir, tmp_path):
    state = str(tmp_path / "state")
    prepare.fit_features(spark, os.path.join(data_dir, "sf0.001"), state)
    fitted = prepare.FittedFeatures.load(spark, state)
    known = fitted.vocabulary.where("column = 'department'").first()
    row = {"patient_id": 1, "treatment_key": "t", "age": None, "n_conditions": 2.0, "minutes": 20.0, "treatment": "unseen",
           "diagnoses": None, "body_sites": None, "department": known["category"], "allergies": None, "chronic_conditions": None}
    kinds = {"patient_id": "long", "age": "double", "n_conditions": "double", "minutes": "double"}
    new = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in row))
    features = {r["feature"]: (r["feature_index"], r["value"]) for r in fitted.transform(new, prepare.ROW_KEY).collect()}
    numeric = {r["column"]: r for r in fitted.numeric.collect()}
    for name, value in (("age", numeric["age"]["median"]), ("n_conditions", 2.0), ("minutes", 20.0)):
        n = numeric[name]
        assert abs(features[name][1] - (value - n["mean"]) / n["scale"]) < 1e-9
    assert features[f"department={known['category']}"] == (known["feature_index"], 1.0)
    assert not any(f.startswith("treatment=") for f in features)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_regression_beats_the_mean_and_is_saved(spark, data_dir, tmp_path, size):
    location = str(tmp_path / "model")
    result = prepare.sessions_regression(spark, os.path.join(data_dir, size), location).toPandas()
    errors = spark.read.parquet(f"{location}/errors").first()
    rmse = float(((result["predicted"] - result["sessions"]) ** 2).mean() ** 0.5)
    assert errors["n_test"] == len(result) > 0
    assert abs(errors["rmse"] - rmse) < 1e-6
    assert rmse < errors["baseline_rmse"]
    assert AdditiveModel.load(spark, f"{location}/model").effects.count()


def test_cross_validation_keeps_patients_apart_and_beats_the_mean(spark, data_dir, tmp_path):
    location = str(tmp_path / "folds")
    rows = prepare.cross_validate_sessions(spark, os.path.join(data_dir, "sf0.01"), location).toPandas()
    assert rows.groupby("patient_id").fold.nunique().max() == 1 and np.isfinite(rows.predicted).all()
    assert rows.drop_duplicates("patient_id").fold.value_counts(normalize=True).between(0.15, 0.25).all()
    errors = spark.read.parquet(f"{location}/errors").toPandas().set_index("fold")
    assert (errors.rmse < errors.baseline_rmse).all()
    for f, own in rows.groupby("fold"):
        mean = rows.sessions[rows.fold != f].mean()
        assert abs(errors.baseline_rmse[f] - ((own.sessions - mean) ** 2).mean() ** 0.5) < 1e-9


def test_a_model_never_sees_the_fold_it_leaves_out(spark):
    rng = np.random.default_rng(1)
    texts = ["treatment", "diagnoses", "body_sites", "department", "allergies", "chronic_conditions"]
    rows = [(k, int(k % 3), float(rng.integers(90)), float(rng.integers(3)), None if k % 7 == 0 else 20.0, *rng.choice(list("abcd"), 6).tolist(),
             float(rng.integers(30))) for k in range(300)]
    schema = "id long, fold int, age double, n_conditions double, minutes double, " + ", ".join(f"{c} string" for c in texts) + ", y double"
    df = spark.createDataFrame(rows, schema)
    changed = df.withColumn("y", F.when(F.col("fold") == 1, F.col("y") * 100 + 7).otherwise(F.col("y")))
    a, b = ({r.id: r.predicted for r in fit_models(d, ["id"], "y", 3, [0, 1, 2]).predict(df, ["id"], F.col("fold")).collect()}
            for d in (df, changed))
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a if k % 3 == 1)
    assert any(abs(a[k] - b[k]) > 1 for k in a if k % 3 != 1)


def test_workbook_predictions_depend_on_their_own_row(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = prepare.predict_workbook_sessions(spark, base).toPandas()
    known = got[got.sessions.notna()]
    assert len(known) and np.isfinite(got.predicted).all() and not got.duplicated(["patient_id", "treatment"]).any()
    train = prepare.prepare_model_table(spark, base).agg(F.avg("sessions")).first()[0]
    assert ((known.predicted - known.sessions) ** 2).mean() < ((train - known.sessions) ** 2).mean()


def test_rows_are_not_gathered_to_join_their_predictions(spark, tmp_path):
    for name in ("sessions", "predicted"):
        spark.range(1000).select("id", F.lit(1.0).alias(name)).write.parquet(str(tmp_path / name))
    both = prepare.with_predictions(spark.read.parquet(str(tmp_path / "sessions")), spark.read.parquet(str(tmp_path / "predicted")), ["id"])
    assert both.count() == 1000
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_sums_of_products_are_added_up_by_model_and_fold(spark):
    rows = [(m, g, [1.0, float(i), float(i * g - m)]) for i in range(40) for m in (0, 1) for g in (0, 1, 2) if m != g]
    df = spark.createDataFrame(rows, "model int, fold int, x array<double>").repartition(3)
    found = {(r.model, r.fold, r.place): r.total for r in _products(df, 3).collect()}
    assert found == {(m, g, 3 * i + j): sum(x[i] * x[j] for a, b, x in rows if (a, b) == (m, g))
                     for m, g, _ in rows for i in range(3) for j in range(3)}
