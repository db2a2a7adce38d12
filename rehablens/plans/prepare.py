"""The preparation job: from export rows to train/test feature rows for a
regression on planned sessions.

Steps, in order: collapse to one row per patient and treatment; fill the
unknown sentinel; lump one-off treatments and diagnoses planned at 15
sessions; normalise the text columns; fill gaps with the treatment's most
frequent value; drop rows without a target; split 80/20; fit imputation,
scaling and one-hot state on the training rows; transform both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rehablens.functions.text import normalize_text
from rehablens.operators.clean import derive_sheet_columns, fill_unknown
from rehablens.operators.collapse import model_grain
from rehablens.operators.features import (
    ROW_KEY,
    category_vocabulary as fit_vocabulary,
    check_numeric_state,
    fill_by_group_mode as fill_modes,
    lump_rare,
    numeric_state,
    train_test_split,
    transform_features,
)
from rehablens.operators.regression import AdditiveModel, fit_models, fold_of
from rehablens.plans.common import model_rows
from rehablens.plans.intake import ingest_workbooks
from rehablens.storage import materialize, new_location, write_table

MODEL_COLUMNS = [
    "patient_id", "treatment_key", "treatment", "sessions", "age", "minutes", "n_conditions",
    "diagnoses", "body_sites", "department", "allergies", "chronic_conditions",
]
GROUP_FILLED = ["diagnoses", "body_sites", "department"]
NORMALIZED = ["diagnoses", "body_sites", "department", "allergies", "chronic_conditions"]


def model_grain_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per patient and cleaned treatment; sessions averaged, rows without sessions kept."""
    return model_rows(spark, base_dir)


def lump_rare_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-off treatments and diagnoses relabelled as other where sessions equal 15."""
    mg = model_rows(spark, base_dir).select("patient_id", "treatment", "sessions", "diagnoses")
    out = lump_rare(lump_rare(mg, "treatment", "treatment_lumped"), "diagnoses", "diagnoses_lumped")
    return out.select("patient_id", "treatment", "sessions", "diagnoses",
                      "treatment_lumped", "diagnoses_lumped")


def fill_by_group_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing diagnoses, body sites and departments filled with their treatment's mode."""
    mg = model_rows(spark, base_dir).select("patient_id", "treatment", *GROUP_FILLED)
    return fill_modes(mg, "treatment", GROUP_FILLED)


def prepared_rows(grain: DataFrame) -> DataFrame:
    """The model table: filled, lumped, normalised, mode-filled, rows with a target only."""
    spark = grain.sparkSession
    # Each lookup step joins its input with an aggregate of that input, so
    # the collapsed rows and the lumped rows are written once and read back
    # rather than derived again for every branch of the plan.
    df = materialize(spark, grain, "model_grain").withColumn("treatment_key", F.col("treatment"))
    df = fill_unknown(df, ["chronic_conditions", "allergies"])
    df = lump_rare(df, "treatment", "treatment")
    df = lump_rare(df, "diagnoses", "diagnoses")
    df = df.withColumns({c: normalize_text(F.col(c)) for c in NORMALIZED})
    df = fill_modes(materialize(spark, df, "model_lumped"), "treatment", GROUP_FILLED)
    df = fill_unknown(df, ["allergies", "chronic_conditions"])
    return df.where(F.col("sessions").isNotNull()).select(*MODEL_COLUMNS)


def prepare_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-grain table ready for the duration regression (see :func:`prepared_rows`)."""
    return prepared_rows(model_rows(spark, base_dir))


def split_rows(prepared: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return train_test_split(prepared, ROW_KEY, test_fraction, seed)


def _prepared_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table written once; the split reads it more than once."""
    return materialize(spark, prepare_model_table(spark, base_dir), "model_table")


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the model table: exactly ceil(0.2 n) test rows, seed 42."""
    return split_rows(_prepared_table(spark, base_dir)).select(*ROW_KEY, "split")


def _split_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table with its split, written once so both sides see the same rows."""
    return materialize(spark, split_rows(_prepared_table(spark, base_dir)), "model_split")


def numeric_feature_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training medians, then mean and population std of the imputed values, per numeric feature."""
    train = _split_table(spark, base_dir).where(F.col("split") == "train")
    state = numeric_state(train)
    check_numeric_state(state)
    return state


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mode and sorted one-hot vocabulary of each categorical feature."""
    train = _split_table(spark, base_dir).where(F.col("split") == "train")
    return fit_vocabulary(train)


class FittedFeatures:
    """Fitted preparation state, persisted as two small tables under one folder.

    ``numeric`` holds one row per numeric feature (median, mean, scale) and
    ``vocabulary`` one row per category.  Saving and loading the tables lets
    new rows be transformed exactly as the training rows were.
    """

    def __init__(self, numeric: DataFrame, vocabulary: DataFrame):
        self.numeric = numeric
        self.vocabulary = vocabulary

    @classmethod
    def fit(cls, train: DataFrame) -> "FittedFeatures":
        state = numeric_state(train)
        check_numeric_state(state)
        return cls(state, fit_vocabulary(train))

    def save(self, path: str) -> None:
        write_table(self.numeric, f"{path}/numeric")
        write_table(self.vocabulary, f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedFeatures":
        return cls(spark.read.parquet(f"{path}/numeric"), spark.read.parquet(f"{path}/vocabulary"))

    def transform(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        return transform_features(rows, self.numeric, self.vocabulary, keys)


def fitted_features(spark: SparkSession, split: DataFrame, path: str | None = None) -> FittedFeatures:
    """Fit on the training rows, save the state in the new folder ``path``, and load it back."""
    path = path or new_location(spark, "feature_state")
    FittedFeatures.fit(split.where(F.col("split") == "train")).save(path)
    return FittedFeatures.load(spark, path)


def fit_features(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Long sparse feature rows of both sides, from state fitted on the training rows.

    The state is saved in the new folder ``state``, from which
    :meth:`FittedFeatures.load` reads it to transform other rows.
    """
    split = _split_table(spark, base_dir)
    fitted = fitted_features(spark, split, state)
    return fitted.transform(split, ROW_KEY + ["split"]).select(
        *ROW_KEY, "split", "feature", F.col("feature_index").cast("int"), "value"
    )


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole preparation job, written as train and test feature rows with the target.

    Output rows are ``(patient_id, treatment_key, split, sessions, feature,
    feature_index, value)``, partitioned by split on disk.
    """
    split = _split_table(spark, base_dir)
    fitted = fitted_features(spark, split)
    rows = fitted.transform(split, ROW_KEY + ["split", "sessions"]).select(
        *ROW_KEY, "split", "sessions", "feature", F.col("feature_index").cast("int"), "value"
    )
    path = new_location(spark, "prepared_features")
    write_table(rows, path, partition_by=["split"])
    return spark.read.parquet(path)


#: The training rows are learned from in so many parts; the rows to predict are a part of their own.
TRAINING_FOLDS = 5


def fit_sessions_model(spark: SparkSession, split: DataFrame, path: str) -> AdditiveModel:
    """Fit the regression of sessions on the training rows, save it in the new folder ``path``, and load it back."""
    train = split.where(F.col("split") == "train").withColumn("fold", fold_of(["patient_id"], TRAINING_FOLDS))
    fit_models(train, ROW_KEY, "sessions", TRAINING_FOLDS + 1, [TRAINING_FOLDS]).save(path)
    return AdditiveModel.load(spark, path)


def with_predictions(rows: DataFrame, predicted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows beside their predictions.

    Both sides have a row per key.  Written rows take so little space that Spark would
    expect them to fit in memory, gather them on the driver and send them to every
    task; sorted and merged, they need no more memory the more there are.
    """
    return rows.join(predicted.hint("merge"), keys)


def _errors(baseline: str) -> list[Column]:
    """Row count, root mean squared error of ``predicted``, and that of ``baseline``."""
    return [
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("sessions"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col(baseline) - F.col("sessions"), 2))).alias("baseline_rmse"),
    ]


def sessions_regression(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Fit a regression of sessions on the training rows; predict the test rows.

    The new folder ``location`` gets the trained ``model`` and its ``errors``:
    the test error and that of always predicting the mean training sessions.
    Test targets are joined only after predicting.
    """
    split = _split_table(spark, base_dir)
    location = location or new_location(spark, "sessions_model")
    model = fit_sessions_model(spark, split, f"{location}/model")
    test = split.where(F.col("split") == "test")
    predicted = model.predict(test.drop("sessions"), ROW_KEY, F.lit(TRAINING_FOLDS))
    result = materialize(spark, with_predictions(test.select(*ROW_KEY, "sessions"), predicted, ROW_KEY), "predicted")
    mean_train = split.where(F.col("split") == "train").agg(F.avg("sessions")).scalar()
    write_table(result.withColumn("mean", mean_train).agg(*_errors("mean")), f"{location}/errors")
    return result.select(*ROW_KEY, "sessions", "predicted")


def cross_validate_sessions(spark: SparkSession, base_dir: str, location: str | None = None, folds: int = 5) -> DataFrame:
    """Predict every row by a model that has seen no row of its patient.

    All rows of a patient share a fold, and each fold is predicted by a model fitted
    on the others.  The new folder ``location`` gets each fold's error and that of
    predicting the mean sessions of the other folds.
    """
    rows = _prepared_table(spark, base_dir).withColumn("fold", fold_of(["patient_id"], folds))
    models = fit_models(rows, ROW_KEY, "sessions", folds, list(range(folds)))
    predicted = models.predict(rows.drop("sessions"), ROW_KEY, F.col("fold"))
    result = materialize(spark, with_predictions(rows.select(*ROW_KEY, "fold", "sessions"), predicted, ROW_KEY), "cross-validated")
    sums = result.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("sessions").alias("total"))
    everything = Window.partitionBy()  # one row per fold
    means = sums.select("fold", F.try_divide(F.sum("total").over(everything) - F.col("total"),
                                             F.sum("n").over(everything) - F.col("n")).alias("mean"))
    errors = result.join(F.broadcast(means), "fold").groupBy("fold").agg(*_errors("mean"))
    write_table(errors, f"{location or new_location(spark, 'cross_validation')}/errors")
    return result


def rows_to_predict(grain: DataFrame) -> DataFrame:
    """New rows with the texts of the model table, each made from its own row alone.

    Lumping rare texts and filling gaps by treatment look at other rows and at the
    target, so neither is done: a text that the model does not know adds nothing.
    """
    df = fill_unknown(grain, ["chronic_conditions", "allergies"])
    df = df.withColumns({c: normalize_text(F.col(c)) for c in NORMALIZED})
    return fill_unknown(df, GROUP_FILLED).withColumn("treatment_key", F.col("treatment"))


def predict_workbook_sessions(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Planned sessions of the patients in uploaded workbooks, by the model trained on the export.

    ``location`` is a folder with a ``model`` that :func:`sessions_regression` has
    saved; without it, a model is trained first.
    """
    if location is None:
        location = new_location(spark, "sessions_model")
        fit_sessions_model(spark, _split_table(spark, base_dir), f"{location}/model")
    rows = materialize(spark, model_grain(derive_sheet_columns(ingest_workbooks(spark, base_dir))), "workbook-rows")
    model = AdditiveModel.load(spark, f"{location}/model")
    predicted = model.predict(rows_to_predict(rows.drop("sessions", "treatment_duration")), ROW_KEY, F.lit(TRAINING_FOLDS))
    return with_predictions(rows.select("patient_id", "treatment", "sessions"),
                            predicted.withColumnRenamed("treatment_key", "treatment"), ["patient_id", "treatment"])
