"""Regression of a number on numeric and text features, fitted from sums.

A prediction is the mean target plus a weighted standardised value for each numeric
feature and a weighted effect for each category.  A category's effect is how far its
rows lie from the mean, shrunk towards 0 when they are few.  Effects are tables, so a
vocabulary of any size stays on the executors; only the weights, one per column, are
solved on the driver.

Rows come in folds, and a model leaves one fold out.  What a model is fitted on are
counts and sums over all folds minus those of the fold it leaves out, so one pass
serves any number of models.  The weights are learned on effects that also leave out
the row's own fold: else a rare category would seem to predict its own rows.  How much
the weights are shrunk is chosen on the folds the model may see, down to predicting the
mean: the strongest penalty whose error lies within one standard error of the least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, check_numeric_state
from rehablens.operators.outliers import to_long
from rehablens.operators.ranks import exact_quantiles
from rehablens.storage import materialize, write_table

#: A category with this many rows gets half of its own effect.
SHRINKAGE_ROWS = 5
#: Candidate penalties, in shares of a feature's own sum of squares; the last one leaves the mean alone.
PENALTIES = (0.0, 0.01, 0.1, 0.3, 1.0, 3.0, 10.0, 100.0, float("inf"))


def fold_of(keys: list[str], folds: int, seed: int = 42) -> Column:
    """A fold from 0 to ``folds`` - 1, fixed by the seed and the keys."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(folds)).cast("int")


def _categories(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per categorical feature: ``keep``, column and category."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("category")) for c in CATEGORICAL_FEATURES])
    return rows.select(*keep, F.inline(pairs))


def _numeric_states(rows: DataFrame, models: list[int]) -> DataFrame:
    """Per model and numeric feature: median, then mean and scale after filling gaps with the median."""
    spark = rows.sparkSession
    others = F.explode(F.filter(F.array(*map(F.lit, models)), lambda m: m != F.col("fold"))).alias("model")
    counts = to_long(rows, ["fold"], NUMERIC_FEATURES).groupBy("fold", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(spark, counts.select("column", "value", "n", others), "numeric-counts")
    sizes = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).select("n", others).groupBy("model").agg(F.sum("n").alias("rows"))
    medians = exact_quantiles(counts, "value", {"median": 0.5}, ["model", "column"], weight="n")
    names = spark.createDataFrame([(c, i) for i, c in enumerate(NUMERIC_FEATURES)], "column string, position int")
    state = sizes.join(F.broadcast(names)).join(medians, ["model", "column"], "left")
    missing = F.col("rows") - F.col("n_values")
    totals = counts.groupBy("model", "column").agg(F.sum(F.col("n") * F.col("value")).alias("total"))
    state = state.join(totals, ["model", "column"], "left").withColumn("mean", (F.col("total") + missing * F.col("median")) / F.col("rows"))
    squares = counts.join(F.broadcast(state.select("model", "column", "mean")), ["model", "column"]).groupBy("model", "column").agg(
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2)).alias("squares"))
    std = F.sqrt((F.col("squares") + missing * F.pow(F.col("median") - F.col("mean"), 2)) / F.col("rows"))
    return state.join(squares, ["model", "column"], "left").select(
        "model", "column", "position", "median", "mean", F.when(std == 0, 1.0).otherwise(std).alias("scale"))


def _products(rows: DataFrame, width: int) -> DataFrame:
    """Per model and fold, the sums of ``x[i] * x[j]`` over its rows: model, fold, place (``i * width + j``) and total."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            model, fold = (batch.column(c).to_numpy() for c in ("model", "fold"))
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            for f, g in set(zip(model.tolist(), fold.tolist())):
                own = x[(model == f) & (fold == g)]
                sums[f, g] = sums.get((f, g), 0) + own.T @ own
        for (f, g), total in sums.items():
            n = total.size
            yield pa.RecordBatch.from_arrays([pa.array([f] * n, pa.int32()), pa.array([g] * n, pa.int32()), pa.array(range(n), pa.int32()),
                                              pa.array(total.ravel())], ["model", "fold", "place", "total"])

    return rows.select("model", "fold", "x").mapInArrow(multiply, "model int, fold int, place int, total double").groupBy(
        "model", "fold", "place").agg(F.sum("total").alias("total"))


def _solved(sums: dict[int, np.ndarray]) -> np.ndarray:
    """Intercept and weights from each visible fold's sums of products of (1, features, target)."""
    def weights(total: np.ndarray, penalty: float) -> np.ndarray:
        left, right = total[:-1, :-1].copy(), total[:-1, -1]
        if np.isinf(penalty):
            return np.r_[right[0] / left[0, 0], np.zeros(len(right) - 1)]
        left[1:, 1:] += np.diag(penalty * np.diag(left)[1:])
        return np.linalg.lstsq(left, right, rcond=None)[0]

    total = sum(sums.values())
    if len(sums) < 2:
        return weights(total, np.inf)
    errors = []
    for penalty in PENALTIES:
        left_out = [(np.r_[weights(total - own, penalty), -1.0], own) for own in sums.values()]
        errors.append([w @ own @ w / own[0, 0] for w, own in left_out])
    means, spread = np.mean(errors, axis=1), np.std(errors, axis=1, ddof=1) / np.sqrt(len(sums))
    least = int(np.argmin(means))
    return weights(total, max(p for p, m in zip(PENALTIES, means) if m <= means[least] + spread[least]))


class AdditiveModel:
    """Fitted models, as tables: ``numeric`` per model and column, ``effects`` per model, column and category.

    ``weight`` and ``adds`` are what a standardised value counts and what a category adds;
    ``numeric`` also holds each model's ``base``.
    """

    def __init__(self, numeric: DataFrame, effects: DataFrame):
        self.numeric, self.effects = numeric, effects

    def save(self, path: str) -> None:
        write_table(self.numeric, f"{path}/numeric")
        write_table(self.effects, f"{path}/effects")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        return cls(spark.read.parquet(f"{path}/numeric"), spark.read.parquet(f"{path}/effects"))

    def predict(self, rows: DataFrame, keys: list[str], model: Column) -> DataFrame:
        """``keys`` and ``predicted``; ``keys`` tell rows apart.  Gaps take medians, and unseen categories add nothing."""
        rows = rows.select(*keys, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, model.alias("model"))
        # Effects have a row per distinct text: merged, as their small files say little about the memory they take.
        added = _categories(rows, [*keys, "model"]).join(self.effects.hint("merge"), ["model", "column", "category"]).groupBy(*keys).agg(
            F.sum("adds").alias("added"))
        # One row per model.
        state = self.numeric.groupBy("model").agg(F.first("base").alias("base"), F.map_from_entries(F.collect_list(
            F.struct("column", F.struct("median", "mean", "scale", "weight")))).alias("of"))
        numbers = sum((F.coalesce(F.col(c).cast("double"), F.col("of")[c]["median"]) - F.col("of")[c]["mean"])
                      / F.col("of")[c]["scale"] * F.col("of")[c]["weight"] for c in NUMERIC_FEATURES)
        based = rows.join(F.broadcast(state), "model").select(*keys, (F.col("base") + numbers).alias("based"))
        return based.join(added.hint("merge"), keys, "left").select(*keys, (F.col("based") + F.coalesce("added", F.lit(0.0))).alias("predicted"))


def fit_models(rows: DataFrame, keys: list[str], target: str, folds: int, models: list[int]) -> AdditiveModel:
    """One model for each fold in ``models``, fitted on all other folds; ``rows`` have a ``fold`` from 0 to ``folds`` - 1."""
    spark = rows.sparkSession
    rows = rows.withColumn("target", F.col(target).cast("double"))
    numeric = materialize(spark, _numeric_states(rows, models), "numeric-state")
    check_numeric_state(numeric)

    # Rows and target sums of every fold, and of every category by fold.
    in_fold = {g: F.col("fold") == g for g in range(folds)}
    size = F.array(*[F.count_if(here).cast("double") for here in in_fold.values()])
    total = F.array(*[F.coalesce(F.sum(F.when(here, F.col("target"))), F.lit(0.0)) for here in in_fold.values()])
    overall = rows.agg(size.alias("n"), total.alias("total")).first()
    categories = materialize(spark, _categories(rows, ["fold", "target"]).where("category IS NOT NULL").groupBy("column", "category").agg(
        size.alias("n"), total.alias("total")), "category-sums")

    def effect(f: int, mean: Column, own: Column | None = None) -> Column:
        """A category's effect over all folds but ``f`` and the row's ``own``."""
        # A sum written out is compiled; functions over arrays are not, and this runs for every category of every row.
        n, total = (sum((F.col(c)[g] if own is None else F.when(own == g, 0.0).otherwise(F.col(c)[g]) for g in range(folds) if g != f), F.lit(0.0))
                    for c in ("n", "total"))
        return (total - n * mean) / (n + SHRINKAGE_ROWS)

    def mean_without(*left_out: int) -> float:
        n, total = (sum(x for g, x in enumerate(overall[c]) if g not in left_out) for c in ("n", "total"))
        return total / n if n else 0.0

    # The effects that a row's features take while the weights are learned, for every model.
    own = [effect(f, F.array(*[F.lit(mean_without(f, g)) for g in range(folds)])[F.col("fold")], F.col("fold")).alias(f"own_{k}")
           for k, f in enumerate(models)]
    seen = _categories(rows, [*keys, "fold"]).join(categories.hint("merge"), ["column", "category"]).select(*keys, "column", *own)
    # Numbers, not arrays of them: those are aggregated by hashing, without a sort.
    seen = seen.groupBy(*keys).agg(*[F.max(F.when(F.col("column") == c, F.col(f"own_{k}"))).alias(f"own_{k}_{c}")
                                     for k in range(len(models)) for c in CATEGORICAL_FEATURES])
    wide = rows.select(*keys, "fold", "target", *NUMERIC_FEATURES).join(seen.hint("merge"), keys, "left")
    states = {(r["model"], r["column"]): r for r in numeric.collect()}  # a few rows per model

    def features(k: int, f: int) -> Column:
        numbers = [(F.coalesce(F.col(c).cast("double"), F.lit(s["median"])) - s["mean"]) / s["scale"]
                   for c in NUMERIC_FEATURES for s in [states[f, c]]]
        effects = [F.coalesce(F.col(f"own_{k}_{c}"), F.lit(0.0)) for c in CATEGORICAL_FEATURES]
        return F.struct(F.lit(f).alias("model"), F.array(F.lit(1.0), *numbers, *effects, F.coalesce("target", F.lit(0.0))).alias("x"))

    each = wide.select("fold", F.inline(F.array(*[features(k, f) for k, f in enumerate(models)]))).where("fold <> model")
    width = 2 + len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES)
    sums: dict[int, dict[int, np.ndarray]] = {f: {} for f in models}
    for r in _products(each, width).collect():  # at most models times folds times width squared rows
        sums[r["model"]].setdefault(r["fold"], np.zeros(width * width))[r["place"]] = r["total"]
    sums = {f: {g: own.reshape(width, width) for g, own in of.items()} for f, of in sums.items()}

    solved = {f: _solved(own) for f, own in sums.items()}
    columns = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    weights = spark.createDataFrame([(f, c, float(w[0]), float(v)) for f, w in solved.items() for c, v in zip(columns, w[1:])],
                                    "model int, column string, base double, weight double")
    adds = F.inline(F.array(*[F.struct(F.lit(f).alias("model"), effect(f, F.lit(mean_without(f))).alias("effect"))
                              for f in models]))
    effects = categories.select("column", "category", adds).join(F.broadcast(weights), ["model", "column"]).select(
        "model", "column", "category", (F.col("effect") * F.col("weight")).alias("adds"))
    return AdditiveModel(numeric.join(F.broadcast(weights), ["model", "column"]), effects)
