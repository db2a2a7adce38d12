"""Preparing the model-grain table for a regression on planned sessions.

Fitted state (medians, means, scales, modes and vocabularies) is computed on
training rows only, as small tables, and applied to both sides by joins and
projections, so transforming is a narrow map over the rows.  The split is an
exact-size, seed-stable hash split computed without sorting the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rehablens.operators.clean import OTHER, UNKNOWN
from rehablens.operators.collapse import most_counted
from rehablens.operators.outliers import to_long
from rehablens.operators.ranks import exact_quantiles, row_numbers
from rehablens.storage import reuse

NUMERIC_FEATURES = ["age", "n_conditions", "minutes"]
CATEGORICAL_FEATURES = [
    "treatment", "diagnoses", "body_sites", "department", "allergies", "chronic_conditions",
]
ROW_KEY = ["patient_id", "treatment_key"]


def lump_rare(
    df: DataFrame, col: str, out: str, target: str = "sessions", target_value: float = 15.0,
    label: str = OTHER,
) -> DataFrame:
    """Relabel values seen in exactly one row as ``label`` where ``target`` equals ``target_value``.

    Counts cover every row (nulls not counted); a null stays null.  The counts
    are one aggregation joined back by value.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("__count"))
        .where(F.col("__count") == 1)
    )
    joined = df.join(counts, col, "left")
    rare = (F.col("__count") == 1) & (F.col(target) == target_value)
    return joined.withColumn(out, F.when(rare, F.lit(label)).otherwise(F.col(col))).drop("__count")


def fill_by_group_mode(
    df: DataFrame, key: str, columns: list[str], fallback: str = UNKNOWN
) -> DataFrame:
    """Fill nulls with the most frequent value of the same group, else ``fallback``.

    The values are counted per group, and the modes taken from the counts are joined back.
    """
    values = df.select(F.col(key), F.posexplode(F.array(*[F.col(c) for c in columns])).alias("part", "text"))
    counts = values.where("text IS NOT NULL").groupBy(key, "part", "text").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy(key).agg(
        *[most_counted("n", "text", F.col("part") == k).alias(f"__mode_{c}") for k, c in enumerate(columns)])
    joined = df.join(modes, key, "left")
    filled = {
        c: F.when(F.col(key).isNull(), F.col(c)).otherwise(
            F.coalesce(F.col(c), F.col(f"__mode_{c}"), F.lit(fallback))
        )
        for c in columns
    }
    return joined.withColumns(filled).select(*df.columns)


def split_hash(keys: list[str], seed: int) -> Column:
    """A 64-bit hash of the seed and the row key, fixed for a given key."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def train_test_split(
    df: DataFrame, keys: list[str], test_fraction: float = 0.2, seed: int = 42,
    prefix_bits: int = 16,
) -> DataFrame:
    """Assign ``split`` = 'test' to exactly ``ceil(test_fraction * n)`` rows, else 'train'.

    Rows are ordered by a hash of the seed and their key, and the first ones
    go to the test side.  Instead of sorting everything, rows are counted per
    hash prefix (at most ``2**prefix_bits`` rows, so the running totals are a
    small table), whole prefixes below the cut go to test, and only the rows
    of the one prefix that straddles the cut are ranked.  Membership depends
    only on the seed and the key, not on partitioning or input order; keys
    must be unique for the size to be exact.
    """
    shift = 64 - prefix_bits
    hashed = df.withColumns(
        {
            "__h": split_hash(keys, seed),
            "__prefix": F.shiftrightunsigned(split_hash(keys, seed), shift),
        }
    )
    # At most 2**prefix_bits rows; checkpointed because the cut is read from it several times.
    per_prefix = reuse(hashed.groupBy("__prefix").agg(F.count(F.lit(1)).alias("__k")))
    n = per_prefix.agg(F.coalesce(F.sum("__k"), F.lit(0))).scalar()
    quota = F.ceil(n.cast("double") * F.lit(float(test_fraction))).cast("long")
    cum = per_prefix.withColumn(
        "__cum", F.sum("__k").over(Window.orderBy("__prefix").rowsBetween(Window.unboundedPreceding, 0))
    )
    cut = cum.where(F.col("__cum") >= quota).agg(F.min("__prefix").alias("p"))
    cut_prefix = cut.select("p").scalar()
    before_cut = cum.where(F.col("__prefix") < cut_prefix).agg(
        F.coalesce(F.sum("__k"), F.lit(0)).alias("b")
    ).select("b").scalar()
    boundary = hashed.where(F.col("__prefix") == cut_prefix)
    ranked = boundary.withColumn(
        "__rank",
        F.row_number().over(Window.partitionBy("__prefix").orderBy("__h", *keys)),
    ).withColumn("split", F.when(F.col("__rank") <= quota - before_cut, "test").otherwise("train"))
    rest = hashed.where(
        (F.col("__prefix") != cut_prefix) | cut_prefix.isNull()
    ).withColumn("split", F.when(F.col("__prefix") < cut_prefix, "test").otherwise("train"))
    out_cols = df.columns + ["split"]
    return rest.select(*out_cols).unionByName(ranked.select(*out_cols))


def numeric_state(train: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per numeric column: training median, then mean and population std after imputation.

    ``scale`` is the std, or 1 when the std is 0.  A column with no training
    value has no median; :func:`check_numeric_state` turns that into an error.
    """
    long = to_long(train, [], columns)
    medians = exact_quantiles(long, "value", {"median": 0.5}, ["column"]).select("column", "median")
    names = train.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column string, position int"
    )
    med = names.join(medians, "column", "left")
    # Mean and population std of the imputed values, from sums over non-null values
    # and the number of nulls that take the median.
    sums = train.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(c).alias(f"c|{c}") for c in columns],
        *[F.sum(F.col(c).cast("double")).alias(f"s|{c}") for c in columns],
    )
    per_col = sums.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(c).alias("column"), F.col("__rows").alias("rows"),
                         F.col(f"`c|{c}`").alias("nn"), F.col(f"`s|{c}`").alias("total"))
                for c in columns
            ])
        )
    )
    base = med.join(per_col, "column")
    mean = (F.coalesce(F.col("total"), F.lit(0.0)) + (F.col("rows") - F.col("nn")) * F.col("median")) / F.col("rows")
    with_mean = base.withColumn("mean", mean)
    dev = to_long(train, [], columns).join(with_mean.select("column", "mean"), "column").groupBy("column").agg(
        F.sum(F.pow(F.col("value") - F.col("mean"), 2)).alias("ss")
    )
    out = with_mean.join(dev, "column", "left").withColumn(
        "std",
        F.sqrt(
            (F.coalesce(F.col("ss"), F.lit(0.0))
             + (F.col("rows") - F.col("nn")) * F.pow(F.col("median") - F.col("mean"), 2))
            / F.col("rows")
        ),
    )
    return out.select(
        "column", "position", "median", "mean", "std",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def check_numeric_state(state: DataFrame) -> None:
    """Raise naming the columns that had no training value (bounded: one row per column)."""
    missing = [r["column"] for r in state.where(F.col("median").isNull()).select("column").collect()]
    if missing:
        raise ValueError(f"no non-null training values for numeric feature(s): {', '.join(missing)}")


def category_vocabulary(
    train: DataFrame, columns: list[str] = CATEGORICAL_FEATURES, first_index: int = 3
) -> DataFrame:
    """Per categorical column: training mode and the sorted categories after mode imputation.

    ``position`` is the 0-based place within the column, ``feature_index``
    continues after the ``first_index`` numeric features.
    """
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("category"))
                            for c in columns])).alias("kv")
    ).select("kv.column", "kv.category")
    counts = long.where("category IS NOT NULL").groupBy("column", "category").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy("column").agg(most_counted("n", "category", F.lit(True)).alias("mode"))
    cats = (
        long.join(F.broadcast(modes), "column")
        .select("column", F.coalesce("category", "mode").alias("category"), "mode")
        .where(F.col("category").isNotNull())
        .distinct()
    )
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    numbered = row_numbers(cats, ["column"], [F.asc("category")], "position")
    positioned = numbered.withColumns(
        {"position": (F.col("position") - 1).cast("int"), "col_order": order[F.col("column")]}
    )
    sizes = positioned.groupBy("column", "col_order").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.withColumn(
        "offset",
        F.sum("size").over(Window.orderBy("col_order").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
    ).select("column", "offset")
    return positioned.join(F.broadcast(offsets), "column").select(
        "column",
        "category",
        "position",
        (F.lit(first_index) + F.col("offset") + F.col("position")).cast("int").alias("feature_index"),
        (F.col("category") == F.col("mode")).alias("is_mode"),
    )


def transform_features(
    df: DataFrame, numeric: DataFrame, vocabulary: DataFrame, keys: list[str],
    numeric_columns: list[str] = NUMERIC_FEATURES, categorical_columns: list[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Long sparse feature rows ``keys + [feature, feature_index, value]``.

    Numeric features are imputed with the training median and standardised;
    each categorical value, imputed with the training mode, gives a row with
    value 1 when it is a training category.  Unseen values give no row.
    Both state tables are small (one row per column, one per category), and
    the vocabulary join is left to adaptive execution.
    """
    num_long = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                            for c in numeric_columns])).alias("kv"),
    ).select(*keys, "kv.column", "kv.x")
    num_rows = num_long.join(F.broadcast(numeric), "column").select(
        *keys,
        F.col("column").alias("feature"),
        F.col("position").alias("feature_index"),
        ((F.coalesce(F.col("x"), F.col("median")) - F.col("mean")) / F.col("scale")).alias("value"),
    )
    modes = vocabulary.where("is_mode").select("column", F.col("category").alias("mode"))
    cat_long = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("category"))
                            for c in categorical_columns])).alias("kv"),
    ).select(*keys, "kv.column", "kv.category")
    imputed = cat_long.join(F.broadcast(modes), "column", "left").select(
        *keys, "column", F.coalesce("category", "mode").alias("category")
    )
    cat_rows = imputed.join(vocabulary.select("column", "category", "feature_index"),
                            ["column", "category"]).select(
        *keys,
        F.concat_ws("=", "column", "category").alias("feature"),
        "feature_index",
        F.lit(1.0).alias("value"),
    )
    return num_rows.unionByName(cat_rows)
