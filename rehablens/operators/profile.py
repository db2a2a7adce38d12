"""Column profiles, frequency tables and descriptive statistics.

Each profile is one scan: columns are aggregated together, or unpivoted to
long ``(column, value)`` rows and counted with map-side combining, instead
of one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehablens.functions.numbers import safe_divide
from rehablens.operators.outliers import to_long
from rehablens.operators.ranks import exact_quantiles, row_numbers

DESCRIBE_PROBS = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type name, row count and non-null count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col("__rows").alias("rows"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles and max.

    Moments come from one aggregation over long ``(column, value)`` rows;
    quartiles from cumulative counts of distinct values per column.
    """
    long = to_long(df, [], columns)
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, "value", DESCRIBE_PROBS, ["column"]).drop("n_values")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (
        names.join(moments, "column", "left")
        .join(quarts, "column", "left")
        .select(
            "column",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean", "std", "min", "q25", "q50", "q75", "max",
        )
    )


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and distinct non-null value: its count and rank (count desc, value asc)."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return row_numbers(counts, ["column"], [F.desc("n"), F.asc("value")], "rank")


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: exact number of distinct non-null values and the row count; both 0 for an empty table."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value")
    per_column = long.groupBy("column").agg(
        F.count_distinct("value").alias("n_distinct"), F.count(F.lit(1)).alias("n_rows")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(per_column, "column", "left").fillna(0, ["n_distinct", "n_rows"]).select("column", "n_distinct", "n_rows")


def value_share(df: DataFrame, col: str, value: float) -> DataFrame:
    """Rows, rows where ``col`` equals ``value``, and their share (null with no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count_if(F.col(col) == value).alias("n_at_15"),
    ).withColumn("share", safe_divide(F.col("n_at_15").cast("double"), F.col("n_episodes")))


def group_mean(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: row count and mean of ``value``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_episodes"), F.avg(value).alias(f"{value}_mean")
    )
