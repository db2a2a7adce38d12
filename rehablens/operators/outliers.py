"""Interquartile-range outliers and per-group deviations.

Fences are computed once per column (a handful of rows) and joined to the
values with a broadcast whose size is the number of columns.  Per-group
statistics are one aggregation joined back by the group key; the join lets
adaptive execution broadcast the statistics when they are small and split
skewed keys when they are not, instead of a window that would put a whole
hot group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehablens.functions.numbers import safe_divide
from rehablens.operators.ranks import exact_quantiles

QUARTILES = {"q1": 0.25, "q3": 0.75}


def to_long(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    """``ids + [column, value]`` with one row per id and non-null value of ``columns``."""
    long = df.select(
        *ids,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in columns])
        ).alias("kv"),
    ).select(*ids, "kv.column", "kv.value")
    return long.where(F.col("value").isNotNull())


def iqr_fences(long: DataFrame, k: float = 1.5, by: list[str] = ("column",)) -> DataFrame:
    """Per group: ``n``, ``q1``, ``q3`` and the fences ``q1 - k*iqr``, ``q3 + k*iqr``."""
    q = exact_quantiles(long, "value", QUARTILES, list(by))
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by,
        F.col("n_values").alias("n"),
        "q1",
        "q3",
        (F.col("q1") - k * iqr).alias("lower"),
        (F.col("q3") + k * iqr).alias("upper"),
    )


def flag_outliers(long: DataFrame, fences: DataFrame, by: list[str] = ("column",)) -> DataFrame:
    """Join fences (one row per column, broadcast) and flag values strictly outside."""
    joined = long.join(F.broadcast(fences), list(by))
    return joined.withColumn(
        "is_outlier", (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    )


def outlier_rates(long: DataFrame, fences: DataFrame, columns: list[str]) -> DataFrame:
    """Per column of ``columns``: n, fences, the number of values outside and their percentage.

    A column without any value has n 0 and no fences.
    """
    flagged = flag_outliers(long, fences.select("column", "lower", "upper"))
    counts = flagged.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_outlier").alias("n_outliers")
    )
    return (
        long.sparkSession.createDataFrame([(c,) for c in columns], "column string")
        .join(fences.select("column", "q1", "q3", "lower", "upper"), "column", "left")
        .join(counts, "column", "left")
        .select(
            "column",
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            "q1",
            "q3",
            "lower",
            "upper",
            F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
            safe_divide(100.0 * F.col("n_outliers"), F.col("n")).alias("pct"),
        )
    )


def group_stats(df: DataFrame, key: str, value: str, extra_means: dict[str, str] = None) -> DataFrame:
    """Per group: episode count, mean and sample std of ``value``, plus means of others."""
    aggs = [
        F.count(F.lit(1)).alias("n_episodes"),
        F.avg(value).alias(f"{value}_mean"),
        F.stddev_samp(value).alias(f"{value}_std"),
    ]
    for out, col in (extra_means or {}).items():
        aggs.append(F.avg(col).alias(out))
    return df.groupBy(key).agg(*aggs)


def deviation_columns(value: str):
    """``diff``, ``ratio`` and ``zscore`` of ``value`` against its group's mean and std."""
    mean, std = F.col(f"{value}_mean"), F.col(f"{value}_std")
    return {
        "diff": F.abs(F.col(value) - mean),
        "ratio": safe_divide(F.col(value), mean),
        "zscore": safe_divide(F.col(value) - mean, std),
    }


def group_deviation(df: DataFrame, key: str, value: str) -> DataFrame:
    """Every row with its group's mean and std of ``value`` and its deviations."""
    stats = group_stats(df, key, value).drop("n_episodes")
    return df.join(stats, key).withColumns(deviation_columns(value))


def group_anomalies(
    df: DataFrame,
    key: str,
    value: str,
    extra_means: dict[str, str],
    more_than: int = 10,
    z: float = 3.0,
    ratio: float = 2.0,
) -> DataFrame:
    """Rows of groups with more than ``more_than`` rows whose ``|zscore| > z`` or ``ratio > ratio``.

    The group count, mean and std come from one aggregation; the inner join
    with the frequent groups is also the frequency filter.
    """
    stats = group_stats(df, key, value, extra_means).where(F.col("n_episodes") > more_than)
    scored = df.join(stats.drop("n_episodes"), key).withColumns(deviation_columns(value))
    return scored.where((F.abs(F.col("zscore")) > z) | (F.col("ratio") > ratio))
