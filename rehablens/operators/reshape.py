"""Reshaping: comma lists to rows, indicator encodings, long and wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehablens.functions.numbers import nonempty_tokens, split_tokens
from rehablens.functions.text import trim_whitespace
from rehablens.operators.ranks import row_numbers


def explode_tokens(
    df: DataFrame, col: str, keep: list[str], fill: str | None = None, strip: bool = False
) -> DataFrame:
    """One row per token of a comma list with its 1-based ``position``.

    With ``fill`` a null list reads as that value; without it, rows with a
    null list are left out.  Empty tokens are kept; ``strip`` trims each one.
    """
    src = F.col(col) if fill is None else F.coalesce(F.col(col), F.lit(fill))
    rows = df.where(src.isNotNull()) if fill is None else df
    exploded = rows.select(*keep, F.posexplode(split_tokens(src)).alias("pos", "token"))
    token = trim_whitespace(F.col("token")) if strip else F.col("token")
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), token.alias("token"))


def token_vocabulary(held: DataFrame) -> DataFrame:
    """Distinct tokens sorted by code point with a 0-based ``token_index``.

    The vocabulary is one row per distinct token, numbered in parallel.
    """
    distinct = held.select("token").distinct()
    numbered = row_numbers(distinct, [], [F.asc("token")], "token_index")
    return numbered.withColumn("token_index", (F.col("token_index") - 1).cast("int"))


def multi_hot(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Sparse indicator rows: one per row and distinct non-empty untrimmed token it holds."""
    held = df.select(*keys, F.explode(F.array_distinct(nonempty_tokens(F.col(col)))).alias("token"))
    return held.join(token_vocabulary(held), "token").select(*keys, "token", "token_index")


def melt(df: DataFrame, ids: list[str], values: list[str], name: str = "variable",
         value: str = "value") -> DataFrame:
    """Wide to long: one row per id and value column."""
    return df.unpivot(ids, values, name, value)


def pivot_means(df: DataFrame, index: str, column: str, labels: dict[str, str], value: str) -> DataFrame:
    """Mean of ``value`` per ``index`` for each label of ``column``, side by side.

    ``labels`` maps column values to output names; only rows with those
    values are read, and a known label list avoids the extra pass that
    discovering pivot values would need.
    """
    aggs = [F.avg(F.when(F.col(column) == lab, F.col(value))).alias(out) for lab, out in labels.items()]
    return df.where(F.col(column).isin(*labels)).groupBy(index).agg(*aggs)
