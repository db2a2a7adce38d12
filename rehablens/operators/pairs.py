"""Pairs of list items that occur together, and how a value differs with both, one or neither."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehablens.functions.numbers import nonempty_tokens, safe_divide
from rehablens.storage import materialize


def pair_effects(df: DataFrame, tokens_col: str, value: str, more_than: int = 5) -> DataFrame:
    """Counts and means of ``value`` for rows holding both tokens of a pair, only one, or neither.

    Tokens are the untrimmed, non-empty parts of the comma list in ``tokens_col``.  A pair
    can only be frequent if both its tokens are, so rarer tokens (held by ``more_than`` rows
    or fewer) are left out before any pair is formed.  Rows with equal lists are added up
    first: a list that many rows share forms its pairs once.  Only rows that hold both
    tokens are counted; the other three groups follow from the totals.
    """
    spark = df.sparkSession
    tokens = F.array_sort(F.array_distinct(nonempty_tokens(F.col(tokens_col))))
    lists = materialize(spark, df.groupBy(tokens.alias("tokens")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(value).alias("n"), F.sum(F.col(value).cast("double")).alias("total")), "token-lists")
    sums = [F.sum(c).alias(c) for c in ("rows", "n", "total")]
    each = lists.select("tokens", "rows", "n", "total", F.explode("tokens").alias("token"))
    frequent = materialize(spark, each.groupBy("token").agg(*sums).where(F.col("rows") > more_than), "frequent-tokens")

    kept = each.join(frequent.select("token"), "token", "left_semi").groupBy("tokens", "rows", "n", "total").agg(
        F.array_sort(F.collect_list("token")).alias("held"))
    # Every token with each later one of its list.
    later = F.transform("held", lambda a, k: F.transform(
        F.slice("held", k + 2, F.size("held")), lambda b: F.struct(a.alias("token_a"), b.alias("token_b"))))
    both = kept.select("rows", "n", "total", F.inline(F.flatten(later))).groupBy("token_a", "token_b").agg(*sums)

    def side(name: str) -> DataFrame:
        return frequent.select(F.col("token").alias(f"token_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in ("rows", "n", "total")])

    pairs = both.join(side("a"), "token_a").join(side("b"), "token_b")
    everything = lists.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_all") for c in ("rows", "n", "total")])
    pairs = pairs.join(F.broadcast(everything))  # one row
    groups = {"both": lambda c: F.col(c), "only_a": lambda c: F.col(f"{c}_a") - F.col(c), "only_b": lambda c: F.col(f"{c}_b") - F.col(c),
              "neither": lambda c: F.col(f"{c}_all") - F.col(f"{c}_a") - F.col(f"{c}_b") + F.col(c)}
    out = pairs.select("token_a", "token_b", *[of("rows").cast("long").alias(f"n_{g}") for g, of in groups.items()],
                       *[safe_divide(of("total"), of("n")).alias(f"mean_{g}") for g, of in groups.items()])
    m = {g: F.col(f"mean_{g}") for g in groups}
    return out.withColumns({"effect": m["both"] - m["neither"], "interaction": m["both"] - m["only_a"] - m["only_b"] + m["neither"]})
