"""Exact ranks and quantiles without moving all rows into one task.

Everything starts from value counts: rows are first reduced to one row per
distinct value (and group), with map-side combining, so a value shared by a
third of the rows costs one row.  Cumulative counts over the distinct values
then give midranks and exact interpolated quantiles.

* Grouped: a running sum over a window partitioned by the group, which takes
  one task per group.  Groups with very many distinct values are cut into ranges
  of group and value instead: every range is summed in a task of its own and
  starts from the total of the group's earlier ranges.
* Global (no group): the distinct values are cut into ranges at approximate
  quantile boundaries (computed as one scalar subquery), a running sum is
  taken within each range in parallel, and the totals of earlier ranges (at
  most ``ranges`` rows, broadcast) are added.  The boundaries only affect
  balance; the ranks are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rehablens.storage import materialize, reuse

# A group with more distinct values than this is spread over several tasks.
HELD_VALUES = 1_000_000


def value_counts(
    df: DataFrame, value: str, by: list[str] = (), weight: str | None = None
) -> DataFrame:
    """``by + [value, n]``: number of rows (or summed ``weight``) per non-null value."""
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(n.alias("n"))


def cumulative_counts(counts: DataFrame, value: str, by: list[str] = (), ranges: int = 64) -> DataFrame:
    """Add ``cum`` (rows at or below the value) and ``total`` (rows in the group).

    ``counts`` holds one row per distinct ``by + [value]`` with its count ``n``.
    """
    by = list(by)
    running = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if by:
        counts = materialize(counts.sparkSession, counts, "value-counts")
        sizes = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("__values"), F.sum("n").alias("total"))
        crowded = materialize(counts.sparkSession, sizes.where(F.col("__values") > HELD_VALUES), "crowded-groups")
        held = Window.partitionBy(*by)
        w = held.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = {"cum": F.sum("n").over(w), "total": F.sum("n").over(held)}
        if crowded.isEmpty():
            return counts.withColumns(sums)
        crowded = crowded.select("total", *[F.col(c).alias(f"__{c}") for c in by])
        # A null group is a group too: match it null-safely.
        match = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
        spread = running_totals(counts.join(crowded, match).drop(*[f"__{c}" for c in by]), by, [F.col(value)], F.col("n"), "cum")
        return counts.join(crowded, match, "left_anti").withColumns(sums).unionByName(spread)
    counts = reuse(counts)
    probs = [i / ranges for i in range(1, ranges)]
    bounds = counts.select(F.percentile_approx(value, probs, 1000)).scalar()
    # Number of boundaries below the value: its first position in the sorted
    # boundaries-plus-value array, minus one.
    v = F.col(value).cast("double")
    ranged = counts.withColumn(
        "range_id",
        F.array_position(F.sort_array(F.concat(bounds.cast("array<double>"), F.array(v))), v) - 1,
    )
    within = ranged.withColumn(
        "cum_in_range",
        F.sum("n").over(Window.partitionBy("range_id").orderBy(value).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )),
    )
    # One row per range: bounded by ``ranges``, so the window and the broadcast are small.
    offsets = (
        ranged.groupBy("range_id")
        .agg(F.sum("n").alias("range_n"))
        .withColumn("offset", F.sum("range_n").over(running.orderBy("range_id")) - F.col("range_n"))
        .withColumn("total", F.sum("range_n").over(Window.partitionBy()))
        .select("range_id", "offset", "total")
    )
    return (
        within.join(F.broadcast(offsets), "range_id")
        .withColumn("cum", F.col("offset") + F.col("cum_in_range"))
        .drop("range_id", "offset", "cum_in_range")
    )


def midranks(counts: DataFrame, value: str, by: list[str] = ()) -> DataFrame:
    """Average 1-based rank of each distinct value: ``cum - (n - 1) / 2``.

    Returns ``by + [value, n, midrank, total]``.
    """
    cc = cumulative_counts(counts, value, by)
    return cc.select(
        *by, value, "n", (F.col("cum") - (F.col("n") - 1) / 2.0).alias("midrank"), "total"
    )


def tie_term(counts: DataFrame) -> Column:
    """Aggregate ``sum(t^3 - t)`` over groups of tied values, in doubles."""
    t = F.col("n").cast("double")
    return F.sum(t * t * t - t)


def quantiles_from_cumulative(
    cc: DataFrame, value: str, probs: dict[str, float], by: list[str] = ()
) -> DataFrame:
    """Interpolated quantiles read off cumulative counts.

    For probability ``q`` the position is ``(total - 1) * q`` among the
    sorted values (0-based); the quantile interpolates linearly between the
    values at the floor and the ceiling of that position.  ``probs`` maps
    output names to probabilities.
    """
    before = F.col("cum") - F.col("n")
    aggs = [F.first("total").alias("n_values")]
    for name, q in probs.items():
        pos = (F.col("total") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((before <= lo) & (lo < F.col("cum")), F.col(value))).alias(f"{name}__lo"))
        aggs.append(F.max(F.when((before <= hi) & (hi < F.col("cum")), F.col(value))).alias(f"{name}__hi"))
        aggs.append(F.first(pos - lo).alias(f"{name}__frac"))
    grouped = cc.groupBy(*by).agg(*aggs)
    out = [*by, F.col("n_values")]
    for name in probs:
        lo, hi, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__frac")
        out.append((lo + (hi - lo) * frac).cast("double").alias(name))
    return grouped.select(*out)


def exact_quantiles(
    df: DataFrame, value: str, probs: dict[str, float], by: list[str] = (), weight: str | None = None
) -> DataFrame:
    """Exact quantiles of ``value`` (nulls ignored) per group, with interpolation.

    A row counts as ``weight`` rows, if given.  Returns ``by + [n_values] + list(probs)``; groups with no non-null value
    are absent.
    """
    cc = cumulative_counts(value_counts(df, value, by, weight), value, by)
    return quantiles_from_cumulative(cc, value, probs, by)


def running_totals(
    df: DataFrame, by: list[str], order: list[Column], amount: Column, name: str
) -> DataFrame:
    """Sum of a positive ``amount`` up to each row of its ``by`` group, in ``order``, computed in parallel.

    A window partitioned by the group alone sorts a whole group in one
    task, however many rows it has.  Here rows are range-partitioned on
    ``by + order``, so a large group spans several tasks, and each task sums up
    its own rows.  These rows are written once: range boundaries are sampled, so
    only the stored rows tell what each task adds before the next one starts.
    ``order`` must make rows distinct within a group for the sums to be
    reproducible.
    """
    by = list(by)
    ranged = df.repartitionByRange(*by, *order).withColumn("__part", F.spark_partition_id())
    so_far = Window.partitionBy("__part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = materialize(df.sparkSession, ranged.withColumn("__local", F.sum(amount).over(so_far)), "summed")
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task and group; the ranges are contiguous, so at most tasks plus groups.
    offsets = (
        local.groupBy("__part", *by)
        .agg(F.max("__local").alias("__size"))
        .withColumn("__offset", F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
        .select(F.col("__part").alias("__o_part"), *[F.col(c).alias(f"__o_{c}") for c in by],
                "__offset")
    )
    # A null group is a group too: match it null-safely.
    match = [F.col("__part") == F.col("__o_part")]
    match += [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in by]
    return (
        local.join(offsets, match)
        .withColumn(name, F.col("__offset") + F.col("__local"))
        .drop("__part", "__local", "__offset", "__o_part", *[f"__o_{c}" for c in by])
    )


def row_numbers(
    df: DataFrame, by: list[str], order: list[Column], name: str = "rank"
) -> DataFrame:
    """Exact 1-based row numbers within each ``by`` group, in ``order`` (see :func:`running_totals`)."""
    return running_totals(df, by, order, F.lit(1), name).withColumn(name, F.col(name).cast("int"))
