"""Chart-ready distribution summaries: box plots, histograms, densities, scatter points.

Every summary starts from counts per distinct value (map-side combined), so
work after the first shuffle grows with the number of distinct values, not
rows.  Densities evaluate a fixed grid (200 or 100 points) per distinct value
with ``sequence``/``posexplode`` and sum per grid point, which is a bounded
fan-out followed by partial aggregation, not a join of all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehablens.operators.ranks import cumulative_counts, quantiles_from_cumulative, value_counts
from rehablens.storage import reuse

BOX_PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_SQRT_2PI = math.sqrt(2.0 * math.pi)


def grouped_long(df: DataFrame, value: str, groupings: dict[str, Column]) -> DataFrame:
    """``(grouping, grp, value)`` rows: each row once per grouping where its group is not null."""
    entries = [F.struct(F.lit(name).alias("grouping"), expr.cast("string").alias("grp"))
               for name, expr in groupings.items()]
    return (
        df.select(F.col(value).cast("double").alias("value"), F.explode(F.array(*entries)).alias("g"))
        .select("g.grouping", "g.grp", "value")
        .where(F.col("grp").isNotNull() & F.col("value").isNotNull())
    )


def box_stats(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Per ``(grouping, grp)``: n, quartiles, whiskers and the count beyond the fences."""
    by = ["grouping", "grp"]
    vc = value_counts(long, "value", by)
    q = quantiles_from_cumulative(cumulative_counts(vc, "value", by), "value", BOX_PROBS, by)
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns({"lower": F.col("q1") - k * iqr, "upper": F.col("q3") + k * iqr})
    v, n = F.col("value"), F.col("n")
    whiskers = (
        vc.join(fences.select(*by, "lower", "upper"), by)
        .groupBy(*by)
        .agg(
            F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"),
            F.sum(F.when((v < F.col("lower")) | (v > F.col("upper")), n).otherwise(0)).alias("n_beyond"),
        )
    )
    return fences.join(whiskers, by).select(
        *by,
        F.col("n_values").cast("long").alias("n"),
        "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_beyond").cast("long").alias("n_beyond"),
    )


def _range(df: DataFrame, value: str):
    """Scalar subqueries for the smallest and largest value, widened by 0.5 when equal."""
    mm = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    lo = mm.select(F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo"))).scalar()
    hi = mm.select(F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi"))).scalar()
    return lo, hi


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts over ``[min, max]``; every bin listed, the maximum in the last.

    A value on an inner edge goes to the upper bin; bin edges are
    ``lo + i * w`` exactly as reported.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    # The range and the counts all read one checkpointed table of distinct values.
    vc = reuse(value_counts(vals, "v"))
    lo, hi = _range(vc, "v")
    w = (hi - lo) / float(bins)
    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / w) + 1, F.lit(1)), F.lit(bins))

    def edge(i: Column) -> Column:
        """Lower edge of bin ``i``."""
        return lo + (i - 1) * w

    binned = vc.withColumn("b0", guess.cast("int")).withColumn(
        "bin",
        F.when(F.col("v") < edge(F.col("b0")), F.col("b0") - 1)
        .when((F.col("b0") < bins) & (F.col("v") >= edge(F.col("b0") + 1)), F.col("b0") + 1)
        .otherwise(F.col("b0")),
    )
    counts = binned.groupBy("bin").agg(F.sum("n").alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lower"),
            (lo + F.col("bin") * w).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .where(lo.isNotNull())
    )


def _gaussian_sum(x: Column, v: Column, h: Column, c: Column) -> Column:
    return c * F.exp(-F.pow((x - v) / h, 2) / 2.0)


def kde(df: DataFrame, value: str, grid: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on ``grid`` points from min to max.

    ``scaled`` multiplies the density by ``n * w`` with ``w`` the histogram
    bin width, so it overlays a ``hist_bins``-bin histogram.  No rows when
    fewer than two values or no spread.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    # Every statistic below reads one checkpointed table of distinct values
    # and their counts; the spread is a two-pass weighted sum of squares.
    vc = reuse(value_counts(vals, "v"))
    first = vc.agg(
        F.sum("n").cast("double").alias("n"), (F.sum(F.col("n") * F.col("v")) / F.sum("n")).alias("m"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    )
    n = first.select("n").scalar()
    mean = first.select("m").scalar()
    lo, hi = first.select("lo").scalar(), first.select("hi").scalar()
    ss = vc.agg(F.sum(F.col("n") * F.pow(F.col("v") - mean, 2))).scalar()
    h = F.sqrt(F.try_divide(ss, n - 1)) * F.pow(n, -0.2)
    step = (hi - lo) / float(grid - 1)
    points = vc.select("v", "n", F.posexplode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point", "j"))
    x = lo + F.col("point") * step
    sums = points.groupBy("point").agg(F.sum(_gaussian_sum(x, F.col("v"), h, F.col("n"))).alias("k"))
    density = F.col("k") / (n * h * _SQRT_2PI)
    return (
        sums.where((n >= 2) & (h > 0))
        .select(
            F.col("point").cast("int").alias("point"),
            x.alias("x"),
            density.alias("density"),
            (density * n * (hi - lo) / float(hist_bins)).alias("scaled"),
            h.alias("bandwidth"),
        )
    )


def violin(df: DataFrame, group: str, value: str, grid: int = 100, cut: float = 2.0) -> DataFrame:
    """Per group: a Gaussian density on ``grid`` points from ``min - cut*h`` to ``max + cut*h``.

    Each row also carries the group's n, bandwidth and quartiles.  Groups
    with fewer than two values or no spread give no rows.
    """
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    vc = value_counts(vals, "v", ["g"])
    q = quantiles_from_cumulative(cumulative_counts(vc, "v", ["g"]), "v", BOX_PROBS, ["g"])
    stats = (
        vals.groupBy("g")
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
             F.min("v").alias("lo"), F.max("v").alias("hi"))
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
        .withColumn("x0", F.col("lo") - cut * F.col("h"))
        .withColumn("step", ((F.col("hi") + cut * F.col("h")) - F.col("x0")) / float(grid - 1))
        .join(q.drop("n_values"), "g")
    )
    points = (
        vc.withColumnRenamed("n", "c")
        .join(stats.select("g", "h", "x0", "step"), "g")
        .select("g", "v", "c", "h", "x0", "step",
                F.posexplode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point", "j"))
    )
    x = F.col("x0") + F.col("point") * F.col("step")
    sums = points.groupBy("g", "point").agg(
        F.sum(_gaussian_sum(x, F.col("v"), F.col("h"), F.col("c"))).alias("k")
    )
    return sums.join(stats, "g").select(
        F.col("g").alias(group),
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        (F.col("k") / (F.col("n") * F.col("h") * _SQRT_2PI)).alias("density"),
        F.col("n").cast("long").alias("n"),
        F.col("h").alias("bandwidth"),
        "q1", "median", "q3",
    )


def scatter_points(df: DataFrame, y: str, xs: dict[str, str]) -> DataFrame:
    """Weighted scatter points: per pair name and distinct ``(x, y)``, the row count."""
    entries = [F.struct(F.lit(name).alias("pair"), F.col(col).cast("double").alias("x"))
               for name, col in xs.items()]
    return (
        df.select(F.col(y).cast("double").alias("y"), F.explode(F.array(*entries)).alias("p"))
        .select("p.pair", "p.x", "y")
        .where(F.col("x").isNotNull())
        .groupBy("pair", "x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
    )
