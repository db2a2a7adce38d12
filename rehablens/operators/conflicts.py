"""Episode keys recorded with different diagnoses.

Rows are first reduced to distinct ``(key, diagnoses)`` pairs with map-side
combining, so repeated rows cost little.  The count of distinct diagnoses per
key is aggregated from the pairs and joined back, so that the diagnoses of a
crowded key never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehablens.operators.collapse import keys_present

CONFLICT_KEY = ["patient_id", "treatment", "sessions"]


def find_conflicts(clean: DataFrame, more_than: int = 0, keys=CONFLICT_KEY, col: str = "diagnoses") -> DataFrame:
    """Distinct ``col`` values of each key with more than ``more_than`` distinct non-null values.

    A null value gives its own row when present; ``n_diagnoses`` counts only
    non-null values.
    """
    pairs = clean.where(keys_present(clean, list(keys))).select(*keys, col).distinct()
    counts = pairs.groupBy(*keys).agg(F.count(col).alias("n_diagnoses"))
    return pairs.join(counts.where(F.col("n_diagnoses") > more_than), list(keys))


def conflict_summary(clean: DataFrame, thresholds=(0, 1), keys=CONFLICT_KEY, col: str = "diagnoses") -> DataFrame:
    """Per threshold: keys with more distinct non-null values than it, and their rows."""
    per_key = clean.where(keys_present(clean, list(keys))).groupBy(*keys).agg(
        F.count_distinct(col).alias("n_distinct"), F.count(F.lit(1)).alias("n_rows")
    )
    aggs = []
    for t in thresholds:
        aggs.append(F.count_if(F.col("n_distinct") > t).alias(f"k{t}"))
        aggs.append(F.coalesce(F.sum(F.when(F.col("n_distinct") > t, F.col("n_rows"))), F.lit(0)).alias(f"r{t}"))
    totals = per_key.agg(*aggs)
    entries = [
        F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"k{t}").cast("long").alias("n_keys"),
                 F.col(f"r{t}").cast("long").alias("n_rows"))
        for t in thresholds
    ]
    return totals.select(F.inline(F.array(*entries)))
