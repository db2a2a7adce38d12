"""A small worked table with hand-checked statistics, used by several tests."""

from __future__ import annotations

ROWS = [
    (1, "A", 0, 5.0, 5.0), (2, "A", 0, 10.0, 10.0), (3, "A", 0, 10.0, 10.0), (4, "A", 1, 20.0, 15.0),
    (5, "B", 0, 10.0, 10.0), (6, "B", 0, 15.0, 15.0), (7, "B", 1, 20.0, 15.0), (8, "B", 1, 20.0, 20.0),
    (9, "C", 0, 15.0, 15.0), (10, "C", 1, 25.0, 20.0), (11, "C", 1, 30.0, 30.0), (12, "C", 1, 20.0, 60.0),
]
SCHEMA = "id long, grp string, flag int, x double, y double"


def worked(spark, partitions: int = 3):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.repartition(partitions)
