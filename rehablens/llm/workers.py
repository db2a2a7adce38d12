"""Python workers: what they keep from task to task, and the code they need.

Spark reuses a worker for the tasks of any operator.  Something worth keeping, such as
an encoder with the words it knows, would otherwise stay in memory while all later
operators run.  So a worker keeps one thing at a time, and operators that keep nothing
call ``forget``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

import rehablens

#: What Spark sends to a worker at a time is limited by this setting.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_kept: dict[Hashable, Any] = {}


def forget() -> None:
    """Free what an earlier operator has kept in this worker."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """The thing kept under ``key``; made anew, in place of any other, if it is not there."""
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


@contextmanager
def batches_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Send workers at most ``size`` of rows at a time in the jobs that run inside the block.

    A batch exists several times at once: beside the JVM's heap, in the worker, and as
    Python texts there.  By default it may hold 10,000 documents, however long.
    """
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors, which need not have it installed."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(rehablens.__file__)))
    path = os.path.join(tempfile.mkdtemp(prefix="rehablens-"), "rehablens.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(os.path.join(root, "rehablens")):
            for name in names:
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    archive.write(file, os.path.relpath(file, root))
    spark.sparkContext.addPyFile(path)
