"""How much text Spark hands to Python at once, and what Python keeps of it."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa
from pyspark.sql import SparkSession

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Limits the batches that this session sends to Python by their bytes, unless it has a limit already.

    By default only their rows are limited, so a batch of long texts could fill a task's memory."""
    if spark.conf.get(LIMIT, None) is None:
        spark.conf.set(LIMIT, size)


def give_back() -> None:
    """Returns freed memory to the system at the end of a task.

    Spark uses a Python process for many tasks, and it would keep what the largest of them took."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
