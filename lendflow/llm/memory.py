"""Memory tuning that keeps the footprint of Python workers small and stable.

Batch processing repeatedly allocates and frees the same memory. By default, large blocks are
returned to the operating system each time, and the resulting page faults can cost more than the
work itself, especially on virtual machines whose host reclaims free pages.
"""

from __future__ import annotations

import ctypes
import gc
import platform
from functools import cache

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Buffers up to about this size are allocated from the JVM's pool.
ARROW_BATCH_BYTES = 1 << 20
# glibc mallopt parameters: M_TRIM_THRESHOLD (free memory to retain) and M_MMAP_THRESHOLD (largest
# block allocated from the heap).
MALLOC_OPTIONS = {-1: 512 << 20, -3: 32 << 20}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


@cache
def reuse_freed_memory() -> None:
    """Make NumPy and Arrow share one heap that retains freed memory. Runs once per worker."""
    # Spark runs garbage collection after every task, which would otherwise scan all loaded modules.
    gc.freeze()
    if platform.libc_ver()[0] == "glibc":
        pa.set_memory_pool(pa.system_memory_pool())
        for option, value in MALLOC_OPTIONS.items():
            ctypes.CDLL(None).mallopt(option, value)
