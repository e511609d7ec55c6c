"""Memory of Python tasks: how many texts travel at a time, and what is left behind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts are long rows: Spark's default of 10,000 a batch takes hundreds of MB on either side.
TEXTS = 500


def limit_text_batches(spark: SparkSession, rows: int = TEXTS) -> None:
    """Lower the session's Arrow batch size to ``rows``; a smaller setting stays as it is."""
    if not 0 < int(spark.conf.get(_SETTING)) <= rows:
        spark.conf.set(_SETTING, str(rows))


def tidy(task: Task) -> Task:
    """``task``, giving its memory back to the system at its end.

    Spark keeps a worker process for later tasks; what it has freed but not
    returned would count against the executor all that time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)
    return run
