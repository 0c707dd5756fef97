"""Helpers of the Arrow functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 256
#: Rows of texts that Spark sends to a Python worker at a time.
SENT_ROWS = 1000
SENT_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def send_few_rows(spark: SparkSession) -> None:
    """Let the session send at most ``SENT_ROWS`` rows at a time to its Python workers.

    Spark's default suits rows of numbers. So many texts take tens of megabytes,
    which each running task holds in the JVM and in Python. A smaller value that
    the session has already is kept, and results do not depend on it."""
    if not 0 < int(spark.conf.get(SENT_ROWS_CONF)) <= SENT_ROWS:
        spark.conf.set(SENT_ROWS_CONF, SENT_ROWS)


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[list[list]]:
    """The columns of at most ``rows`` rows at a time, as Python lists, so a
    task never holds more than a few whole texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(start, rows).columns]
