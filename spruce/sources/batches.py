"""A stored table that grows by batches, each written once to a folder of its own.

A batch costs what its own rows cost, however much is stored. It counts only
once it is complete: a writer that stops halfway leaves nothing to be seen, and
the same batch can be added again. One writer at a time may add batches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spruce.sources.sinks import is_complete


def batch_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each complete batch in ``path``, by the batch's name."""
    store = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = store.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(store)] if files.exists(store) else []
    return {n.rsplit(".", 1)[0]: os.path.join(path, n) for n in sorted(names) if is_complete(spark, os.path.join(path, n))}


def add_batch(rows: DataFrame, path: str, name: str) -> bool:
    """Write ``rows`` as batch ``name``; whether it was new. A complete batch of
    that name stays as it is. Each attempt has a folder of its own."""
    if name in batch_folders(rows.sparkSession, path):
        return False
    rows.write.mode("error").parquet(os.path.join(path, f"{name}.{uuid.uuid4().hex}"))
    return True


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all complete batches; none if there is no batch yet."""
    folders = batch_folders(spark, path).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
