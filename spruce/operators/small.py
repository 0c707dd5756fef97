"""Handling of small, fitted tables: a checked broadcast and bounded collects.

A fitted state (modes per group, a vocabulary, donor shares) is usually tiny,
but its size depends on the data. These helpers measure before they commit:
a table is broadcast, or brought to the driver, only after a bounded count
shows it is small; otherwise it stays distributed and joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a fitted table may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000
# Rows a fitted table may have and still be collected to the driver.
COLLECT_MAX_ROWS = 100_000


def bounded_collect(df: DataFrame, max_rows: int = COLLECT_MAX_ROWS) -> list | None:
    """All rows of ``df`` when there are at most ``max_rows``, else None.

    Reads at most ``max_rows + 1`` rows, so an unexpectedly large table costs
    a bounded amount of driver memory before it is rejected.
    """
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


# Up to this many rows a local table is written as literals in the plan.
LITERAL_MAX_ROWS = 32
# Up to this many entries a fitted mapping is applied as a literal map.
LITERAL_MAP_MAX = 64


def local_table(spark, rows: list, schema) -> DataFrame:
    """A small table built on the JVM side from rows held by the driver.

    Few rows become an inline literal relation (no Python worker is needed
    to read it). Both forms hold the same values, nulls included. ``schema``
    is a ``StructType`` or a DDL string.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if len(rows) <= LITERAL_MAX_ROWS:
        fields = schema.fields
        if not rows:
            return spark.createDataFrame([], schema)
        structs = [
            F.struct(*[F.lit(r[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)]) for r in rows
        ]
        return spark.range(1).select(F.inline(F.array(*structs)))
    return spark.createDataFrame([tuple(r) for r in rows], schema=schema)


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` as a small local table (broadcast in joins) when it has at most
    ``max_rows`` rows; otherwise ``df`` itself, which then joins by shuffle.

    The small case collects the rows once and rebuilds the table from them,
    so the fitted state is computed once and the join plan holds it as a
    literal relation instead of re-running the fit.
    """
    rows = bounded_collect(df, max_rows)
    if rows is None:
        return df
    return F.broadcast(local_table(df.sparkSession, rows, df.schema))
