"""Reading the small-area (LSOA) rank tables and the saved lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spruce.operators.relational import union_sources

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), True),
        T.StructField("Value", T.StringType(), True),
        T.StructField("Encoding", T.IntegerType(), True),
    ]
)


def area_ranks(england: DataFrame, wales: DataFrame) -> DataFrame:
    """English and Welsh education ranks stacked as ``(lsoacode, edust_rank)``.

    Ranks are not rescaled: Welsh ranks stay on their own 1..n scale. Repeated
    rows are kept (a union, not a set union).
    """
    return union_sources(
        [
            (england, {"lsoacode": "lsoacode", "edust_rank": "edust_rank"}),
            (wales, {"local_area_2011_lsoa": "lsoacode", "education": "edust_rank"}),
        ],
        types={"lsoacode": "string", "edust_rank": "int"},
    )


def read_lookup(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A saved lookup table with its fixed schema; ``Value`` is always text."""
    reader = spark.read.format(fmt).schema(LOOKUP_SCHEMA)
    if fmt == "csv":
        reader = reader.options(
            header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="", encoding="UTF-8"
        )
    return reader.load(path)


def lookup_slice(lookup: DataFrame, column_name: str) -> DataFrame:
    """The ``(Value, Encoding)`` entries of one encoded column."""
    return lookup.where(F.col("column_name") == F.lit(column_name)).select(
        F.col("Value").cast("string").alias("Value"), F.col("Encoding").cast("int").alias("Encoding")
    )


def read_encoded_csv(
    spark: SparkSession, path: str, columns: dict[str, str], encoding: str = "ISO-8859-1", key: str | None = None
) -> DataFrame:
    """A CSV in a single-byte encoding (such as an area table), keeping the
    ``columns`` mapping of source header to output name; ``key`` names an
    output column that is kept as text."""
    df = spark.read.options(header=True, encoding=encoding, inferSchema=False).csv(path)
    out = df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()])
    if key:
        out = out.withColumn(key, F.col(key).cast("string"))
    return out
