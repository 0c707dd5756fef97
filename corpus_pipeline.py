"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on, with the columns they came with; the last returns packed pieces. What a
stage returns is written as Parquet and read again before the next one starts.
Rows need no id, and ids may repeat: stages judge each row by itself. Stages let
the session send fewer rows at a time to Python, since each holds a whole text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spruce.llm import decontaminate, packing, repeats, simhash, toxicity
from spruce.llm.batches import send_few_rows
from spruce.session import materialize

#: Documents that score this or more are rejected.
TOXIC = 0.3


def _given_id(docs: DataFrame) -> str:
    """A column name that ``docs`` does not use yet."""
    name = "given_id"
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with their real id as ``_given_id`` and a ``doc_id`` that is a row's own.

    Ids that name one row each are kept. Otherwise rows get numbers, which are
    written with them, so that they stay the same."""
    given = docs.withColumn(_given_id(docs), F.col("doc_id"))
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return given
    return materialize(given.withColumn("doc_id", F.monotonically_increasing_id()), "rows")


def _without(docs: DataFrame, reject: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` but for the rows that ``reject`` names by ``doc_id``, among rows as
    ``_numbered`` gives them. The rejected ids are written, so Spark knows their
    size and moves the texts only if they are many."""
    send_few_rows(docs.sparkSession)
    rows = _numbered(docs)
    rejected = materialize(reject(rows).select("doc_id").distinct(), "rejected")
    return rows.join(rejected, "doc_id", "left_anti").withColumn("doc_id", F.col(_given_id(docs))).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = toxicity.fit_sample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _without(docs, lambda rows: toxicity.score(rows, model).filter(F.col("score") >= TOXIC))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id stays; one without
    an id stays only if none has any. Of rows that share an id, one stays."""

    def others(rows: DataFrame) -> DataFrame:
        ids = rows.select("doc_id", F.col(_given_id(docs)).alias("given_id"))
        groups = simhash.near_duplicates(rows, shingle=3, distance=3).select("doc_id", "component_id").join(ids, "doc_id")
        first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("given_id").alias("unnamed"), "given_id", "doc_id")).alias("first")).select("first.*")
        unnamed = F.when(F.col("unnamed"), F.col("doc_id")).alias("unnamed")
        return ids.join(first.groupBy("given_id", unnamed).agg(F.min("doc_id").alias("doc_id")), "doc_id", "left_anti")

    return _without(docs, others)


def _whole_characters(text: Column) -> Column:
    """``text`` without bytes that are no character. They turn into U+FFFD, so one
    that the text holds itself is written in another way meanwhile."""
    mark, broken = F.lit("\x01"), F.lit("\ufffd")
    text = F.replace(F.replace(text, mark, F.lit("\x01a")), broken, F.lit("\x01b"))
    text = F.replace(F.make_valid_utf8(text), broken, F.lit(""))
    return F.replace(F.replace(text, F.lit("\x01b"), broken), F.lit("\x01a"), mark)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of earlier documents are cut from the text; every document
    stays. Cuts fall between bytes: what is left of a character goes too."""
    send_few_rows(spark)
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    kept = repeats.remove_repeats(docs, rest).select("carried.*", F.col("kept").cast("string").alias("text"))
    kept = kept.withColumn("text", F.when(F.is_valid_utf8("text"), F.col("text")).otherwise(_whole_characters(F.col("text"))))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, lambda rows: decontaminate.contaminated(rows, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    send_few_rows(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pieces(packing.pack(docs, tokenizer, length=1024, end_id=0))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return functools.reduce(lambda d, stage: materialize(stage[1](spark, d, tables_dir), "stage"), STAGES, docs)
