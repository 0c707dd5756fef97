"""Pipeline stages on rows without an id and rows that share one."""

import os
import random

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spruce.llm.batches import SENT_ROWS_CONF

DOCS = "doc_id long, text string, lang string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, len(t or "")) for i, t, lang in rows], DOCS)


def sentence(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def found(docs):
    return sorted(((r.doc_id, r.text, r.lang) for r in docs.collect()), key=repr)


def test_cutting_passages_keeps_every_row(spark):
    a, b, c = map(sentence, "abc")
    rows = [(1, a, "x"), (None, b, "y"), (None, None, "z"), (3, c, "v"), (3, c, "w"), (4, a + b, "u")]
    cut = corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "")
    assert cut.columns == ["doc_id", "text", "lang", "n_chars"]
    assert found(cut) == sorted([(1, a, "x"), (None, b, "y"), (None, "", "z"), (3, c, "v"), (3, c, "w"), (4, b, "u")], key=repr)


def test_one_row_of_each_group_and_id_stays(spark):
    a, b, c, d, e = map(sentence, "abcde")
    rows = [(7, a, "x"), (2, a, "y"), (2, a, "y"), (None, a, "z"), (None, b, "x"), (None, b, "x"), (None, c, "x"), (5, d, "x"), (5, d, "x"), (6, e, "x")]
    one = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert found(one) == sorted([(2, a, "y"), (None, b, "x"), (None, c, "x"), (5, d, "x"), (6, e, "x")], key=repr)


def test_benchmark_copies_without_an_id_go_alone(spark, scratch_dir):
    item, a, b = map(sentence, "iab")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = [(None, item, "x"), (None, a, "x"), (3, item, "x"), (3, b, "x")]
    assert found(corpus_pipeline.drop_benchmark_copies(spark, documents(spark, rows), scratch_dir)) == sorted([(None, a, "x"), (3, b, "x")], key=repr)


def test_columns_named_like_the_stages_own_stay(spark):
    rows = documents(spark, [(7, sentence("a"), "x"), (9, sentence("a"), "y")]).withColumn("given_id", F.lit(5))
    (row,) = corpus_pipeline.keep_one_of_each_group(spark, rows, "").collect()
    assert row.doc_id == 7 and row.given_id == 5


def test_only_cut_characters_are_removed(spark):
    """Made-up bytes: a replacement character and marks of the text's own, and half a letter."""
    rows = spark.createDataFrame([(b"a\xef\xbf\xbdb \x01b\x01a " + "é".encode()[1:] + b"z" + "日".encode()[:2],)], "text binary")
    assert rows.select(corpus_pipeline._whole_characters(F.col("text").cast("string"))).first()[0] == "a�b \x01b\x01a z"


@pytest.mark.parametrize("before,after", [("10000", 1000), ("0", 1000), ("300", 300)])
def test_python_workers_get_few_texts_at_a_time(spark, before, after):
    given = spark.conf.get(SENT_ROWS_CONF)
    try:
        spark.conf.set(SENT_ROWS_CONF, before)
        docs = documents(spark, [(i, "a b", "x") for i in range(2500)]).coalesce(1)
        corpus_pipeline.cut_repeated_passages(spark, docs, "")
        sizes = docs.select("text").mapInArrow(lambda batches: (pa.record_batch([[b.num_rows]], ["n"]) for b in batches), "n long")
        assert max(r.n for r in sizes.collect()) == after
    finally:
        spark.conf.set(SENT_ROWS_CONF, given)


def test_run_packs_every_document_that_stays(spark, tiny_dir):
    pieces = corpus_pipeline.run(spark, tiny_dir).cache()
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("ids"), F.max("doc_tokens").alias("all"))
    assert whole.count() > 50 and whole.filter("ids <> all").isEmpty()
    full = pieces.groupBy("sequence_id").agg(F.sum("length").alias("ids"))
    assert full.filter("ids > 1024").isEmpty()


def test_run_on_empty_tables(spark, scratch_dir):
    documents(spark, []).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).isEmpty()
