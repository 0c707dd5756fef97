"""Jobs over a folder of Parquet tables: each applies one operator of this
package to a whole table and returns a row (or a few) for each input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spruce.llm import bytepairs, chat, decontaminate, extract, hosts, packing, repeats, runs, simhash, tokenfile, topk, toxicity
from spruce.session import materialize, scratch_path

#: Which hosts and paths of the corpus are wanted.
URL_RULES = [
    hosts.Rule("allow", "com", "/"),
    hosts.Rule("block", "example.com", "/en/"),
    hosts.Rule("allow", "www.example.com", "/en/"),
    hosts.Rule("block", "net", "/es/"),
    hosts.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: fingerprints of
    three-word shingles, linked at three or fewer differing bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies when the corpus is packed into
    sequences of 1024 ids, with a checksum of the piece's ids."""
    docs = _table(spark, tables_dir, "documents")
    found = packing.pieces(packing.pack(docs, _tokenizer("byte_bpe_50k.json"), length=1024, end_id=0))
    return found.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as a Huffman-coded token file and list the documents
    read back from it: place, number of ids and their checksum."""
    path = scratch_path(spark, "tokens")
    tokenfile.write_tokens(_table(spark, tables_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return tokenfile.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all other
    vectors, in fixed-point integers of 1/1024."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", topk.scaled(F.col("embedding"), 1024).alias("vector"))
    return topk.top_k(rows.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"), rows, k=10)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Write ``turns`` as training windows, read them back and give each
    conversation's turns and training targets as counts and checksums."""
    read = chat.read_back(materialize(chat.windows(turns), "windows"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("targets", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return hosts.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract.extract(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document. The model learns from three in four
    labelled documents; ``held_out`` marks those it never learns from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_sample(docs, _table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes from earlier
    documents, and a checksum of what is left."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode the ids:
    their number, and checksums of the ids and of the decoded text."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    read = bytepairs.decode(bytepairs.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    count = (F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How often the words of each document repeat themselves in a row, the longest
    such run, and checksums of all runs and of the text without the repeats."""
    found = runs.collapse_runs(docs)
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"], r["length"]))
    longest = found.withColumn("longest", F.array_min(order))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
