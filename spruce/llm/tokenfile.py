"""Token files: ids of a corpus under one canonical Huffman code.

A token file is a folder with two Parquet datasets. ``code`` holds the code
length of each id, from which the canonical code follows. ``blocks`` holds the
documents in ascending order; each row is a block that can be decoded alone
and lists the bit offset of every ``STRIDE``-th id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spruce.llm.batches import slices
from spruce.llm.tokens import encoder
from spruce.session import materialize

#: Longest code in bits; the decoding table has two to this power entries.
LONGEST = 20
#: Ids between two checkpoints, and ids after which a block is closed.
STRIDE, BLOCK_IDS = 128, 1 << 17
#: Stands for a missing ``doc_id`` in the file.
NO_ID = -(1 << 63)

_BLOCK = "part int, before long, n long, doc_ids binary, lengths binary, offsets binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code of at most ``longest`` bits for symbols
    that occur ``counts`` times (all above 0), by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, "i8")
    if n > 1 << longest:
        raise ValueError(f"{n} symbols do not fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, "f8")[order]
    lists, packages = [], np.zeros(0)
    for _ in range(longest):
        weights = np.r_[leaves, packages]
        rank = np.argsort(weights, kind="stable")
        lists.append(rank < n)
        merged = weights[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    lengths, taken = np.zeros(n, "i8"), 2 * n - 2
    for is_leaf in reversed(lists):
        own = int(is_leaf[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol: each is the one before plus one,
    shifted to its own length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    spans = 1 << (64 - 2 - lengths[order])
    codes = np.zeros(len(lengths), "i8")
    codes[order] = (np.cumsum(spans) - spans) >> (62 - lengths[order])
    return codes


class Code:
    """The canonical code of ``ids``, with a table that decodes any bits."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = np.asarray(ids, "u4"), np.asarray(lengths, "i8")
        self.longest = int(self.lengths.max(initial=1))
        self.codes = canonical_codes(self.lengths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, and the bit offset of every ``STRIDE``-th id."""
        if not hasattr(self, "by_id"):
            self.by_id = np.zeros(int(self.ids.max()) + 1, "u8")
            self.by_id[self.ids] = (self.codes.astype("u8") << np.uint64(8)) | self.lengths.astype("u8")
        entry = self.by_id[ids]
        size = (entry & np.uint64(255)).astype("i8")
        at = np.cumsum(size)
        total = int(at[-1]) if len(at) else 0
        at -= size
        word = at >> 5
        placed = (entry >> np.uint64(8)) << (64 - (at & 31) - size).astype("u8")
        words = np.bincount(word, (placed >> np.uint64(32)).astype("f8"), total // 32 + 2)
        words += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype("f8"), total // 32 + 2)
        return words.astype(">u4").tobytes()[: (total + 7) // 8], at[::STRIDE]

    def decode(self, bits: bytes, offsets: np.ndarray, total: int) -> np.ndarray:
        """``total`` ids; all stretches between checkpoints advance together."""
        if not hasattr(self, "table"):
            order = np.lexsort((self.ids, self.lengths))
            self.table = np.zeros(1 << self.longest, "u8")
            filled = np.repeat((self.ids[order].astype("u8") << np.uint64(8)) | self.lengths[order].astype("u8"), 1 << (self.longest - self.lengths[order]))
            self.table[: len(filled)] = filled
        words = np.frombuffer(bits + bytes(-len(bits) % 4 + 8), ">u4").astype("u8")
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        out, at = np.zeros((len(offsets), STRIDE), "u4"), offsets.astype("i8")
        low, last = np.uint64((1 << self.longest) - 1), len(pairs) - 1
        for step in range(min(STRIDE, total)):
            entry = self.table[(pairs[np.minimum(at >> 5, last)] >> (64 - self.longest - (at & 31)).astype("u8")) & low]
            out[:, step] = entry >> np.uint64(8)
            at += (entry & np.uint64(255)).astype("i8")
        return out.reshape(-1)[:total]


def _read_code(spark: SparkSession, path: str) -> Code:
    """The code of a token file: one row for each id of the vocabulary."""
    rows = spark.read.parquet(f"{path}/code").orderBy("id").toArrow()
    return Code(rows["id"].to_numpy(), rows["length"].to_numpy())


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of all ``docs`` as a token file at ``path``.

    Each document gives its ids and then ``end_id``; a null text is empty.
    Documents without a ``doc_id`` come first and are read back without one.
    Documents are encoded once; their ids wait in the shared checkpoint folder
    while the code is made from the global counts, and are then range
    partitioned by ``doc_id``.
    """
    spark = docs.sparkSession

    def ids_of(batches):
        text_encoder, end = encoder(tokenizer_file), np.uint32(end_id).tobytes()
        for doc_ids, texts in slices(batches):
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array([_narrow(text_encoder.encode(t) + end) for t in texts])], ["doc_id", "ids"])

    def count(batches):
        counts = np.zeros(0, "i8")
        for batch in batches:
            for (column,) in slices([batch.select(["ids"])]):
                found = np.bincount(np.concatenate([_wide(x) for x in column]))
                counts = np.pad(counts, (0, max(0, len(found) - len(counts))))
                counts[: len(found)] += found
        ids = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(ids), pa.array(counts[ids])], ["id", "n"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.coalesce("text", F.lit("")))
    encoded = materialize(texts.mapInArrow(ids_of, "doc_id long, ids binary"), "ids")
    totals = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow()
    lengths = code_lengths(totals["n"].to_numpy())
    book = pa.table({"id": totals["id"], "length": pa.array(lengths)})
    spark.createDataFrame(book).coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(Code(totals["id"].to_numpy(), lengths))

    def blocks(batches):
        held, size, before, part = [], 0, 0, None

        def block():
            bits, offsets = code.value.encode(np.concatenate([x for _, x in held]))
            lengths = np.array([len(x) for _, x in held], "i8")
            row = {"part": part, "before": before, "n": size, "doc_ids": np.array([d for d, _ in held], "i8").tobytes()}
            row |= {"lengths": lengths.tobytes(), "offsets": offsets.astype("<u4").tobytes(), "bits": bits}
            return pa.RecordBatch.from_pylist([row], _block_schema())

        for parts, doc_ids, ids in slices(batches):
            part = parts[0]
            for doc_id, x in zip(doc_ids, map(_wide, ids), strict=True):
                held.append((doc_id, x))
                size += len(x)
                if size >= BLOCK_IDS:
                    yield block()
                    held, size, before = [], 0, before + size
        if held:
            yield block()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select(F.spark_partition_id(), "doc_id", "ids").mapInArrow(blocks, _BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _block_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64())] + [(n, pa.binary()) for n in ("doc_ids", "lengths", "offsets", "bits")])


def _narrow(ids: bytes) -> bytes:
    """Two bytes an id where all of them fit; the first byte says which."""
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\4" + ids


def _wide(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). An empty file gives no rows."""
    stored = spark.read.parquet(f"{path}/blocks")
    code = spark.sparkContext.broadcast(_read_code(spark, path))

    # The writer's partitions follow each other; one row for each of them.
    start, earlier = 0, {}
    for part, n in stored.groupBy("part").agg(F.sum("n")).orderBy("part").collect():
        earlier[part] = start
        start += n

    def documents(batches):
        for part, before, _, doc_ids, lengths, offsets, bits in slices(batches, 1):
            sizes = np.frombuffer(lengths[0], "i8")
            ends = np.cumsum(sizes)
            ids = code.value.decode(bits[0], np.frombuffer(offsets[0], "<u4"), int(ends[-1]))
            starts = earlier[part[0]] + before[0] + ends - sizes
            for i in range(0, len(sizes), 256):
                each = [ids[a - n : a].astype("<u4").tobytes() for a, n in zip(ends[i : i + 256], sizes[i : i + 256], strict=True)]
                known = np.frombuffer(doc_ids[0], "i8")[i : i + 256]
                columns = [pa.array(known, mask=known == NO_ID), pa.array(starts[i : i + 256]), pa.array(sizes[i : i + 256]), pa.array(each, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
