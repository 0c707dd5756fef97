"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.llm.batches import slices

#: Benchmark words that are broadcast at a time; more take more passes.
BLOCK_WORDS = 4_000_000

_words = re.compile(r"\w+").findall
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(8)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, "u8")
    out[:1] = 1
    return np.multiply.accumulate(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, "u8")
    room = 1 << len(words).bit_length()
    sums = np.zeros(len(words) + 1, "u8")
    np.cumsum(words * _powers(_BASE, room)[: len(words)], out=sums[1:])
    return (sums[size:] - sums[:-size]) * _powers(_INVERSE, room)[: len(words) - size + 1]


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(item start, text start, length)`` of matches of
    at least ``least`` words, the longest first, none overlapping another in
    either sequence. Karp-Rabin hashes find the longest match by bisection."""
    free = [np.ones(len(item), "i8"), np.ones(len(text), "i8")]
    found: list[tuple[int, int, int]] = []

    def match(size: int) -> tuple[int, int] | None:
        hashes = []
        for words, unmarked in zip((item, text), free, strict=True):
            starts = np.flatnonzero(np.convolve(unmarked, np.ones(size, "i8"), "valid") == size) if len(words) >= size else np.zeros(0, "i8")
            hashes.append((starts, window_hashes(words, size)[starts]))
        (a, ha), (b, hb) = hashes
        _, i, j = np.intersect1d(ha, hb, return_indices=True)
        for x, y in zip(a[i], b[j], strict=True):
            if (item[x : x + size] == text[y : y + size]).all():
                return int(x), int(y)
        return None

    while place := match(least):
        low, high = least, min(len(item), len(text))
        while low < high:
            middle = (low + high + 1) // 2
            if longer := match(middle):
                low, place = middle, longer
            else:
                high = middle - 1
        found.append((*place, low))
        for unmarked, start in zip(free, place, strict=True):
            unmarked[start : start + low] = 0
    return found


class _Seeds:
    """The benchmark items of a block and the runs of words they hold."""

    def __init__(self, rows: list, least: int):
        texts = [(r.item_id, _words((r.text or "").lower())) for r in rows]
        known = sorted({w for _, words in texts for w in words})
        values = np.random.default_rng(0).integers(1, 1 << 63, len(known), "u8") if known else []
        self.values = dict(zip(known, map(int, values), strict=True))
        self.ids = [i for i, _ in texts]
        self.items = [np.array([self.values[w] for w in words], "u8") for _, words in texts]
        hashes = [window_hashes(x, least) for x in self.items]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else owner
        every = np.concatenate(hashes) if hashes else np.zeros(0, "u8")
        order = np.argsort(every, kind="stable")
        self.hashes, self.owner, self.place = every[order], owner[order], place[order]

    def candidates(self, words: np.ndarray, least: int, coverage: float) -> list[int]:
        """Items of which enough words lie in runs that the text shares."""
        known = words != 0
        if len(words) < least or not len(self.hashes):
            return []
        inside = np.cumsum(np.r_[0, known])
        hashes = np.unique(window_hashes(words, least)[inside[least:] - inside[:-least] == least])
        start, end = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        hits = np.concatenate([np.zeros(0, "i8"), *(np.arange(a, b) for a, b in zip(start[end > start], end[end > start], strict=True))]).astype("i8")
        out = []
        for item in np.unique(self.owner[hits]):
            covered = np.zeros(len(self.items[item]), bool)
            places = self.place[hits[self.owner[hits] == item]]
            covered[(places[:, None] + np.arange(least)).ravel()] = True
            if covered.sum() >= coverage * len(covered):
                out.append(int(item))
        return out


def contaminated(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, coverage)`` for each document that holds a benchmark
    item: tiles of ``least`` or more equal words cover at least ``coverage`` of
    the item's words, in whatever order its passages stand.

    Words are compared in lower case without punctuation. Null and empty texts
    and items of fewer than ``least`` words match nothing; copies on either side
    are each reported. Documents stay where they are: the benchmark is sent to
    them, in blocks of bounded size, and each block takes one pass.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    words = items.agg(F.sum(F.size(F.split("text", r"\W+")))).first()[0] or 0
    blocks, found = -(-words // BLOCK_WORDS) or 1, []
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        seeds = spark.sparkContext.broadcast(_Seeds(own.collect(), least))

        def run(batches, seeds=seeds):
            known = seeds.value
            value = functools.partial(map, known.values.get)
            for doc_ids, texts in slices(batches):
                rows = []
                for doc_id, text in zip(doc_ids, texts, strict=True):
                    found = np.fromiter((v or 0 for v in value(_words(text.lower()))), "u8")
                    for i in known.candidates(found, least, coverage):
                        share = sum(n for *_, n in tiles(known.items[i], found, least)) / len(known.items[i])
                        if share >= coverage:
                            rows.append({"doc_id": doc_id, "item_id": known.ids[i], "coverage": share})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64())]))

        found.append(texts.mapInArrow(run, "doc_id long, item_id long, coverage double"))
    return functools.reduce(DataFrame.unionByName, found)
