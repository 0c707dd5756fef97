"""Spelling variants: rare words one letter away from a much more frequent one.

All edits of a word are generated, but few of them are words. Bloom filters of
the vocabulary, one for each word length, tell in every task which edits may be;
only those are shuffled, to an exact join with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.llm.batches import slices
from spruce.session import materialize

#: Words are runs of these letters; only A-Z are turned to lower case.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
#: Longer words share one filter.
LONG = 40
#: Blocks of 64 bits that are broadcast at once (8 bytes each), and words per block.
#: A larger vocabulary is searched in several rounds, each with a filter of its own.
BLOCKS, LOAD = 1 << 22, 2
#: Words whose edits a task looks up, and edits looked up at once.
TASK_WORDS, PROBES = 10_000, 1 << 19

_MIX, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
_CODES = (np.arange(1, 257, dtype="u8") * np.uint64(_MIX)) ^ (np.arange(1, 257, dtype="u8") * np.uint64(_MIX) >> np.uint64(29))


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``(word, n)``: words of at least ``shortest`` letters that occur at least
    ``fewest`` times in the ``text`` of all ``docs``."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")).filter(F.length("word") >= shortest)
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return found.groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= fewest)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _STEP, "u8")])


def _mixed(sums: np.ndarray) -> np.ndarray:
    """Hashes of words from the sums over their letters: each letter's code times
    a power of its place, so an edit changes the sum by little work."""
    hashes = (sums ^ sums >> np.uint64(32)) * np.uint64(_MIX)
    return hashes ^ hashes >> np.uint64(29)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash's block, and its five bits there."""
    bits = np.zeros_like(hashes)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype("i8"), bits


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of equally long words, and their letters as rows of bytes."""
    coded = [w.encode("latin-1") for w in words]
    sizes = np.array([len(w) for w in coded])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.frombuffer(b"".join(coded[i] for i in rows), "u1").reshape(len(rows), size)


class Filters:
    """Where the filter of each word length starts among the blocks of a round.

    Words are dealt to rounds by their hash."""

    def __init__(self, words_by_length: dict[int, int]):
        self.rounds = sum(words_by_length.values()) // (LOAD * BLOCKS) + 1
        self.blocks = {size: n // (LOAD * self.rounds) + 1 for size, n in words_by_length.items()}
        self.starts = dict(zip(self.blocks, np.cumsum([0, *self.blocks.values()]).tolist(), strict=False))
        self.total = sum(self.blocks.values())

    def locate(self, sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Round, block and bits of hashed words of one length."""
        hashes, size = _mixed(sums), min(size, LONG)
        block, bits = _places(hashes, self.blocks[size])
        return hashes % np.uint64(self.rounds), block + self.starts[size], bits


def _build(vocabulary: DataFrame, filters: Filters) -> DataFrame:
    """``(round, block, bits)`` of the whole vocabulary."""

    def run(batches):
        for words, _ in slices(batches, 50_000):
            for _, letters in _by_length(words):
                sums = (_CODES[letters] * _powers(letters.shape[1])).sum(1, dtype="u8")
                part, block, bits = filters.locate(sums, letters.shape[1])
                yield pa.record_batch([pa.array(part.astype("i4")), pa.array(block), pa.array(bits.view("i8"))], ["round", "block", "bits"])

    found = vocabulary.mapInArrow(run, "round int, block long, bits long")
    return found.groupBy("round", "block").agg(F.bit_or("bits").alias("bits"))


def _edits(letters: np.ndarray, alphabet: np.ndarray, shorter: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """``(row, place, letter, sum, size)`` of edits of equally long words: one letter
    replaced by a later one of the alphabet, and, if ``shorter``, one left out
    (letter 0). So each two near words meet once, from one side."""
    count, size = letters.shape
    powers = _powers(size)
    terms = _CODES[letters] * powers
    sums = terms.sum(1, dtype="u8")
    step = max(1, PROBES // (count * len(alphabet)))
    for at in range(0, size, step):
        old = letters[:, at : at + step]
        row, place, new = np.nonzero(alphabet > old[:, :, None])
        changed = sums[row] - terms[row, place + at] + _CODES[alphabet[new]] * powers[place + at]
        yield row, place + at, alphabet[new], changed, size
    if shorter:
        before = np.cumsum(terms, axis=1, dtype="u8")
        row, place = np.nonzero(np.diff(letters.astype("i2"), axis=1, prepend=-1))  # of equal neighbours, the first
        rest = sums[row] - before[row, place]
        yield row, place, np.zeros(len(row), "u1"), before[row, place] - terms[row, place] + rest * _BACK, size - 1


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two words of ``vocabulary(word, n)``
    that differ by one inserted, deleted or replaced letter, in both orders."""
    spark = vocabulary.sparkSession
    sizes = dict(vocabulary.groupBy(F.least(F.length("word"), F.lit(LONG))).count().collect())
    if not sizes:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    used = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in used if r.letter), "u1")
    filters = Filters(sizes)
    built = materialize(_build(vocabulary, filters), "filters")
    dealt_out, found = vocabulary.repartition(sum(sizes.values()) // TASK_WORDS + 1), None
    for part in range(filters.rounds):
        rows = built.filter(F.col("round") == part).select("block", "bits").toArrow()
        table = np.zeros(filters.total, "u8")
        table[rows["block"].to_numpy()] = rows["bits"].to_numpy().view("u8")
        shared = spark.sparkContext.broadcast(table)

        def run(batches, part=part, shared=shared):
            table = shared.value
            for words, counts in slices(batches, 2048):
                out = []
                for rows, letters in _by_length(words):
                    for row, place, letter, sums, size in _edits(letters, alphabet, min(letters.shape[1] - 1, LONG) in sizes):
                        dealt, block, bits = filters.locate(sums, size)
                        kept = np.flatnonzero((table[block] & bits == bits) & (dealt == part))
                        for i, at, new in zip(rows[row[kept]].tolist(), place[kept].tolist(), letter[kept].tolist(), strict=True):
                            out.append((words[i][:at] + (chr(new) if new else "") + words[i][at + 1 :], words[i], counts[i]))
                edits, sources, numbers = zip(*out, strict=True) if out else ((), (), ())
                yield pa.record_batch([pa.array(edits, pa.string()), pa.array(sources, pa.string()), pa.array(numbers, pa.int64())], ["near", "word", "n"])

        probed = dealt_out.mapInArrow(run, "near string, word string, n long")
        found = probed if found is None else found.unionByName(probed)
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    links = materialize(found.join(known, "near"), "links")
    return links.select("word", "n", "near", "near_n").unionByName(links.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``forms(word, form)`` end. Each round
    doubles the steps taken; every step leads to a more frequent word."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of ``docs``.

    Words have ``shortest`` letters or more and occur ``fewest`` times or more
    (``n``). ``n_near`` counts the words one letter away. The most frequent of
    them (of equal ones, the first in code-point order) is the word's ``form`` if
    it occurs ``ratio`` times as often, with ``form_n`` occurrences; else both are
    null. ``root`` is the last word when forms are followed from word to word, the
    word itself without a form. Null and empty texts have no words, repeated rows
    count each time, and a table without words gives no rows."""
    vocabulary = materialize(count_words(docs, shortest, fewest), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    joined = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n")
    )
    rows = materialize(joined, "forms")
    roots = _follow(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
