"""Stretches of text that repeat themselves: the same words again and again.

Texts are cut into blocks whose lengths double from scale to scale. At each
scale, one exact convolution tells at which distances a block occurs again in
the text that follows it: there, the sum of squared differences of word numbers
is zero. Each such distance is then extended in both directions.

A run of period ``q`` is at least ``2 * q`` words long, so at the scale whose
distances include ``q`` it holds a whole block and its next occurrence.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.llm.batches import slices

#: Fewest words of a run.
SHORTEST = 12
#: Convolutions are exact modulo this prime, which has roots of unity of order 2 to 2**27.
PRIME, ROOT = np.int64(15 * 2**27 + 1), 31
#: Bytes of text that are searched together, and numbers transformed at once.
TEXT_BYTES, TRANSFORMED = 1_000_000, 1 << 18

_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(ROOT, (int(PRIME) - 1) // size, int(PRIME))
    powers = np.ones(1, "i8")
    while len(powers) < size // 2:
        step = pow(root if not inverse else pow(root, -1, int(PRIME)), len(powers), int(PRIME))
        powers = np.r_[powers, powers * step % PRIME]
    return powers


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row (without the inverse's factor).
    Each round halves the parts that are still to be transformed."""
    count, size = rows.shape
    parts = rows.reshape(count, size, 1)
    powers = _roots(size, inverse)
    while parts.shape[1] > 1:
        half = parts.shape[1] // 2
        even, odd = parts[:, :half], parts[:, half:]
        turned = (even - odd) % PRIME * powers[:: len(powers) // half][:half, None] % PRIME
        parts = np.concatenate([(even + odd) % PRIME, turned], axis=2)
    return parts.reshape(count, size)


def occurrences(words: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, distance)`` wherever the ``block`` words at one of ``starts`` occur
    again ``low`` to ``high`` words later (``high - low <= 3 * block``).

    A sum that is only a multiple of the prime passes too; what extends the
    distances compares the words themselves."""
    size, found = 4 * block, []
    padded = np.r_[words, np.zeros(size + low, words.dtype)].astype("i8")
    shrink = pow(size, -1, int(PRIME))
    for some in np.array_split(starts, -(-len(starts) * size // TRANSFORMED)):
        own = padded[some[:, None] + np.arange(block)]
        later = padded[some[:, None] + low + np.arange(size)]
        turned = np.zeros_like(later)
        turned[:, 0], turned[:, size - block + 1 :] = own[:, 0], own[:, :0:-1]
        products = _transform(_transform(turned) * _transform(later) % PRIME, inverse=True) * shrink % PRIME
        squares = np.cumsum(np.pad(later * later % PRIME, ((0, 0), (1, 0))), axis=1)
        around = squares[:, block:] - squares[:, :-block]
        differences = ((own * own % PRIME).sum(1)[:, None] + around - 2 * products[:, : around.shape[1]]) % PRIME
        row, place = np.nonzero(differences[:, : high - low + 1] == 0)
        found.append((some[row], place + low))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share from their beginning."""
    at, size, most = 0, 16, min(len(a), len(b))
    while at < most:
        differ = a[at : min(at + size, most)] != b[at : min(at + size, most)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return most


def find(words: np.ndarray, edges: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every run in a row of texts, given as word
    numbers. ``edges`` holds where each text starts, and where the last one ends."""
    sizes = np.diff(edges)
    if not len(sizes) or sizes.max() < SHORTEST:
        return []
    begins, ends = np.repeat(edges[:-1], sizes), np.repeat(edges[1:], sizes)
    # The distance to the next occurrence of each pair of neighbours.
    pairs = words[:-1].astype("i8") << 32 | words[1:]
    order = np.argsort(pairs, kind="stable")
    again = np.full(len(words), len(words))
    same = (pairs[order[1:]] == pairs[order[:-1]]) & (order[1:] < ends[order[:-1]])
    again[order[:-1][same]] = np.diff(order)[same]
    found: dict[tuple[int, int], int] = {}
    run_end, run_period = np.zeros(len(words), "i8"), np.ones(len(words), "i8")
    block = 2
    while block == 2 or 2 * block - 1 <= sizes.max() // 2:
        low, high = 2 * block - 1 if block > 2 else 1, 4 * block - 2
        starts = np.arange(0, len(words) - block + 1, block)
        # A block can occur again only if all pairs in it do. One deep inside a
        # run of shorter period occurs only at multiples of that.
        farthest = again[: len(starts) * block].reshape(-1, block)[:, : block - 1].max(1)
        inside = (run_period[starts] <= block) & (starts + block + high <= run_end[starts])
        starts = starts[(farthest <= high) & ~inside & (starts + block + low <= ends[starts])]
        if len(starts):
            places, distances = occurrences(words, starts, block, low, high)
            fit = places + block + distances <= ends[places]
            reached: dict[int, int] = {}
            for d, at in sorted(zip(distances[fit].tolist(), places[fit].tolist(), strict=True)):
                covered = at + block + d <= run_end[at] and d % run_period[at] == 0
                if covered or at + block + d <= reached.get(d, 0):
                    continue
                end = at + d + _common(words[at : ends[at] - d], words[at + d : ends[at]])
                start = at - _common(words[begins[at] : at][::-1], words[begins[at] : at + d][::-1])
                reached[d] = end
                if end - start >= max(SHORTEST, 2 * d):
                    found.setdefault((start, end), d)
                    longer = run_end[start:end] < end
                    run_end[start:end][longer], run_period[start:end][longer] = end, d
        block *= 2
    return [(int(start), int(end), period) for (start, end), period in found.items()]


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Ids and words of documents, some at a time."""
    held, size = [], 0
    for doc_ids, texts in slices(batches, 16):
        for doc_id, text in zip(doc_ids, texts, strict=True):
            held.append((doc_id, text.split()))
            size += len(text)
            if size >= TEXT_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``runs`` lists ``(start, length, period)`` of every stretch of ``SHORTEST`` or
    more words whose smallest period fits into it twice and that no neighbouring
    word extends, in order of start and period. ``collapsed`` holds the other
    words, and of each run the first period, joined by single spaces. Null and
    empty texts have no runs and collapse to an empty text; rows may repeat and
    need no ``doc_id``."""

    def run(batches):
        for held in _groups(batches):
            numbers: dict[bytes, int] = {}
            every = list(itertools.chain.from_iterable(words for _, words in held))
            words = np.fromiter(map(numbers.setdefault, every, itertools.count()), "i4", len(every))
            edges = np.cumsum([0] + [len(w) for _, w in held])
            found = np.array(sorted(find(words, edges)), "i8").reshape(-1, 3)
            found = found[np.lexsort((found[:, 2], found[:, 0]))]
            change = np.zeros(len(every) + 1, "i8")
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            first = np.searchsorted(found[:, 0], edges)
            runs, texts = [], []
            for a, b, i, j in zip(edges, edges[1:], first, first[1:], strict=False):
                runs.append([{"start": s - a, "length": e - s, "period": p} for s, e, p in found[i:j].tolist()])
                texts.append(b" ".join(itertools.compress(every[a:b], kept[a:b])))
            yield pa.record_batch([pa.array([i for i, _ in held], pa.int64()), pa.array(runs, _FOUND), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")
