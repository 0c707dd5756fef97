"""Near-duplicate search by SimHash fingerprints.

Two fingerprints that differ in at most ``d`` bits also lie within Manhattan
distance ``d`` of each other once each is mapped to the bit counts of its
segments. That bound turns the search into a range join on a grid of small
integers; only pairs within it are compared bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spruce.llm.batches import slices
from spruce.llm.components import components
from spruce.session import materialize

#: Segments are two bits wide; this many groups of them make the grid's axes.
GROUPS = 6
#: Members of one grid cell that a task compares at a time.
CELL_ROWS = 20_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of ``text``: a bit is 1 if over half of the shingles'
    hashes have it. Words are runs without ASCII white space, A-Z in lower
    case; a text of fewer words than a shingle is one shingle, and one without
    words gives 0."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    parts = zip([0, *ends], ends[shingle - 1 :], strict=False)
    ones, total = np.zeros(64, "i8"), len(words) - shingle + 1
    while hashes := [digest(joined[a : b - 1], 42) for a, b in itertools.islice(parts, 8192)]:
        ones += np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="u4")
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null text counts as empty. The
    fingerprint is the 64 bits as a signed long."""

    def run(batches):
        for doc_ids, texts in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8")
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(run, "doc_id long, fingerprint long")


def _segment_counts(bits: Column) -> Column:
    """The ones in each two-bit segment, side by side in one long."""
    other, every_second = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    one, two = bits.bitwiseXOR(other).bitwiseAND(every_second), bits.bitwiseAND(other).bitwiseAND(every_second)
    return one.bitwiseOR(F.shiftleft(two, 1))


def _grid_masks(distance: int, groups: int) -> list[int]:
    """One mask for each choice of ``groups - distance`` groups of segments."""
    edges = [round(i * 32 / groups) for i in range(groups + 1)]
    parts = [sum(3 << 2 * s for s in range(a, b)) for a, b in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(parts, groups - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(bits: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Edges that join what lies within ``distance``, one for each node reached.

    Breadth first over the members not reached yet: a dense group is reached
    within a few steps, so its pairs are never listed."""
    counts = np.bitwise_count(bits.view("u1")).reshape(-1, 8).astype("i1")
    left = np.arange(len(bits))
    while len(left) > 1:
        ahead, left = [left[0]], left[1:]
        while ahead and len(left):
            at = ahead.pop()
            near = np.abs(counts[left] - counts[at]).sum(1) <= distance
            near[near] = np.bitwise_count(bits[left[near]] ^ bits[at]) <= distance
            if near.any():
                ahead += (found := left[near]).tolist()
                yield nodes[at], nodes[found]
                left = left[~near]


def links(points: DataFrame, distance: int = 3, groups: int = GROUPS) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``points(node, fingerprint)``, whose
    fingerprints are distinct: enough to connect every two that differ in at
    most ``distance`` bits.

    At most ``distance`` of the ``groups`` axes of the grid can differ between
    two such points, so they meet in a cell of some choice of the others. A cell
    too large for one task is compared part against part. Cells are as many as
    points, so they are matched by a shuffle, however small they look compressed.
    """
    masks = F.array(*[F.lit(m) for m in _grid_masks(distance, groups)])
    cells = points.select("node", "fingerprint", F.posexplode(masks).alias("axes", "mask")).select(
        F.xxhash64("axes", _segment_counts(F.col("fingerprint")).bitwiseAND(F.col("mask"))).alias("cell"), "node", "fingerprint"
    )
    sizes = cells.groupBy("cell").count().filter("count > 1").withColumn("parts", F.ceil(F.col("count") / CELL_ROWS))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    split = cells.join(sizes.hint("merge"), "cell").withColumn("part", part).withColumn("other", others)
    split = split.select("cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "fingerprint")

    def run(batches):
        def found(rest: list[np.ndarray], last: bool):
            """Compare the cells that are complete; keep the last one back."""
            keys, nodes, bits = (np.concatenate(c) for c in zip(*rest, strict=True))
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            ends = np.r_[starts[1:], len(keys)]
            done = len(starts) - (not last)
            out = [(a, b) for i, j in zip(starts[:done], ends[:done], strict=True) if j - i > 1 for a, b in _forest(bits[i:j], nodes[i:j], distance)]
            sizes = [len(b) for _, b in out]
            a = np.repeat(np.array([a for a, _ in out], "i8"), sizes)
            b = np.concatenate([b for _, b in out]) if out else a
            at = len(keys) if last else starts[-1]
            return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"]), [(keys[at:], nodes[at:], bits[at:])]

        rest: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if batch.num_rows:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                rest.append((np.stack(columns[:3], axis=1), columns[3], columns[4].view("u8")))
                out, rest = found(rest, last=False)
                yield out
        if rest:
            yield found(rest, last=True)[0]

    keys = ["cell", "low", "high"]
    return split.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach. Null
    and empty texts share the fingerprint 0. Equal fingerprints are merged
    before the search, so copies cost one row however many there are. Rows without
    a ``doc_id`` join the class of their fingerprint but link no others; it is
    null if no row with an id has that fingerprint.
    """
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    points = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "points")
    found = components(links(points.filter("node is not null"), distance))
    reached = points.join(found.hint("merge"), "node", "left")
    classes = reached.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
