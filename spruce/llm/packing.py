"""Packing documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.llm.batches import slices
from spruce.llm.tokens import encoder

#: Distinct words whose ids one Python worker remembers. Packing often follows
#: other steps in the same workers, so it takes less memory than it could use.
REMEMBERED_WORDS = 400_000

SEQUENCES = "sequence_id long, ids binary, pieces array<struct<doc_id long, start long, length long, offset long, doc_tokens long>>"
_ARROW = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "offset", "doc_tokens")]))),
    ]
)


class Piece(NamedTuple):
    """Ids ``start`` to ``start + len(ids) / 4`` of a document of ``total`` ids."""

    doc_id: int
    start: int
    total: int
    ids: bytes


class SumOfSquares:
    """Online packing that keeps the fill levels of open windows even.

    ``counts[h]`` is the number of open windows that hold ``h`` ids. Each piece
    goes to the level whose choice gives the least sum of squared counts; ties
    go to the fullest window. Even levels leave a fitting gap for what comes
    next, so few windows stay open.
    """

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, "i8")
        self.windows: list[list[list[Piece]]] = [[] for _ in range(length)]

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece; return its window if that is full now."""
        size, n = len(piece.ids) // 4, self.length
        change = 2 * (self.counts[size:] - self.counts[: n - size + 1]) + 2
        change[0] -= 1  # no window leaves a level
        change[-1] -= 1  # no window enters one
        usable = self.counts[: n - size + 1] > 0
        usable[0] = True
        change[~usable] = np.iinfo("i8").max
        level = n - size - int(change[::-1].argmin())
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + size == n:
            return window
        self.windows[level + size].append(window)
        self.counts[level + size] += 1
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """The windows still open, refilled by cutting pieces at their ends, so
        that only the last one is not full."""
        window, room = [], self.length
        for piece in (p for level in reversed(self.windows) for w in level for p in w):
            while len(piece.ids) // 4 >= room:
                window.append(piece._replace(ids=piece.ids[: 4 * room]))
                yield window
                piece, window, room = piece._replace(start=piece.start + room, ids=piece.ids[4 * room :]), [], self.length
            if piece.ids:
                window.append(piece)
                room -= len(piece.ids) // 4
        if window:
            yield window


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``length`` ids that hold every id of ``docs`` once.

    Each document (a null text is empty) gives its ids and then ``end_id``.
    Whole windows of a long document become sequences of their own; the
    remainder is placed by ``SumOfSquares``. Each task packs the documents of
    its partition, so nothing is shuffled and at most one sequence of a
    partition is not full. Repeated rows are packed each time; an empty table
    gives no sequence. Returns ``sequence_id`` (unique, not consecutive),
    ``ids`` (little-endian unsigned 32-bit) and the ``pieces`` in order.
    """

    def run(batches):
        packer, text_encoder = SumOfSquares(length), encoder(tokenizer_file, REMEMBERED_WORDS)
        end, full, first = np.uint32(end_id).tobytes(), [], TaskContext.get().partitionId() << 33

        def out():
            nonlocal first, full
            rows = []
            for i, window in enumerate(full):
                at, pieces = 0, []
                for p in window:
                    pieces.append({"doc_id": p.doc_id, "start": p.start, "length": len(p.ids) // 4, "offset": at, "doc_tokens": p.total})
                    at += len(p.ids) // 4
                rows.append({"sequence_id": first + i, "ids": b"".join(p.ids for p in window), "pieces": pieces})
            first, full = first + len(full), []
            return pa.RecordBatch.from_pylist(rows, _ARROW)

        for doc_ids, texts in slices(batches):
            for doc_id, text in zip(doc_ids, texts, strict=True):
                ids = text_encoder.encode(text) + end
                total = len(ids) // 4
                whole = total - total % length
                full += ([Piece(doc_id, at, total, ids[4 * at : 4 * (at + length)])] for at in range(0, whole, length))
                if whole < total and (window := packer.add(Piece(doc_id, whole, total, ids[4 * whole :]))):
                    full.append(window)
            if len(full) >= 1000:
                yield out()
        full += packer.rest()
        yield out()

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(run, SEQUENCES)


def pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed ``sequences``, with its ids as they stand
    there: those of a sequence, in order of ``offset``, make up the sequence."""
    rows = sequences.select("sequence_id", "ids", F.inline("pieces"))
    ids = F.expr("substring(ids, cast(4 * offset + 1 as int), cast(4 * length as int))")
    return rows.select("doc_id", "start", "length", ids.alias("ids"), "doc_tokens", "sequence_id", "offset")
