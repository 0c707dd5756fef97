"""Removal of passages that an earlier document already holds.

Every run of ``LENGTH`` bytes is named by the least hash among its runs of
``ANCHOR`` bytes, so equal runs get equal names wherever they stand. A stretch
is a row of passages of one name. Stretches that are equal from end to end are
found by their names and digests alone, 128 bits. Where one name has several different stretches,
each is compared once: the Burrows-Wheeler transforms of shards of them are
merged, and neighbours in the merged order that share ``LENGTH`` bytes are
repeats. A name with very many different stretches (a common line that goes on
differently in each document) is split: its passages are named and compared one
by one, so that no task gets them all.

Documents are dealt into parts of bounded size. Each part reduces its stretches
to distinct ones before anything is exchanged, so a passage that a third of
all documents share travels once per part.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spruce.llm.batches import slices

#: Bytes of a repeated passage, and of the anchors that name it.
LENGTH, ANCHOR = 50, 24
#: Most passages of one name in a stretch, so that stretches stay short.
LONGEST_RUN = 64
#: Most different stretches of one name that are compared whole.
CROWD = 1_000
#: Bytes of a shard whose transform is built alone, and of shards merged at once:
#: what fits a core's cache.
SHARD, MERGED = 1 << 16, 1 << 18
#: Text bytes of a part, and text bytes whose digests are compared by one task.
PART_BYTES, BUCKET_BYTES = 4_000_000, 8_000_000

_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _eights(data: bytes) -> np.ndarray:
    """A hash of the eight bytes from each place on. They are mixed before they
    are summed up, so that changes of a few letters cannot cancel out."""
    mixed = np.ndarray(len(data) - 7, "<u8", buffer=data, strides=(1,)) * _MIX
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return mixed


def stretches(data: bytes, cuts: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, names, digests)``: consecutive passages of one name, from
    the first one's start to the last one's end. A digest is a hash of the whole
    stretch, in 64 bits that do not depend on the name's. No passage crosses the
    places in ``cuts``, where one text ends and the next begins."""
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, "i8"),) * 2 + (np.zeros(0, "u8"),) * 2
    eights = _eights(data)
    keys = np.zeros(n - ANCHOR + 1, "u8")
    for at in range(0, ANCHOR, 8):
        keys *= _STEP
        keys += eights[at : at + len(keys)]
    names, width, anchors = keys, 1, LENGTH - ANCHOR + 1
    while width < anchors:  # the least of so many anchors from each place on
        step = min(width, anchors - width)
        names = np.minimum(names[:-step], names[step:])
        width += step
    new = np.ones(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=new[1:])
    crossing = np.zeros(len(names), bool)
    for cut in cuts:
        crossing[max(cut - LENGTH + 1, 0) : cut] = True
    new[1:] |= crossing[1:] != crossing[:-1]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(names)]
    if len(cuts):
        first, last = first[~crossing[first]], last[~crossing[first]]
    if (last - first).max(initial=0) > LONGEST_RUN:
        parts = -(-(last - first) // LONGEST_RUN)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + place * LONGEST_RUN
        last = np.minimum(first + LONGEST_RUN, np.repeat(last, parts))
    last = last + LENGTH - 1
    whole = (last - first).astype("u8")
    for at in range(0, LONGEST_RUN + LENGTH - 1, ANCHOR):  # anchors that cover the stretch
        whole = (whole ^ keys[np.minimum(first + at, last - ANCHOR)]) * _MIX
        whole ^= whole >> np.uint64(32)
    return first, last, names[first], whole


def _ranks(keys: np.ndarray, limit: int, settled: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ranks, order, new)`` of ``keys`` from 0 to below ``limit``: equal keys share
    a rank unless ``settled`` and keep their order. ``new`` marks where ranks rise."""
    width = len(keys).bit_length()
    if width + limit.bit_length() > 64:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    else:  # plain numbers are sorted several times faster than they are ordered
        packed = keys.astype("u8") << np.uint64(width)
        packed |= np.arange(len(keys), dtype="u8")
        packed.sort()
        order, ordered = (packed & np.uint64((1 << width) - 1)).view("i8"), packed >> np.uint64(width)
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    if settled is not None:
        new |= settled[order]
    rank = np.empty(len(keys), "i8")
    rank[order] = np.cumsum(new) - 1
    return rank, order, new


def transform(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``pieces``, each ended by a mark of its own, as places in
    their concatenation, and the symbol before each suffix (0 before a piece,
    else its byte plus 1)."""
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes) - 1
    text = np.zeros(int(sizes.sum()), "u2")
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = np.frombuffer(b"".join(pieces), "u1").astype("u2") + 1
    # Four symbols at once, then twice as many each time. A suffix that has
    # ended is settled: equal ones stand in the order of their pieces.
    key = np.zeros(len(text), "i8")
    padded = np.r_[text, np.zeros(3, "u2")].astype("i8")
    ended = np.zeros(len(text), bool)
    for i in range(4):
        symbol = np.where(ended, 0, padded[i : i + len(text)])
        key = key << 9 | symbol
        ended |= symbol == 0
    (rank, order, new), step = _ranks(key, 1 << 36, ended), 4
    while not new.all():
        key = rank * len(text)
        key[:-step] += rank[step:]
        rank, order, new = _ranks(key, len(text) ** 2)
        step *= 2
    return order, np.where(order > 0, text[order - 1], 0)


def merge(symbols: list[np.ndarray], marks: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms: ``(rows, starts)`` for the merged suffix order, where
    rows are numbered through all shards.

    A stable sort of a transform's symbols gives each suffix's first symbol and
    the row of the suffix after it. Following these rows, suffixes of all shards
    are ranked by four symbols, then by twice as many each time, up to ``depth``
    (at least 4). ``starts`` marks where a suffix shares fewer than ``depth``
    symbols with the one before it. ``marks`` counts each shard's pieces, whose
    end marks come first; what has ended keeps its order.
    """
    offsets = np.cumsum([0, *map(len, symbols)])
    follow = np.concatenate([np.argsort(own, kind="stable") + at for own, at in zip(symbols, offsets, strict=False)])
    key = np.concatenate(symbols)[follow].astype("i8")
    for at, count in zip(offsets, marks, strict=False):
        follow[at : at + count] = np.arange(at, at + count)
    after = {1: follow, 2: follow[follow]}  # the suffix so many symbols later
    key = key << 9 | key[follow]
    key = key << 18 | key[after[2]]
    (rank, order, starts), known = _ranks(key, 1 << 36, key & 511 == 0), 4
    while known < depth:
        half = max(after)
        after[2 * half] = after[half][after[half]]
        step = min(known, depth - known)
        ahead = rank
        for hop, rows in after.items():
            if step & hop:
                ahead = ahead[rows]
        rank, order, starts = _ranks(rank * len(rank) + ahead, len(rank) ** 2)
        known += step
    return order, starts


def first_holders(pieces: list[bytes], holders: np.ndarray) -> list[np.ndarray]:
    """For each passage in each of two or more pieces, the least of ``holders``
    among the pieces that hold it anywhere."""
    sizes = np.array([len(p) for p in pieces])
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SHARD, prepend=-1))
    groups = [pieces[a:b] for a, b in zip(cuts, [*cuts[1:], len(pieces)], strict=True)]
    built = [transform(g) for g in groups]
    rows, starts = merge([s for _, s in built], [len(g) for g in groups], LENGTH)
    offsets = np.cumsum([0] + [len(o) for o, _ in built[:-1]])
    place = np.concatenate([order + at for (order, _), at in zip(built, offsets, strict=True)])[rows]
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)
    least = np.minimum.reduceat(holders[owner[place]], np.flatnonzero(starts))
    found = np.empty(len(place), "i8")
    found[place] = least[np.cumsum(starts) - 1]
    ends = np.cumsum(sizes + 1)
    return [found[e - n - 1 : e - LENGTH] for e, n in zip(ends, sizes, strict=True)]


class _Part:
    """The stretches of a part's documents, in the order of their ids.

    ``digests`` are distinct; ``holders`` are the first documents with each, and
    ``places`` where it first stands. Documents without an id have none."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("doc_id")
        self.table, self.doc_ids, self.texts = table, table["doc_id"].to_pylist(), table["text"]
        sizes = pc.if_else(pc.is_valid(table["doc_id"]), pc.binary_length(self.texts), 0).to_numpy()
        found, total = [], np.cumsum(sizes)
        groups = np.flatnonzero(np.diff(total // SHARD, prepend=-1))
        for a, b in zip(groups, [*groups[1:], len(sizes)], strict=True):  # many short texts at once
            begins = np.r_[0, np.cumsum(sizes[a:b])]
            data = b"".join(t.as_py() for t, n in zip(self.texts[a:b], sizes[a:b], strict=True) if n)
            starts, ends, *hashes = stretches(data, begins[1:-1].tolist())
            row = np.searchsorted(begins, starts, "right") - 1
            found.append((a + row, starts - begins[row], ends - begins[row], *hashes))
        self.rows, self.starts, self.ends, self.names, every = (np.concatenate(x) for x in zip(*found, strict=True))
        del found  # as large as all of these
        self.edges = np.searchsorted(self.rows, np.arange(len(sizes) + 1))
        self.owners = np.array([i or 0 for i in self.doc_ids], "i8")[self.rows]
        order = np.argsort(every)
        new = np.diff(every[order], prepend=~every[order[:1]]) != 0
        first, self.which = np.flatnonzero(new), np.empty(len(every), "i8")
        self.which[order] = np.cumsum(new) - 1
        self.digests, self.places = every[order[first]], np.minimum.reduceat(order, first)
        self.holders = self.owners[self.places]

    def pick(self, digests: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Numbers and bytes of the stretches with ``digests``, as they stand."""
        chosen = np.flatnonzero(np.isin(self.digests, digests))
        chosen = chosen[np.argsort(self.places[chosen])]
        places, pieces, last, text = self.places[chosen], [], -1, b""
        for row, a, b in zip(self.rows[places].tolist(), self.starts[places].tolist(), self.ends[places].tolist(), strict=True):
            if row != last:
                last, text = row, self.texts[row].as_py()
            pieces.append(text[a:b])
        return chosen, pieces


def single_passages(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(piece, place, hash)`` of every passage in ``pieces``."""
    sizes = np.array([len(p) for p in pieces], "i8")
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = np.zeros(len(piece), "u8")
    if len(piece):
        data = b"".join(pieces)
        eights = _eights(data)
        starts = place + (np.cumsum(sizes) - sizes)[piece]
        for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            hashes *= _STEP
            hashes += eights[starts + at]
    return piece, place, hashes


def _numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def _shared(texts: DataFrame, buckets: int) -> DataFrame:
    """``(part, copied, open, crowded)``: digests of stretches whose first holder
    in the part comes after another part's, and of those that the first of all
    holders has in the part and whose name has other stretches too, up to
    ``CROWD`` or more.

    Stretches are compared within buckets of names. Two different ones pass for
    one only if both the name and the digest agree, 64 bits each. Those of one
    name, however many, are told apart by all 64 bits of the digest."""

    def deal(table: pa.Table) -> pa.Table:
        part = _Part(table)
        order = np.argsort(part.places)
        bucket = ((part.names[part.places[order]] >> np.uint64(32)) % np.uint64(buckets)).astype("i4")
        order = order[np.argsort(bucket, kind="stable")]
        edges = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(edges))
        packed = [pa.array([x[order[edges[b] : edges[b + 1]]].tobytes() for b in used], pa.binary()) for x in (part.names[part.places], part.digests, part.holders)]
        return pa.table([pa.array(used, pa.int32()), pa.array([table["part"][0].as_py()] * len(used), pa.int64()), *packed], ["bucket", "part", "names", "digests", "holders"])

    def compare(table: pa.Table) -> pa.Table:
        names, digests, holders = _numbers(table["names"], "u8"), _numbers(table["digests"], "u8"), _numbers(table["holders"], "i8")
        row = np.repeat(np.arange(len(table)), [len(x) // 8 for x in table["digests"].to_pylist()])
        order = np.lexsort((digests, names))
        names, digests, holders, row = names[order], digests[order], holders[order], row[order]
        other = np.r_[True, names[1:] != names[:-1]]
        new = other | np.r_[True, digests[1:] != digests[:-1]]
        first = np.minimum.reduceat(holders, np.flatnonzero(new))[np.cumsum(new) - 1]
        starts, name = np.flatnonzero(other), np.cumsum(other) - 1
        different = np.add.reduceat(new.astype("i8"), starts)
        several = (different > 1) & (np.minimum.reduceat(first, starts) < np.maximum.reduceat(first, starts))
        lists = []
        for kept in (first < holders, (first == holders) & (several & (different <= CROWD))[name], (first == holders) & (several & (different > CROWD))[name]):
            own, listed = row[kept], digests[kept]
            by_row = np.argsort(own, kind="stable")
            edges = np.searchsorted(own[by_row], np.arange(len(table) + 1))
            lists.append(pa.array([listed[by_row[a:b]].tobytes() for a, b in zip(edges, edges[1:], strict=False)], pa.binary()))
        return pa.table([table["part"], *lists], ["part", "copied", "open", "crowded"])

    dealt = texts.groupBy("part").applyInArrow(deal, "bucket int, part long, names binary, digests binary, holders binary")
    return dealt.groupBy("bucket").applyInArrow(compare, "part long, copied binary, open binary, crowded binary")


def _open_pieces(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """``(part, digest, name, first, piece)`` of the stretches to be compared, and
    of each different passage of the crowded ones, whose hash is its digest and
    its name."""

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        whole, crowded = _numbers(answers["open"], "u8"), _numbers(answers["crowded"], "u8")
        columns = [np.zeros(0, "i8")] * 4
        pieces: list[bytes] = []
        if len(table) and len(whole) + len(crowded):
            part = _Part(table)
            chosen, pieces = part.pick(whole)
            split, long = part.pick(crowded)
            piece, place, hashes = single_passages(long)
            hashes, at = np.unique(hashes, return_index=True)  # the first holder's comes first
            pieces += [long[i][j : j + LENGTH] for i, j in zip(piece[at].tolist(), place[at].tolist(), strict=True)]
            digests = np.r_[part.digests[chosen], hashes].view("i8")
            names = np.r_[part.names[part.places[chosen]], hashes].view("i8")
            columns = [np.full(len(pieces), table["part"][0].as_py()), digests, names, part.holders[np.r_[chosen, split[piece[at]]]]]
        return pa.table([*map(pa.array, columns), pa.array(pieces, pa.binary())], ["part", "digest", "name", "first", "piece"])

    return texts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(cut, "part long, digest long, name long, first long, piece binary")


def _repeated_passages(pieces: DataFrame) -> DataFrame:
    """``(part, digest, passages)``: bit ``i`` of ``passages`` is set if a document
    before the piece's ``first`` holds its passage ``i``; it is null for passages
    compared one by one. Pieces without any are left out."""

    def run(batches):
        def found(rows):
            parts, digests, names, first, pieces = (np.array(x) if i != 4 else x for i, x in enumerate(zip(*rows, strict=True)))
            copied = np.zeros(len(rows), "u8")
            several = np.flatnonzero(np.r_[False, names[1:] == names[:-1]] | np.r_[names[1:] == names[:-1], False])
            if len(several):
                for i, holders in zip(several, first_holders([pieces[i] for i in several], first[several]), strict=True):
                    copied[i] = np.packbits(np.pad(holders < first[i], (0, 64 - len(holders))), bitorder="little").view("<u8")[0]
            kept = copied != 0
            single = (names == digests)[kept]
            return pa.record_batch([pa.array(parts[kept]), pa.array(digests[kept]), pa.array(copied.view("i8")[kept], mask=single)], ["part", "digest", "passages"])

        held, size = [], 0
        for columns in slices(batches, 4096):
            for row in zip(*columns, strict=True):
                if size >= MERGED and row[2] != held[-1][2]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield found(held)

    return pieces.repartition("name").sortWithinPartitions("name").mapInArrow(run, "part long, digest long, passages long")


def covered(size: int, starts: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes belong to passages: bit ``i`` of ``passages`` stands
    for the one that begins ``i`` bytes after its start."""
    change = np.zeros(size + 1, "i8")
    if len(starts):
        row, place = np.nonzero(np.unpackbits(passages.view("u1").reshape(-1, 8), axis=1, bitorder="little"))
        at = starts[row] + place
        np.add.at(change, at, 1)
        np.add.at(change, at + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``,
    and a struct ``carried`` of the row's columns named there, if any.

    ``kept`` is the UTF-8 text (as binary) without each byte that belongs to a passage of
    ``LENGTH`` bytes which also stands in a document with a smaller ``doc_id``.
    Passages never cross documents and are judged on the input texts. Null and
    short texts stay whole, and so do rows without a ``doc_id``, which are no
    source of repeats either; rows that share an id do not affect each other."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))), F.lit(total // PART_BYTES + 1))
    texts = docs.select(part.alias("part"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), *([F.struct(*carried).alias("carried")] if carried else []))
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    schema = StructType([*schema, *(f for f in texts.schema if f.name == "carried")])
    shared = _shared(texts, total // BUCKET_BYTES + 1)
    partly = _repeated_passages(_open_pieces(texts, shared))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        part, rows = _Part(table), []
        passages = np.where(np.isin(part.digests, _numbers(answers["copied"], "u8")), np.uint64(2**64 - 1), np.uint64(0))
        some = answers.filter(answers["passages"].is_valid())
        passages[np.searchsorted(part.digests, some["digest"].to_numpy().view("u8"))] = some["passages"].to_numpy().view("u8")
        split, long = part.pick(_numbers(answers["crowded"], "u8"))
        if len(split):
            piece, place, hashes = single_passages(long)
            _, at, same = np.unique(hashes, return_index=True, return_inverse=True)
            single = answers.filter(answers["passages"].is_null())["digest"].drop_null().to_numpy().view("u8")
            repeated = np.isin(hashes, single) | (part.holders[split[piece]] > part.holders[split[piece[at]]][same])
            np.bitwise_or.at(passages, split[piece[repeated]], np.uint64(1) << place[repeated].astype("u8"))
        passages = np.where(part.owners > part.holders[part.which], np.uint64(2**64 - 1), passages[part.which])
        passages &= np.uint64(2**64 - 1) >> (64 - (part.ends - part.starts - LENGTH + 1)).astype("u8")
        for text, a, b in zip(part.texts, part.edges, part.edges[1:], strict=False):
            text, own = text.as_py(), a + np.flatnonzero(passages[a:b])
            if not len(own):
                rows.append((len(text), 0, 0, text))
                continue
            gone = covered(len(text), part.starts[own], passages[own])
            rows.append((len(text), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), np.frombuffer(text, "u1")[~gone].tobytes()))
        sizes = [pa.array(x, pa.int64()) for x in (part.doc_ids, *([r[i] for r in rows] for i in range(3)))]
        along = [part.table["carried"]] if carried else []
        return pa.table([*sizes, pa.array([r[3] for r in rows], pa.binary()), *along], schema.names)

    answers = shared.select("part", "copied", "crowded").unionByName(partly, allowMissingColumns=True)
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(clean, schema)
