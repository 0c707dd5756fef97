"""Byte-level BPE ids of whole texts by a file of ranks, and texts from ids.

For every prefix of a piece of text there is exactly one token that can end it,
so the tokens are found from left to right: the last token of a prefix is the
one that merging would leave apart from the last token of what stands before
it. With that token stored for each prefix, a piece can grow at its end, and
after a change only the prefixes near it are worked out again.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spruce.llm.batches import slices

#: How a text is split before it is encoded; no token crosses the border of two matches.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words that one Python worker remembers, and the length of the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 64
REMEMBERED_PAIRS = 300_000
#: Texts whose new words are worked out together.
ROWS = 1_000
#: Letters and digits that Unicode added after version 16, by which the vocabularies' own
#: library splits texts: they count as other characters (code points, first-last).
LATER_LETTERS_AND_DIGITS = """
0558-0558 058b-058c 088f-088f 0c5c-0c5c 0cdc-0cdc 208f-208f 209d-209f a7ce-a7cf a7d2-a7d2 a7d4-a7d4 a7dd-a7dd
a7e2-a7e2 a7f1-a7f1 ab6c-ab6d 107bb-107bf 10940-10959 10ec5-10ec7 10ed9-10eee 11b0a-11b0a 11db0-11ddb 11de0-11de9
11df1-11df1 1246f-1246f 12475-1247f 12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda
18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168-1b168 1d6a6-1d6a6 1df1f-1df24 1df2b-1df81
1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f
2b81e-2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
"""
_LATER = re.compile("[%s]" % "".join("{}-{}".format(*(chr(int(c, 16)) for c in r.split("-"))) for r in LATER_LETTERS_AND_DIGITS.split()))
_UNASSIGNED = "\u0378"
#: A space before another character starts a match, whatever stands before it.
_WORD_START = re.compile(r" (?=\S)")
_WORDS = re.compile(r".[^ ]*(?: +(?!\S)[^ ]*)*", re.DOTALL)


class _Pairs(dict):
    """Answers about pairs of tokens, each worked out once while there is room."""

    def __init__(self, answer: Callable[[int, int], bool]):
        super().__init__()
        self.answer = answer

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        return self.setdefault(pair, self.answer(*pair))


class Vocabulary:
    """The tokens of a rank file: each line a token in base64 and its id, which
    is also the order of merging."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.halves = functools.cache(self._halves)
        self.apart = _Pairs(self._apart)

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens that are merged last when ``token`` is built."""
        parts = [self.tokens[token][i : i + 1] for i in range(len(self.tokens[token]))]
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:], strict=False)]
            at = ranks.index(min(ranks))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ids[parts[0]], self.ids[parts[1]]

    def _age(self, token: int) -> int:
        """When a token is built; single bytes are there from the start."""
        return token if len(self.tokens[token]) > 1 else -1

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbours as they are.

        Goes back in time: at the border stand the last part of ``left`` and the
        first of ``right``, each until its own next merge. They must not merge
        with each other before that. Of equal merges the leftmost comes first."""
        left_until = right_until = len(self.ids)
        while True:
            across = self.ids.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < left_until and across <= right_until:
                return False
            ages = self._age(left), self._age(right)
            if max(ages) < 0:
                return True
            if ages[0] > ages[1]:
                left_until, left = left, self.halves(left)[1]
            else:
                right_until, right = right, self.halves(right)[0]


class Prefixes:
    """A piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", array("I")
        self.append(data)

    def _extend(self, size: int) -> None:
        """Find the last token of every prefix up to ``size`` bytes."""
        data, last, known, apart, longest = self.data, self.last, self.vocabulary.ids.get, self.vocabulary.apart, self.vocabulary.longest
        for end in range(len(last) + 1, size + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = known(data[start:end])
                if token is not None and (not start or apart[last[start - 1], token]):
                    last.append(token)
                    break

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def restart(self, data: bytes) -> None:
        """Turn to another piece; what is known of a beginning it shares stays."""
        shared = len(os.path.commonprefix([self.data, data]))
        self.data = data
        del self.last[shared:]
        self._extend(len(data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes ``start`` to ``stop``. Returns how many
        prefixes were worked out: once as many in a row as a token is long end as
        before, so do all that follow."""
        after, first = self.last[stop:], start + len(data)
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start:]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            same = same + 1 if end > first and self.last[-1] == after[end - first - 1] else 0
            if same > self.vocabulary.longest:
                self.last += after[end - first :]
                return end - start
        return len(self.data) - start

    def ids(self) -> array:
        found, end = array("I"), len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class ByteEncoder(dict):
    """Encodes texts and remembers the ids of their words (text between spaces)."""

    def __init__(self, path: str, pattern: str = PATTERN):
        super().__init__()
        self.vocabulary, self.split = Vocabulary(path), regex.compile(pattern).finditer
        self.prefixes = Prefixes(self.vocabulary)

    def __missing__(self, word: str) -> bytes:
        if word[1:].isalpha() and word.isascii() and (word[0] == " " or word[0].isalpha()):
            pieces = [word]
        else:
            shown = word if word.isascii() else _LATER.sub(_UNASSIGNED, word)
            pieces = [word[m.start() : m.end()] for m in self.split(shown)]
        ids = self._piece(word) if len(pieces) == 1 else b"".join([self[p] if len(p) > 1 else self._piece(p) for p in pieces])
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ids.get(data)
        if whole is not None:
            return array("I", [whole]).tobytes()
        self.prefixes.restart(data)
        return self.prefixes.ids().tobytes()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers, little-endian as this
        machine's. New words are worked out in order, as neighbours begin alike."""
        words = [_WORDS.findall(text) for text in texts]
        known = {word: self.get(word) for word in set().union(*words)}
        known.update((word, self[word]) for word in sorted(word for word, ids in known.items() if ids is None))
        return [b"".join(map(known.__getitem__, line)) for line in words]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, array("I", ids)))

    def revise(self, text: str, ids: bytes, start: int, stop: int, new: str) -> tuple[str, bytes]:
        """``text`` and its ``ids`` with ``new`` in place of the characters ``start`` to
        ``stop``. Only the words that the change touches are encoded again."""
        begin = text.rfind(" ", 0, max(start - 1, 0))
        while begin > 0 and text[begin + 1].isspace():
            begin = text.rfind(" ", 0, begin)
        begin = max(begin, 0)
        found = _WORD_START.search(text, stop)
        end = found.start() if found else len(text)
        lengths = [len(self.vocabulary.tokens[i]) for i in array("I", ids)]
        before = _tokens_in(lengths, len(text[:begin].encode()))
        after = _tokens_in(lengths[::-1], len(text[end:].encode()))
        (middle,) = self.encode([text[begin:start] + new + text[stop:end]])
        return text[:start] + new + text[stop:], ids[: 4 * before] + middle + ids[len(ids) - 4 * after :]


def _tokens_in(lengths: list[int], size: int) -> int:
    """How many of the first tokens make up ``size`` bytes."""
    count = 0
    while size > 0:
        size -= lengths[count]
        count += 1
    return count


@functools.cache
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each file and Python worker; later tasks find its words."""
    return ByteEncoder(path)


def _rows(rows: DataFrame, columns: list[Column], schema: str, convert: Callable[..., Iterable]) -> DataFrame:
    """``doc_id`` and what ``convert`` makes of the values of ``columns``."""
    names = StructType.fromDDL(schema).names

    def run(batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, *values in slices(batches, ROWS):
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), *map(pa.array, convert(*values))], names)

    return rows.select(F.col("doc_id").cast("long"), *columns).mapInArrow(run, schema)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs``: the ids of its whole ``text`` as
    little-endian unsigned 32-bit integers. Null and empty texts have none; rows
    may repeat and need no ``doc_id``. Special tokens are never used."""
    return _rows(docs, [F.coalesce("text", F.lit(""))], "doc_id long, ids binary", lambda texts: [byte_encoder(rank_file).encode(texts)])


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids, data)``: the bytes that the ``ids`` of every row stand for. Null
    ids give no bytes; an id outside the vocabulary is an error."""

    def convert(ids: list[bytes]) -> tuple:
        return ids, map(byte_encoder(rank_file).decode, ids)

    return _rows(encoded, [F.coalesce("ids", F.lit(b""))], "doc_id long, ids binary, data binary", convert)


def revise(changes: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, text, ids)`` after one change to each row's text.

    ``changes`` holds ``doc_id``, the old ``text`` and its ``ids``, and the change:
    the characters ``start`` to ``stop`` give way to ``new``. A null ``start`` means
    the end of the text, so that ``new`` is appended; a null ``stop`` removes
    nothing, and a null ``new`` puts nothing there."""
    text = F.coalesce("text", F.lit(""))
    start = F.coalesce("start", F.length(text))
    columns = [text, F.coalesce("ids", F.lit(b"")), start, F.greatest(start, F.coalesce("stop", start)), F.coalesce("new", F.lit(""))]
    return _rows(changes, columns, "doc_id long, text string, ids binary", lambda *values: zip(*map(byte_encoder(rank_file).revise, *values), strict=True))
