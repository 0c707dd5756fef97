"""Token ids of whole texts by a file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import re
from array import array

from tokenizers import Tokenizer

#: Distinct words whose ids one Python worker remembers (about 200 bytes each).
REMEMBERED_WORDS = 1_000_000

#: Letters, then ASCII punctuation other than the apostrophe: two or more tokens.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_LINES = re.compile(r"(\S+)\n(\S.*)", re.DOTALL)


def _byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: printable
    bytes stand for themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


class _Unsplittable(Exception):
    """A piece that starts with white space: the text needs the careful split."""


class TextEncoder(dict):
    """Encodes texts word by word and remembers each word's ids.

    For byte-level and word BPE files, whose tokens never reach across the
    start of ``space + non-space``: encoding the pieces between such places
    gives the ids of the whole text. A corpus repeats its words, so most
    pieces cost one dictionary lookup. Special strings inside a text are
    ordinary text.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.lowers = self._ids("A") == self._ids("a")
        self.keeps_space = self._ids(" a") != self._ids("a")
        self.letters = dict(enumerate(_byte_letters()))
        self.line = self._ids("\na")[: -len(self._ids("a"))]
        self.tail = functools.lru_cache(100_000)(lambda marks: self._ids("a" + marks)[len(self._ids("a")) :])

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, key: str | tuple[str, str]) -> bytes:
        """Ids of a word after a space, or of ``(before, word)``."""
        before, word = key if isinstance(key, tuple) else (" ", key)
        if not word or word[0].isspace():
            raise _Unsplittable
        if plain := _PLAIN.fullmatch(word):
            if plain[2]:
                ids = self[plain[1] if before == " " else (before, plain[1])] + self.tail(plain[2])
            else:
                stem = (" " if self.keeps_space and before == " " else "") + (word.lower() if self.lowers else word)
                found = self.tokenizer.model.tokenize(stem.encode().decode("latin-1").translate(self.letters))
                ids = (self.line if before == "\n" else b"") + array("I", [t.id for t in found]).tobytes()
        elif line := _LINES.fullmatch(word):  # a token ends before the line break
            return (self[line[1]] if before == " " else self[before, line[1]]) + self["\n", line[2]]
        else:
            ids = self._ids(before + word)
        if len(self) >= self.remembered:
            self.clear()
        self[key] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers, little-endian as this machine's."""
        if self.lowers:  # fewer distinct words; beyond Latin-1, cases can depend on their place
            try:
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass
        try:
            first, *rest = text.split(" ")
            return (self._ids(first) if first else b"") + b"".join(map(self.__getitem__, rest))
        except _Unsplittable:
            return self._whole(text)

    def _whole(self, text: str) -> bytes:
        first, *rest = re.split(r" (?=\S)", text)
        return (self._ids(first) if first else b"") + b"".join(map(self.__getitem__, rest))


@functools.cache
def encoder(path: str, remembered: int = REMEMBERED_WORDS) -> TextEncoder:
    """One encoder for each file and Python worker; later tasks find its words."""
    return TextEncoder(path, remembered)
