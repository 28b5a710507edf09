"""Token ids of whole texts by a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array

from pyspark.sql import SparkSession

from stationpulse.llm.text import pieces

#: Distinct pieces of text whose ids a Python worker remembers: about 150 MB.
REMEMBERED = 1_000_000

# A word of Latin letters between optional white space and punctuation.
_PLAIN = re.compile("([ \n]?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, others for letters from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


BYTE_LETTERS = byte_letters()
_encoders: dict[int, "Encoder"] = {}


class Encoder(dict):
    """Encodes texts piece by piece and remembers the ids of common pieces.

    The ids equal those of the library for the whole text, without special
    tokens at its ends.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED) -> None:
        super().__init__()
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        # A plain word needs neither normalizer nor splitter, which take most
        # of the library's time: these probes tell what they make of it.
        self.fold = self._same(" Ab", " ab") and self._same("ab", "\nab")
        self.around: dict[str, list[int]] = {"": []}
        self.plain = all(
            self.tokenizer.encode(f"{space}{w}{end}", add_special_tokens=False).ids == list(array("I", self._plain(space, w, end)))
            for w in ("Tokenizing", "the", "\u00c9t\u00e9", "re") for space in ("", " ", "\n") for end in ("", ",", "$$$", "!!"))

    def _same(self, a: str, b: str) -> bool:
        return self.tokenizer.encode(a, add_special_tokens=False).ids == self.tokenizer.encode(b, add_special_tokens=False).ids

    def _alone(self, text: str) -> list[int]:
        """Ids of a line break or of punctuation beside a word."""
        if text not in self.around:
            self.around[text] = self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.around[text]

    def _plain(self, space: str, word: str, end: str) -> bytes:
        """Ids of a Latin word with what stands before and after it."""
        if self.fold:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        if space == " " and not self.fold:
            word = BYTE_LETTERS[32] + word
        ids = [t.id for t in self.tokenize(word)]
        if space == "\n":
            ids = self._alone(space) + ids
        return array("I", ids + self._alone(end) if end else ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = _PLAIN.fullmatch(piece) if self.plain else None
        if word:
            ids = self._plain(*word.groups())
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) < self.remembered:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for null."""
        return b"".join([b"".join(map(self.__getitem__, part)) for part in pieces(text or "")])


def share_definition(spark: SparkSession, path: str):
    """Broadcast a tokenizer file of a few MB, so that executors need no copy
    of it on their own disks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(shared, remembered: int = REMEMBERED) -> Encoder:
    """The worker's encoder for a broadcast definition, built once."""
    definition = shared.value
    key = hash((definition, remembered))
    if key not in _encoders:
        _encoders[key] = Encoder(definition, remembered)
    return _encoders[key]
