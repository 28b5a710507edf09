"""Token counts by a byte-level BPE vocabulary compiled to a transducer.

For the bytes of one word, a deterministic transducer reads a byte, changes
its state and emits by how many tokens the count of the text read so far
changes.  A state holds the endings of that text which a longer token could
still take in, each with the token before it.  States and transitions are
compiled when a text first needs them.

A space or line break after another character brings the transducer back to
its start state from every state.  Between two such places the state map of a
piece of text is therefore constant, and maps compose by adding their counts.
Long runs without white space are read in blocks whose maps are remembered
for the states in which they are entered.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stationpulse.llm.text import pieces
from stationpulse.llm.token_ids import BYTE_LETTERS, share_definition

#: Distinct pieces of text whose counts a Python worker remembers.
REMEMBERED = 1_000_000
#: Compiled transitions after which the transducer is compiled afresh.
TRANSITIONS = 1_500_000
BLOCK = 256

# The published split pattern of the byte-level BPE vocabularies.
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class _Counts(dict):
    """Remembers the counts of the first pieces that it is asked for."""

    def __init__(self, count) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, piece: str) -> int:
        found = self.count(piece)
        if len(self) < REMEMBERED:
            self[piece] = found
        return found


class TokenTransducer:
    """Counts tokens as the library does for the vocabulary it was built of."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        settings = json.loads(definition)
        if settings["model"]["type"] != "BPE" or settings["pre_tokenizer"].get("type") != "ByteLevel" \
                or settings["normalizer"] or settings["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("a byte-level BPE vocabulary without normalizer or prefix space is needed")
        self.model = Tokenizer.from_str(definition).model
        self.letters = BYTE_LETTERS
        added = [t["content"] for t in settings["added_tokens"]]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        as_byte = {letter: b for b, letter in self.letters.items()}
        self.tokens = {bytes(as_byte[c] for c in t): n for t, n in settings["model"]["vocab"].items() if t not in added}
        self.beginnings = {t[:n] for t in self.tokens for n in range(len(t))}
        self.counts = _Counts(self._piece)
        self._start()

    def _start(self) -> None:
        start = ((b"", None, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.next: dict[int, tuple[int, int]] = {}
        self.adjacent: dict[tuple[bytes | None, bytes], bool] = {}
        self.blocks: dict[tuple[int, bytes], tuple[int, int]] = {}

    def _follows(self, before: bytes | None, token: bytes) -> bool:
        """Whether the vocabulary keeps this token whole after that one (at
        the start of a word after None)."""
        key = (before, token)
        if key not in self.adjacent:
            found = [t.id for t in self.model.tokenize("".join(self.letters[b] for b in (before or b"") + token))]
            wanted = [self.tokens[t] for t in key if t is not None]
            self.adjacent[key] = found == wanted
        return self.adjacent[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition of a state by a byte: next state, count."""
        last, change, alive = b"", 0, []
        for ending, before, count in self.states[state]:
            grown = ending + bytes((byte,))
            if not last and grown in self.tokens and self._follows(before, grown):
                last, change = grown, count + 1
            if grown in self.beginnings:
                alive.append((grown, before, count))
        to = (*((e, before, count - change) for e, before, count in alive), (b"", last, 0))
        if to not in self.numbers:
            self.numbers[to] = len(self.states)
            self.states.append(to)
        self.next[state << 8 | byte] = step = self.numbers[to], change
        return step

    def _read(self, state: int, text: bytes) -> tuple[int, int]:
        """The state map of some bytes at one state: last state, tokens."""
        total, known = 0, self.next
        for byte in text:
            state, change = known.get(state << 8 | byte) or self._compile(state, byte)
            total += change
        return state, total

    def _word(self, word: bytes) -> int:
        if len(word) <= BLOCK:
            return self._read(0, word)[1]
        state = total = 0
        for at in range(0, len(word), BLOCK):
            key = state, word[at:at + BLOCK]
            if key not in self.blocks:
                self.blocks[key] = self._read(*key)
            state, count = self.blocks[key]
            total += count
        self.blocks.clear()
        return total

    def _piece(self, piece: str) -> int:
        if len(self.next) > TRANSITIONS:
            self._start()
        special = len(self.added.findall(piece)) if self.added else 0
        plain = self.added.split(piece) if special else (piece,)
        return special + sum(self._word(w.encode()) for p in plain for w in _SPLIT.findall(p))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for null."""
        return sum(sum(map(self.counts.__getitem__, part)) for part in pieces(text or ""))


_transducers: dict[int, TokenTransducer] = {}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library.  Returns doc_id, n_bytes (UTF-8) and n_tokens, one row for each
    row of ``docs``; a null or empty text has 0 of both.
    """
    shared = share_definition(docs.sparkSession, tokenizer)

    def count(batches):
        definition = shared.value
        key = hash(definition)
        if key not in _transducers:
            _transducers[key] = TokenTransducer(definition)
        for batch in batches:
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], pa.int64()),
                 pa.array([_transducers[key].count(t.as_py()) for t in texts], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
