"""Words and pieces of whole texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: A word: characters between ASCII white space.  Valid for Java and Python.
WORD = r"[^\x20\x09-\x0D]+"

# White space with what follows it up to the next space or line break that
# comes after a character which is no white space.
_PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_CUT = re.compile(r"(?<=\S)(?=[ \n])")


def pieces(text: str, span: int = 1 << 20) -> Iterator[list[str]]:
    """Cut a text where a space or line break follows another character.

    Common tokenizers never join characters across such a place, so the
    tokens of a text are those of its pieces in order.  The pieces come in
    lists that cover about ``span`` characters each, which bounds the memory
    that a very long text takes.
    """
    start = 0
    while len(text) - start > span:
        cut = _CUT.search(text, start + span)
        if cut is None:
            break
        yield _PIECE.findall(text, start, cut.end())
        start = cut.end()
    yield _PIECE.findall(text, start)
