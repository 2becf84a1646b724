"""Cutting texts where every tokenizer of the library cuts too, and remembering each piece's result.

A piece is a run of letters and digits with the space before it, or else a run of non-blanks,
or of blanks. The usual split patterns always have a boundary between such pieces, so they can
be encoded one by one, and the few that make up most of a text only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

# Unicode's White_Space; Python's own \s also holds four control characters.
BLANKS = "\t-\r \x85\xa0  -     　"
_STOPS = ",.;:!?"
# In lower case, a dotted capital I ends with a combining dot, which belongs to the marks after it.
_PIECE = re.compile(f" ?[^\\W_]++(?<!İ)(?![^{BLANKS}{_STOPS}])| ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]")
_CUT = re.compile(f" [^{BLANKS}]")
# Characters of a text that are cut into pieces at once.
WINDOW = 1 << 20


def piece_lists(text: str) -> Iterator[list[str]]:
    """The pieces of a text in order, a window at a time; joined they give the text."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + WINDOW) if len(text) - start > WINDOW else None
        end = cut.start() if cut else len(text)
        yield pieces(text, start, end)
        start = end


def pieces(text: str, start: int = 0, end: int | None = None) -> list[str]:
    """The pieces of a part of a text that begins and ends at a boundary."""
    return _PIECE.findall(text, start, len(text) if end is None else end)


class Remembered(dict):
    """Results of a function by argument: those met among the last ``most`` new ones at least."""

    def __init__(self, function: Callable, most: int = 300_000):
        super().__init__()
        self.function, self.most, self.older = function, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        value = self[key] = self.function(key) if found is None else found
        return value
