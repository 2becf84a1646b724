"""Byte-pair merging by rank: which tokens may stand next to each other in an encoding."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from repopulse.llm.pieces import Remembered

NEVER = 1 << 60


def merged(symbols: str, rank: Callable[[str, str], int], below: int = NEVER) -> list[str]:
    """Join the neighbours of best rank, the leftmost first, while a rank is under ``below``."""
    parts = list(symbols)
    while len(parts) > 1:
        best, at = min((rank(a, b), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if best >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Neighbours(Remembered):
    """Whether two tokens stay apart when the text they spell is merged, by pair.

    Only the boundary matters. The symbols beside it grow on either side as merges go on;
    they would join across it if their own rank came before the next merge of either.
    """

    def __init__(self, rank: Callable[[str, str], int], halves: Mapping[str, tuple[str, str]]):
        super().__init__(self._apart)
        self.rank, self.halves = rank, halves
        self.edges = (Remembered(lambda t: self._edge(t, 1)), Remembered(lambda t: self._edge(t, 0)))

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that stand at one end of a token in turn, each with the rank of the merge that ends it."""
        found = [(token, NEVER)]
        while len(token) > 1:
            parts = self.halves[token]
            found.append((parts[side], self.rank(*parts)))
            token = parts[side]
        return found[::-1]

    def _apart(self, pair: tuple[str, str]) -> bool:
        left, right = self.edges[0][pair[0]], self.edges[1][pair[1]]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.rank(a, b)
            # Of equal ranks the leftmost merge comes first.
            if across < a_ends and across <= b_ends and across < NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
