"""Token counts from a BPE vocabulary compiled to a finite-state transducer.

The transducer reads a word symbol by symbol. A state holds what later merges can depend on:
every end of the prefix read that may begin a longer token, with the last token before it.
A transition carries the change in the number of tokens, so counts add up along a path and no
token is ever built. States are compiled when a text first needs them.

Long texts are read in chunks. A chunk's map tells what it adds for any state it is entered
in: only its first word depends on that state, and only its last word on what follows.
Maps compose associatively, so a scan over the chunks gives the count of the text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.merges import NEVER, Neighbours
from repopulse.llm.pieces import BLANKS, Remembered, pieces

CHUNK = 1 << 20
_HEAD = re.compile(f"[^{BLANKS}]*")
_BLANK = frozenset(c for c in map(chr, range(0x3001)) if not _HEAD.match(c).end())
# The last symbol of a word is another symbol than the same byte inside it.
_LAST = 0x1000
_STATES = 200_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class _State(dict):
    """Transitions by symbol: (change in the number of tokens, next state)."""

    __slots__ = ("machine", "ends")

    def __init__(self, machine: Transducer, ends: tuple):
        self.machine, self.ends = machine, ends

    def __missing__(self, symbol: str) -> tuple[int, _State]:
        step = self[symbol] = self.machine.compile(self, symbol)
        return step


class Transducer:
    """Counts the tokens of words under ranked merges with marked word ends."""

    def __init__(self, merges: list[tuple[str, str]]):
        ranks = {pair: k for k, pair in enumerate(merges)}
        self.tokens = {a + b: (a, b) for a, b in merges}
        self.beginnings = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.apart = Neighbours(lambda a, b: ranks.get((a, b), NEVER), self.tokens)
        self.restart()

    def restart(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state((("", None, 0),))

    def _state(self, ends: tuple) -> _State:
        return self.states.setdefault(ends, _State(self, ends))

    def compile(self, state: _State, symbol: str) -> tuple[int, _State]:
        # Exactly one token can end the encoding of the longer prefix: the one that fits the token before it.
        for end, last, count in state.ends:
            token = end + symbol
            if (not end or token in self.tokens) and (last is None or self.apart[last, token]):
                break
        change = count + 1
        longer = tuple((e + symbol, t, n - change) for e, t, n in state.ends if e + symbol in self.beginnings)
        return change, self._state((*longer, ("", token, 0)))

    def count(self, symbols: str) -> int:
        if len(self.states) > _STATES:
            self.restart()
        state, total = self.start, 0
        for symbol in symbols:
            change, state = state[symbol]
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds to a count: ``between`` is None where the chunk has no blank."""

    head: str
    between: int | None = None
    tail: str = ""


class TokenCounter:
    """Counts as the ``tokenizers`` library does for a word-level BPE file, without special tokens added.

    The file must normalise by NFC, blank folding and lower-casing, split words by a pattern,
    and mark word ends, as CLIP-style vocabularies do. Strings of special tokens count as one.
    Characters that are newer than Python's Unicode tables may be split otherwise.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        kinds = [part["type"] for part in spec["normalizer"]["normalizers"]]
        self.suffix = spec["model"]["end_of_word_suffix"]
        if spec["model"]["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or not self.suffix:
            raise ValueError("not a lower-casing BPE vocabulary with word ends")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = "|".join(re.escape(t["content"]) for t in spec["added_tokens"])
        self.special = re.compile(f"({special})" if special else "(?!)()")
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.machine = Transducer([(self._marked(a), self._marked(b)) for a, b in pairs])
        self.symbols = dict(byte_symbols())
        self.words = Remembered(self._count_word, 400_000)

    def _marked(self, token: str) -> str:
        if not token.endswith(self.suffix):
            return token
        token = token.removesuffix(self.suffix)
        return token[:-1] + chr(ord(token[-1]) + _LAST)

    def _count_word(self, word: str) -> int:
        parts = self.special.split(word)
        total = len(parts) // 2
        for part in parts[::2]:
            # One character at a time, a capital sigma becomes the same letter everywhere.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self.split.findall(part):
                symbols = piece.encode().decode("latin-1").translate(self.symbols)
                total += self.machine.count(symbols[:-1] + chr(ord(symbols[-1]) + _LAST))
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        start = _HEAD.match(chunk).end()
        if start == len(chunk):
            return ChunkMap(chunk)
        end = len(chunk)
        while chunk[end - 1] not in _BLANK:
            end -= 1
        return ChunkMap(chunk[:start], sum(map(self.words.__getitem__, pieces(chunk, start, end))), chunk[end:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.between is None:
            return b._replace(head=a.head + b.head)
        if b.between is None:
            return a._replace(tail=a.tail + b.head)
        return ChunkMap(a.head, a.between + self.words[a.tail + b.head] + b.between, b.tail)

    def count(self, text: str | None) -> int:
        text = text or ""
        whole = reduce(self.compose, (self.chunk_map(text[k : k + CHUNK]) for k in range(0, len(text), CHUNK)), ChunkMap("", 0))
        return self.words[whole.head] + whole.between + self.words[whole.tail]


@lru_cache(2)
def counter(spec: str) -> TokenCounter:
    """The counter of a vocabulary, compiled once in each Python process."""
    return TokenCounter(spec)


def token_count(text: Column, spec: str) -> Column:
    """The number of tokens of a text column; 0 for null. ``spec`` is the vocabulary file's content."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter(spec).count)

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row with doc_id and text; null texts are empty.

    ``vocabulary`` is the path of a tokenizer file that the driver reads; tasks get its content.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), spec).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
