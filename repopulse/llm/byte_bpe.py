"""Byte-level BPE encoding and decoding by longest matches and backtracking.

Bytes are read as Latin-1 characters, so an Aho-Corasick automaton over the vocabulary finds
every token at every place of a word in one pass. Encoding takes the longest token at each
place. It steps back where two neighbours could not stand next to each other after merging;
whether a pair can is remembered. A place that led nowhere is never tried again, so the work
is linear in the word's length, and the tokens are exactly those of merging by rank.
"""

from __future__ import annotations

import base64
import gc
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.batches import part_rows
from repopulse.llm.merges import NEVER, Neighbours, merged
from repopulse.llm.pieces import Remembered, piece_lists

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of text whose ids stay in memory: the last this many new ones, and up to as many before them.
REMEMBERED = 150_000


class ByteBPE:
    """Encodes and decodes with the content of a rank file: a base64 token and its rank per line."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ids = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.bytes = {rank: token.encode("latin-1") for token, rank in self.ids.items()}
        self.texts = {rank: str(rank) for rank in self.bytes}
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.apart = Neighbours(self._rank, Remembered(self._halves))
        self.shorter = Remembered(self._shorter)
        self.pieces = Remembered(self._encode_piece, REMEMBERED)

    def _rank(self, a: str, b: str) -> int:
        return self.ids.get(a + b, NEVER)

    def _halves(self, token: str) -> tuple[str, str]:
        """What the last merge of a token joins; a token that merging never makes has none."""
        parts = merged(token, self._rank, self.ids[token])
        return (parts[0], parts[1]) if len(parts) == 2 else (token[:0], token[1:])

    def encode_word(self, word: str) -> list[int]:
        """Ids of one match of the split pattern, given as Latin-1 text of its bytes."""
        if word in self.ids:
            return [self.ids[word]]
        # Neighbours that can all stand together are the one right encoding.
        taken = [token for _, token in self.automaton.iter_long(word)]
        for k, pair in enumerate(zip(taken, taken[1:]), 1):
            if not self.apart[pair]:
                taken = self._backtrack(word, taken[:k], taken[k])
                break
        return [self.ids[token] for token in taken]

    def _shorter(self, token: str) -> str | None:
        """The next shorter token that a token begins with."""
        return next((token[:k] for k in range(len(token) - 1, 0, -1) if token[:k] in self.ids), None)

    def _backtrack(self, word: str, taken: list[str], token: str | None) -> list[str]:
        """Go on from the tokens taken so far and the longest one at the next place."""
        place, dead = sum(map(len, taken)), set()
        while place < len(word):
            while token is not None and (place + len(token) in dead or taken and not self.apart[taken[-1], token]):
                token = self.shorter[token]
            if token is None:
                dead.add(place)
                last = taken.pop()
                place -= len(last)
                token = self.shorter[last]
            else:
                taken.append(token)
                place += len(token)
                if place < len(word):
                    token = next(self.automaton.iter_long(word, place))[1]
        return taken

    def _encode_piece(self, piece: str) -> bytes:
        words = (match.encode().decode("latin-1") for match in self.split.findall(piece))
        return array("i", chain.from_iterable(map(self.encode_word, words))).tobytes()

    def encode(self, text: str | None) -> Iterator[np.ndarray]:
        """The ids of a text in order, in arrays of bounded length."""
        for pieces in piece_lists(text or ""):
            yield np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(2)
def codec(ranks: str) -> ByteBPE:
    """The codec of a rank file, built once in each Python process."""
    built = ByteBPE(ranks)
    # Its vocabulary stays for good, so the garbage collector needn't go through it again and again.
    gc.freeze()
    return built


def read_ranks(path: str) -> str:
    """The content of a rank file, read on the driver."""
    with open(path, encoding="ascii") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with column ``token_ids``: the ids of the whole text; none for a null or empty text.

    ``ranks`` is the path of a rank file. A column token_ids that exists is replaced.
    """
    content = read_ranks(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in (texts.slice(*rows) for rows in part_rows(texts)):
                found, ends = [np.empty(0, np.int32)], [0]
                for text in part:
                    ids = list(codec(content).encode(text.as_py()))
                    found += ids
                    ends.append(ends[-1] + sum(map(len, ids)))
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

    return docs.withColumn("token_ids", encode("text"))


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encode whole texts, decode the ids, digest both.

    Ids are digested as decimals joined by commas. A null text is an empty one.
    """
    content = read_ranks(ranks)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = codec(content), []
        for text in texts:
            count, written, decoded = 0, hashlib.sha256(), hashlib.sha256()
            for ids in map(np.ndarray.tolist, bpe.encode(text)):
                written.update(((b"," if count else b"") + ",".join(map(bpe.texts.__getitem__, ids)).encode()))
                decoded.update(bpe.decode(ids))
                count += len(ids)
            rows.append((count, written.hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
