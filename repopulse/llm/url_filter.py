"""Judging URLs by site rules, and by a weighted vocabulary where no rule applies.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over a URL. A term
counts only where no letter stands directly beside it, so ``essex`` holds no ``sex``. One
strict term rejects a URL, soft terms only when several different ones are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Terms that reject a URL alone, and terms that only together tell an unwanted page.
STRICT = ("adult", "camgirls", "casino", "casinos", "escorts", "hentai", "malware", "phishing", "poker", "porn", "porno", "sex", "spam", "viagra", "warez", "xxx")
SOFT = ("ad", "ads", "banner", "bet", "bets", "betting", "bonus", "cheap", "click", "coupon", "crack", "deals", "diet", "farm", "free", "jackpot", "keygen", "loan", "loans", "pills", "popup", "replica", "slots", "torrent", "track", "tracker", "tracking", "win", "winner")
SOFT_LIMIT = 2

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.ASCII)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, on paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlFilter:
    """Judges URLs by rules first, then by vocabulary."""

    def __init__(self, rules: Iterable[Rule] = (), strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT, soft_limit: int = SOFT_LIMIT):
        self.rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self.rules.setdefault(rule.host, []).append(rule)
        # A strict term weighs as much as it takes to reject.
        weights = dict.fromkeys(soft, 1) | dict.fromkeys(strict, soft_limit)
        self.limit = soft_limit
        self.vocabulary = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.vocabulary.add_word(term, (term, weight))
        self.vocabulary.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of equally long ones the one with the longer host."""
        labels = host.split(".")
        fitting = [rule for k in range(len(labels)) for rule in self.rules.get(".".join(labels[k:]), ()) if path.startswith(rule.path)]
        return max(fitting, key=lambda rule: (len(rule.host) + len(rule.path), len(rule.host)), default=None)

    def terms(self, url: str) -> dict[str, int]:
        """The different terms of a URL, with their weights; percent codes are read as characters."""
        text = unquote(url).lower()
        found = {}
        if len(self.vocabulary):
            for last, (term, weight) in self.vocabulary.iter(text):
                before, after = text[last - len(term) : last - len(term) + 1] if last >= len(term) else "", text[last + 1 : last + 2]
                if not before.isalpha() and not after.isalpha():
                    found[term] = weight
        return found

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, list[str]]:
        """(host, path, rule, verdict, terms) of a URL."""
        parts = _PARTS.search(url or "")
        host, path = (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")
        terms, rule = self.terms(url or ""), self.rule(host, path)
        verdict = rule.verdict if rule else "block" if sum(terms.values()) >= self.limit else "allow"
        return host, path, rule and rule.host + rule.path, verdict, sorted(terms)


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = (), **vocabulary) -> DataFrame:
    """(page_id, host, path, rule, verdict, terms) for each row of ``pages``, which has page_id and url.

    The longest rule that fits decides, else the vocabulary; ``vocabulary`` takes the arguments of
    ``UrlFilter``. A null URL, or one without ``://``, has an empty host and path, which no rule
    fits. Repeated rows are judged alike; other columns are not read.
    """
    rules = tuple(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ = UrlFilter(rules, **vocabulary)
        for batch in batches:
            found = list(zip(*map(filter_.judge, batch.column("url").to_pylist()))) or [[]] * 5
            types = [pa.string()] * 4 + [pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *map(pa.array, found, types)], names=["page_id", "host", "path", "rule", "verdict", "terms"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(run, f"page_id {id_type}, host string, path string, rule string, verdict string, terms array<string>")
