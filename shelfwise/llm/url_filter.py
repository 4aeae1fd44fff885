"""URL filtering by site rules and by a vocabulary of unwanted terms."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One of these is enough to reject a URL.
STRICT_TERMS = (
    "casino", "cialis", "escort", "hardcore", "hentai", "malware", "nsfw", "phishing", "porn", "porno", "sexcam", "viagra",
    "warez", "xxx",
)
#: Harmless alone; several different ones together reject a URL.
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "click", "coupon", "crack", "dating", "deals", "farm", "free",
    "jackpot", "loan", "loans", "meds", "nude", "pills", "poker", "replica", "seo", "sex", "slots", "spam", "track", "win", "x",
)

SCHEMA = "id bigint, host string, path string, rule string, verdict string, strict_hits int, soft_hits int"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    """Allow or block a host, its subdomains and, there, every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, pattern: str) -> Rule:
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(ASCII_LOWER), re.match(r"[^?#]*", rest[len(host) :])[0]


class UrlJudge:
    """The rules by host and the term automaton, built once per task."""

    def __init__(self, rules: Iterable[Rule], strict: Iterable[str], soft: Iterable[str], soft_limit: int):
        self.rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self.rules.setdefault(rule.host, []).append(rule)
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (soft_limit, strict)):
            for term in terms:
                self.terms.add_word(term.lower(), (term.lower(), weight))
        self.terms.make_automaton()
        self.limit = soft_limit

    def rule_for(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the longest host and path."""
        labels = host.split(".")
        suffixes = (".".join(labels[k:]) for k in range(len(labels)))
        fitting = (r for x in suffixes for r in self.rules.get(x, ()) if path.startswith(r.path))
        return max(fitting, key=lambda r: len(r.host) + len(r.path), default=None)

    def found(self, text: str) -> set[tuple[str, int]]:
        """Terms in the text, with their weights, that no letter or digit touches on either side."""
        text = unquote(text).lower()
        found = set()
        if text and len(self.terms):
            for end, (term, weight) in self.terms.iter(text):
                start = end + 1 - len(term)
                if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                    found.add((term, weight))
        return found

    def hits(self, address: str, rest: str) -> tuple[int, int]:
        """Distinct strict terms in both parts of a URL, and distinct soft terms in its address."""
        found = self.found(address)
        strict = {x for x in found | self.found(rest) if x[1] >= self.limit}
        return len(strict), len(found - strict)

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, int, int]:
        host, path = split_url(url)
        rule = self.rule_for(host, path)
        rest = (url or "").partition("://")[2][len(host) + len(path) :]
        strict, soft = self.hits(host + path, rest)
        verdict = rule.verdict if rule else "block" if strict or soft >= self.limit else "allow"
        return host, path, rule and rule.host + rule.path, verdict, strict, soft


def filter_urls(
    pages: DataFrame, rules: Iterable[Rule] = (), id_col: str = "page_id", url_col: str = "url",
    strict_terms: Iterable[str] = STRICT_TERMS, soft_terms: Iterable[str] = SOFT_TERMS, soft_limit: int = 2,
) -> DataFrame:
    """Judge every URL: ``id, host, path, rule, verdict, strict_hits, soft_hits``.

    The fitting rule with the longest pattern decides. Where none fits, the URL is searched for the
    vocabulary with one automaton: one strict term anywhere behind the scheme, or ``soft_limit`` different
    soft terms in host and path, block the page. Soft terms such as "click" and "track" are common names
    of parameters and don't count in query and fragment. A null URL has an empty host and path and is allowed. Every row is judged by
    itself, repeated rows and rows without an id too.
    """
    setup = (tuple(rules), tuple(strict_terms), tuple(soft_terms), soft_limit)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(*setup)
        types = [pa.string()] * 4 + [pa.int32()] * 2
        names = ["id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"]
        for batch in source:
            columns = zip(*map(judge.judge, batch.column(1).to_pylist())) if batch.num_rows else [()] * 6
            arrays = [pa.array(x, t) for x, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    return pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url")).mapInArrow(batches, SCHEMA)
