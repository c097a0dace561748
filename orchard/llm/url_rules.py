"""Judge web addresses by pattern rules, of which few are tried per address.

A rule is looked up by the rarest of the literal tokens that every address
matching it must have; how rare they are is counted over the addresses
themselves.  An address runs the regular expressions of only those rules that
one of its tokens fetches, so the time per address hardly grows with the list.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import read_table

TOKEN = re.compile("[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rules that are sent to every task at most.
MOST_RULES = 1_000_000


class UrlRule(NamedTuple):
    """A verdict on the addresses that a pattern matches.

    The pattern is a host, which stands for its subdomains too, and a beginning
    of the path: `example.com/en/`.  `*` stands for any characters but a slash,
    `^` for an edge of a word of letters and digits.  Without a slash, the
    pattern is about the host alone.
    """

    verdict: str
    pattern: str
    rank: int = 1

    def expression(self) -> re.Pattern[str]:
        host, slash, path = self.pattern.partition("/")
        parts = {"*": "[^/]*", "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
        host, path = ("".join(parts.get(c) or re.escape(c) for c in part) for part in (host, slash + path))
        return re.compile(rf"(?:[^/]*\.)?{host}{path or '(?:/|$)'}", re.ASCII)

    def literals(self) -> set[str]:
        """Tokens that every address which the pattern matches has: those with an edge on both sides."""
        host, slash, _ = self.pattern.partition("/")
        text = self.pattern.lower() if slash else host.lower() + "/"
        return {m[0] for m in TOKEN.finditer(text) if text[m.start() - 1 : m.start()] != "*" and text[m.end() : m.end() + 1] not in ("*", "")}


# Words in host names of sites that sell or spread junk, and of servers that send adverts or count visits.
JUNK_HOSTS = (
    "spam casino casinos poker betting jackpot slots pills viagra cialis pharmacy porn xxx escort escorts payday replica warez torrent torrents "
    "keygen ads adserver adservice banner banners doubleclick tracker tracking pixel clickbait phishing malware"
).split()
JUNK_RULES = [UrlRule("block", f"*^{word}^*", rank=0) for word in JUNK_HOSTS]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """An address's host, A-Z in lower case, and path; both are empty without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _tokens(place: str) -> set[str]:
    return set(TOKEN.findall(place.lower()))


def token_counts(places: DataFrame, wanted: set[str]) -> dict[str, int]:
    """How many rows of column `place` have each wanted token; tasks count first, and only wanted tokens leave them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for place in batch["place"]:
                seen.update(_tokens(place) & wanted)
        yield pd.DataFrame(list(seen.items()), columns=["token", "n"])

    return dict(places.select("place").mapInPandas(count, "token string, n long").groupBy("token").agg(F.sum("n")).collect())


class RuleIndex:
    """Rules by the rarest literal token that each has; those without one are always tried."""

    def __init__(self, rules: list[UrlRule], counts: dict[str, int]) -> None:
        # The best rule comes first: by rank, then length, then place in the list.
        self.rules = sorted(dict.fromkeys(rules), key=lambda r: (-r.rank, -len(r.pattern)))
        self.by_token, self.always = defaultdict(list), []
        for k, rule in enumerate(self.rules):
            literals = rule.literals()
            (self.by_token[min(literals, key=lambda t: (counts.get(t, 0), t))] if literals else self.always).append(k)
        self.by_token = dict(self.by_token)
        self.compiled: dict[int, re.Pattern[str]] = {}

    def candidates(self, place: str) -> list[int]:
        """Numbers of the rules to try on a host with its path, best first."""
        found = [k for token in _tokens(place) & self.by_token.keys() for k in self.by_token[token]]
        return sorted(found + self.always)

    def best(self, place: str) -> int | None:
        """Number of the best rule that matches."""
        for k in self.candidates(place):
            if k not in self.compiled:
                self.compiled[k] = self.rules[k].expression()
            if self.compiled[k].match(place):
                return k
        return None


def judge_urls(table: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """(id, host, path, pattern, rank, verdict) of every row: the best matching rule and its verdict.

    The best rule has the highest rank, then the longest pattern, then the first
    place in the list.  Where none matches, pattern and rank are null and the
    verdict is `otherwise`; so it is for null and empty addresses, whose host and
    path are empty.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules; split the list")
    host, path = host_and_path(F.col(url_col))
    rows = table.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    counts = token_counts(rows.select(F.concat("host", "path").alias("place")), set().union(*(r.literals() for r in rules)))
    index = table.sparkSession.sparkContext.broadcast(RuleIndex(rules, counts))

    @F.pandas_udf("pattern string, rank int, verdict string")
    def judged(places: pd.Series) -> pd.DataFrame:
        outcome = [(r.pattern, r.rank, r.verdict) for r in index.value.rules]
        best = map(index.value.best, places)
        return pd.DataFrame([(None, None, otherwise) if k is None else outcome[k] for k in best], columns=["pattern", "rank", "verdict"], dtype=object)

    return rows.withColumn("judged", judged(F.concat("host", "path"))).select("id", "host", "path", "judged.*")


SITE_RULES = [
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its address: by the site rules and, where none fits, by the junk rules."""
    found = judge_urls(read_table(spark, folder, "pages"), SITE_RULES + JUNK_RULES)
    return found.select(
        F.col("id").alias("page_id"), "host", "path",
        F.when(F.col("rank") == 1, F.col("pattern")).alias("rule"), "verdict",
        F.when(F.col("rank") == 0, F.col("pattern")).alias("junk_pattern"),
    )
