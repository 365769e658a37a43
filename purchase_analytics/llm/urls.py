"""URL filters: host and path rules, and pattern rules found through an index of their rarest words.

A pattern rule is a regular expression with literal words that every match contains. It is listed
under the one of them that fewest URLs have. The words of a URL fetch the rules listed under them,
and only those expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from purchase_analytics.llm.texts import column, compute_columns


@dataclass(frozen=True)
class PathRule:
    """Holds for a host with its subdomains, where the path begins with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs (host and path) that match `pattern`; every match contains the whole words `words`."""

    pattern: str
    words: tuple[str, ...]


PATH_RULES = (
    PathRule("org", "/", "allow"),
    PathRule("example.org", "/es/", "block"),
    PathRule("example.org", "/en/1", "block"),
    PathRule("com", "/fr/", "allow"),
    PathRule("com", "/de/", "block"),
)

#: For each kind of unwanted page, words that name it by themselves.
UNWANTED_WORDS = {
    "gambling": "baccarat bets betting blackjack bookmaker bookmakers casino casinos gambling jackpot jackpots poker roulette sportsbook sportsbooks",
    "pills": "cialis kamagra levitra tramadol viagra xanax",
    "adult": "camgirl camgirls escorts hentai milf porn porno pornstar pornstars xxx",
    "spam": "backlinks linkfarm",
    "trackers": "adclick adserver adservers doubleclick",
}
#: For each kind, words that name it only where one of the first group stands before one of the second.
UNWANTED_PAIRS = {
    "gambling": [("best free live mega online royal top vip win", "bet bets betting bingo casino casinos jackpot poker roulette slot slots"),
                 ("bet bingo casino poker slot slots", "bonus club games machine machines online royal win")],
    "pills": [("buy cheap discount generic order", "cialis drugs medication meds pharmacy pill pills viagra")],
    "adult": [("adult sex", "cam cams chat content dating film films movies shop tube video videos x"), ("free hot live", "porn sex")],
    "spam": [("link spam", "farm farms"), ("buy cheap free", "backlinks followers likes"), ("payday", "loan loans"), ("easy fast free", "cash money")],
    "trackers": [("ad ads click clicks pixel", "track tracker trackers tracking"), ("ad ads", "click clicks server servers")],
}


def unwanted_patterns() -> tuple[PatternRule, ...]:
    """Rules for the unwanted words anywhere in host or path, digits beside them or not, and for the pairs, joined or apart."""
    pairs = [(a, b) for kind in UNWANTED_PAIRS.values() for firsts, seconds in kind for a in firsts.split() for b in seconds.split()]
    words = {w for kind in UNWANTED_WORDS.values() for w in kind.split()} | {a + b for a, b in pairs}
    return (*(PatternRule(rf"(?<![a-z]){w}(?![a-z])", (w,)) for w in sorted(words)),
            *(PatternRule(rf"(?<![a-z]){a}[-_.+0-9]+{b}(?![a-z])", (a, b)) for a, b in pairs))


PATTERN_RULES = unwanted_patterns()

#: Words are taken with the digits beside them and without.
WORDS = (r"[a-z0-9]+", r"[a-z]+")


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for text without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    rest = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.regexp_extract(rest, r"^([^/]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


class RuleIndex:
    """Path rules by host, pattern rules by their rarest word."""

    def __init__(self, path_rules: tuple[PathRule, ...], pattern_rules: tuple[PatternRule, ...], urls_with: dict[str, int]):
        self.by_host: dict[str, list[PathRule]] = {}
        for rule in sorted(path_rules, key=lambda r: -len(r.name)):
            self.by_host.setdefault(rule.host, []).append(rule)
        self.by_word: dict[str, list[str]] = {}
        for rule in pattern_rules:
            rarest = min(rule.words, key=lambda w: (urls_with.get(w, 0), w))
            self.by_word.setdefault(rarest, []).append(rule.pattern)

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """Name of the path rule that decides, if any, and the verdict."""
        labels = host.split(".")
        fitting = [rule for i in range(len(labels)) for rule in self.by_host.get(".".join(labels[i:]), ()) if path.startswith(rule.path)]
        if fitting:
            rule = max(fitting, key=lambda r: len(r.name))
            return rule.name, rule.verdict
        url = host + path.lower()
        hit = any(re.search(p, url) for w in {w for form in WORDS for w in re.findall(form, url)} for p in self.by_word.get(w, ()))
        return None, "block" if hit else "allow"


def judge_urls(pages: DataFrame, keep: list[str], *, url: str = "url", path_rules: tuple[PathRule, ...] = PATH_RULES,
               pattern_rules: tuple[PatternRule, ...] = PATTERN_RULES) -> DataFrame:
    """The `keep` columns of every page with host, path, rule and verdict.

    The longest path rule that fits decides; a URL that none fits is blocked if a pattern rule matches
    it, else allowed. Null URLs and text without a host have an empty host and path and are allowed.
    """
    host, path = host_and_path("url")
    keep = [c for c in keep if c.lower() not in {"host", "path", "rule", "verdict"}]
    split = pages.withColumn("url", column(url)).select(*(column(c) for c in keep), host.alias("host"), path.alias("path"))
    literals = sorted({w for r in pattern_rules for w in r.words})
    words = F.array_union(*(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(f"({form})")) for form in WORDS))
    urls_with = split.select(F.explode(words).alias("word")).where(F.col("word").isin(literals)).groupBy("word").count()
    index = RuleIndex(path_rules, pattern_rules, dict(urls_with.collect()))

    def start():
        def work(hosts: pa.Array, paths: pa.Array) -> list:
            judged = [index.judge(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            return [pa.array([r for r, _ in judged], pa.string()), pa.array([v for _, v in judged], pa.string())]
        return work

    return compute_columns(split, ["host", "path"], [*keep, "host", "path"], [StructField("rule", StringType()), StructField("verdict", StringType())], start)


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host and path, and whether its URL is allowed or blocked."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), ["page_id"])
