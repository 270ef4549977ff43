"""Decides by its URL whether a page may enter the corpus.

Host rules come first: a rule holds for its host, all subdomains, and paths that start with the rule's; the longest wins.
Pages without one are judged by pattern rules. Those are indexed by the literal token that is rarest in the URLs at hand,
so that a URL's own tokens fetch the few patterns worth running.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Verdict by host and path.
HOST_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
              "net/es/": "block", "net/fr/": "block"}
#: Blocked URLs. ``*`` stands for any characters, ``^`` for a separator or the end, ``||`` for the start of a host label.
PATTERN_RULES = ("?page=*&ref=", "?utm_source=feed^", "/login^", "/signup^", "/cart^", "/checkout^", "/search?q=",
                 "/wp-login.php", "/tag/*/page/", "/print/", "/ads/", "/banner/", "&sessionid=", "||ads.", "||casino.",
                 "||adult.", "/casino-", "/popup^", "/feed/atom^", "/calendar/*/day/")
TOKEN = re.compile(r"[a-z0-9]+")


def pattern_regex(pattern: str) -> str:
    """The regular expression that a pattern stands for, to be searched in a lower-case URL."""
    anchored = pattern.startswith("||")
    signs = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|$)"}
    body = "".join(signs.get(c) or re.escape(c) for c in pattern.removeprefix("||").lower())
    return (r"://(?:[^/?#]*\.)?" if anchored else "") + body


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that every matching URL has as a whole: those with a fixed sign or an anchor on either side."""
    text = pattern.lower()
    return [m[0] for m in TOKEN.finditer(text)
            if m.start() > 0 and text[m.start() - 1] != "*" and m.end() < len(text) and text[m.end()] != "*"]


@dataclass
class PatternIndex:
    """Compiled patterns by their rarest literal token; those without one are tried on every URL."""

    by_token: dict[str, list[tuple[str, re.Pattern]]] = field(default_factory=dict)
    always: list[tuple[str, re.Pattern]] = field(default_factory=list)

    @staticmethod
    def build(patterns: Sequence[str], counts: Mapping[str, int]) -> PatternIndex:
        index = PatternIndex()
        for pattern in patterns:
            entry = pattern, re.compile(pattern_regex(pattern), re.DOTALL)
            tokens = literal_tokens(pattern)
            if tokens:
                index.by_token.setdefault(min(tokens, key=lambda t: (counts.get(t, 0), t)), []).append(entry)
            else:
                index.always.append(entry)
        return index

    def match(self, url: str) -> str | None:
        """The first pattern by name that fits the URL."""
        url = url.lower()
        tried = [*self.always, *(e for t in set(TOKEN.findall(url)) for e in self.by_token.get(t, ()))]
        return min((pattern for pattern, regex in tried if regex.search(url)), default=None)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def host_rule(host: str, path: str, rules: Mapping[str, Sequence[str]]) -> str | None:
    """The longest rule (host and path joined) that fits. ``rules`` lists the paths by host."""
    best, at = None, 0
    while host:
        for start in rules.get(host[at:], ()):
            if path.startswith(start) and (best is None or len(host) - at + len(start) > len(best)):
                best = host[at:] + start
        at = host.find(".", at) + 1
        if not at:
            break
    return best


def count_tokens(pages: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many URLs each of the given tokens occurs."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("([a-z0-9]+)"), F.lit(1)))
    wanted = F.array(*map(F.lit, sorted(tokens))).cast("array<string>")
    return dict(pages.select(F.explode(F.array_intersect(found, wanted)).alias("token"))
                .groupBy("token").agg(F.count("*").alias("n")).collect())


def filter_urls(pages: DataFrame, host_rules: Mapping[str, str] = HOST_RULES,
                patterns: Sequence[str] = PATTERN_RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the ``pattern`` that decided, if any.

    Pages that no rule and no pattern fits are allowed, also those without a URL. Repeated rows are judged each.
    """
    counts = count_tokens(pages, {t for p in patterns for t in literal_tokens(p)})
    index = PatternIndex.build(patterns, counts)
    paths: dict[str, list[str]] = {}
    for rule in host_rules:
        host, slash, path = rule.partition("/")
        paths.setdefault(host, []).append(slash + path)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                rule = host_rule(host, path, paths)
                pattern = index.match(url) if url and rule is None else None
                verdict = host_rules[rule] if rule else "allow" if pattern is None else "block"
                rows.append((host, path, rule, verdict, pattern))
            columns = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays([batch["page_id"], *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict", "pattern"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string, pattern string")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judges the URL of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
