"""Allow or block web addresses by host and path rules.

Rules form a trie: first the host's labels from the last to the first, so that
a rule for a host covers its subdomains, then the path's segments.  The trie is
broadcast and every address walks it once; the deepest rule on its way decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources.tables import read_table

MAX_RULES = 1_000_000
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
DEFAULT_VERDICT = "allow"


@dataclass
class Node:
    """A place in the trie: ways on by label or segment, and rules that end with part of a segment."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    endings: dict[str, tuple[str, str]] = field(default_factory=dict)


def rule_trie(rules: Iterable[tuple[str, str, str]]) -> Node:
    """Build the trie of (verdict, host, path) rules.  Of equal host and path, "block" wins."""
    root = Node()
    for count, (verdict, host, path) in enumerate(rules, 1):
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules; they would not fit into every task's memory")
        node = root
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, ending = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if node.endings.get(ending, ("", ""))[1] != "block":
            node.endings[ending] = (host + path, verdict)
    return root


def longest_rule(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The rule with the longest host, then the longest path, that fits an address."""
    node, hosts = root, []
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        hosts.append(node)
    segments = path.split("/")
    for start in reversed(hosts):
        node, found = start, None
        for depth, segment in enumerate(segments):
            fitting = [ending for ending in node.endings if segment.startswith(ending)]
            if fitting:
                found = node.endings[max(fitting, key=len)]
            node = node.segments.get(segment) if depth < len(segments) - 1 else None
            if node is None:
                break
        if found:
            return found
    return None


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """host, path, rule and verdict of every row's ``url``.

    An address that no rule fits, also a NULL one or one without ``://``, has a
    NULL rule and the ``default`` verdict.  Other columns of ``pages`` but
    page_id are dropped; repeated rows are judged alike.
    """
    trie = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_rule(trie.value, host, path) or (None, default) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.*")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every crawled page by the standing rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
