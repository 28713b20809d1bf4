"""Judging URLs by pattern rules, each indexed under its rarest literal token.

A rule names a host (with all its subdomains) and the start of a path.  Its
literal tokens are the host's labels and the path's complete segments; a URL
can only fit if it has all of them.  Each rule is filed under the token that
fewest URLs have, URLs fetch the rules filed under their own tokens, and only
those rules run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import LOWER, UPPER, settle
from supplywise.sources.erp import table_path

DEFAULT_VERDICT = "allow"
# Verdict, host and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, pattern, 1), UPPER, LOWER), F.regexp_extract(known, pattern, 2)


def _tokens(host: Column, path: Column) -> Column:
    """Host labels and the path segments that a slash closes, marked by their kind."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host "), t))
    closed = F.split(F.regexp_extract(path, r"(?s)^(.*)/", 1), "/")
    return F.array_distinct(F.concat(labels, F.transform(closed, lambda t: F.concat(F.lit("path "), t))))


def _rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    rows = []
    for verdict, host, path in rules:
        # A rule without a path still has to end at the end of the host.
        end = re.escape(path) if path else "(?:/|$)"
        rows.append((host + path, verdict, host.lower(), path, f"(?s)^(?:[^/]*\\.)?{re.escape(host.lower())}{end}"))
    return spark.createDataFrame(rows, "rule string, verdict string, rule_host string, rule_path string, pattern string")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``; columns that have these names already are replaced.

    The longest fitting rule decides; of two equally long ones, the one with
    the longer host.  URLs that no rule fits, null and malformed ones
    included, get a null rule and the verdict ``DEFAULT_VERDICT``.
    """
    host, path = split_url(F.col(url_col))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    table = _rule_table(pages.sparkSession, rules)
    keys = settle(split.select("host", "path").distinct())
    tokens = keys.withColumn("token", F.explode(_tokens(F.col("host"), F.col("path"))))
    literal = table.withColumn("token", F.explode(_tokens(F.col("rule_host"), F.col("rule_path"))))
    # Rules go to the URLs; a table of URLs compresses so well that its files would pass for small enough to send around.
    seen = tokens.join(F.broadcast(literal.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("urls"))
    # A token that no URL has makes its rule unfit for all of them.
    filed = literal.join(seen, "token", "left").fillna(0, ["urls"]).groupBy("rule", "verdict", "rule_host", "pattern")
    filed = filed.agg(F.min_by("token", F.struct("urls", "token")).alias("token"))
    fits = tokens.join(F.broadcast(filed), "token").where(F.rlike(F.concat("host", "path"), F.col("pattern")))
    best = F.max(F.struct(F.length("rule").alias("length"), F.length("rule_host").alias("host_length"), "rule", "verdict"))
    decided = fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")
    return split.join(decided.hint("merge"), ["host", "path"], "left").fillna(DEFAULT_VERDICT, ["verdict"])


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
