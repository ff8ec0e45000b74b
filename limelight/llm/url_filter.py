"""Allow and block rules for web addresses, matched by hashed host and path expressions.

A rule names a host and the start of a path. It fits an address whose host is
the rule's or lies below it and whose path starts with the rule's path. Each
address is expanded into the expressions that a rule could have (host suffixes
x path prefixes), these meet the rules in an equi-join on a short hash prefix,
and the full digest confirms a hit. The work per address depends on how many
different (host labels, path length) shapes the rules have, not on the number
of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hex digits of the digest that the join uses.
SHORT_HASH = 8
ADDRESS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``, replacing columns of these names.

    ``rules`` has the string columns verdict (``allow`` or ``block``), host and
    path. Of several fitting rules the longest (host and path together) wins,
    then the longer host, then ``block``. Without a fitting rule, or for a NULL
    or malformed address, the rule is NULL and the verdict ``default``.
    """
    labels = F.size(F.split("host", r"\."))
    shapes = sorted(map(tuple, rules.select(labels, F.length("path")).distinct().collect()))
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    rules = rules.withColumn("full", F.sha2("rule", 256)).withColumn("short", F.substring("full", 1, SHORT_HASH))

    urls = pages.select(F.col(url).alias("address")).where(F.col("address").isNotNull()).distinct()
    urls = urls.select("address", url_host(F.col("address")).alias("host"), url_path(F.col("address")).alias("path"))
    expressions = [F.when((labels >= n) & (F.length("path") >= size),
                          F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size)))
                   for n, size in shapes] or [F.lit(None).cast("string")]
    expanded = urls.select("address", F.explode(F.array_compact(F.array(*expressions))).alias("expression"))
    expanded = expanded.select("address", F.sha2("expression", 256).alias("digest"))
    hits = (expanded.join(rules, F.substring("digest", 1, SHORT_HASH) == F.col("short"))
            .where(F.col("digest") == F.col("full"))
            .groupBy("address")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best"))
            .select(F.col("address").alias("_address"), F.col("best.rule").alias("_rule"), F.col("best.verdict").alias("_verdict")))
    return (pages.join(hits, F.col(url) == F.col("_address"), "left")
            .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "rule": F.col("_rule"),
                          "verdict": F.coalesce("_verdict", F.lit(default))})
            .drop("_address", "_rule", "_verdict"))
