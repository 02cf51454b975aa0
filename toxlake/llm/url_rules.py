"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path prefix.  Each URL is expanded into every pair of
a host suffix and a path prefix that a rule could name; the pairs meet the rules
in an equi-join on a short prefix of their digests, which keeps the join key small
for long rule lists, and the full digest then confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Leading hex digits of the digest that form the join key.
KEY_DIGITS = 8


def _lower_ascii(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, ``A-Z`` lower-cased; else empty."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end of the URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def with_url_verdict(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains when the URL's path starts with the rule's path.  The longest
    fitting rule wins, then the longer host; of equal rules with two verdicts,
    ``block`` wins.  ``rule`` is the winner's host and path, null without one,
    where ``verdict`` is ``otherwise``.  Rows with a null or odd URL have empty
    parts.  Columns of ``pages`` with the names of the new ones are replaced.
    """
    ruled = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        _lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("ruled"))
    ruled = (ruled.groupBy("rule_host", "rule_path").agg(F.max("ruled").alias("ruled"))
             .withColumn("full", _digest(F.col("rule_host"), F.col("rule_path")))
             .withColumn("key", F.substring("full", 1, KEY_DIGITS)))
    # Only expressions as long as some rule can match: a few numbers, bounded by the longest URL.
    shape = ruled.agg(F.sort_array(F.collect_set(F.length("rule_path"))).alias("lengths"),
                      F.max(F.size(F.split("rule_host", r"\."))).alias("labels")).first()
    lengths, labels = shape["lengths"] or [], shape["labels"] or 0

    parted = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    names = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(labels, 1)))),
                           lambda k: F.array_join(F.slice(names, -k, k), "."))
    prefixes = F.filter(F.transform(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                                    lambda n: F.when(F.length("path") >= n, F.substring(F.col("path"), F.lit(1), n))),
                        lambda p: p.isNotNull())
    expressions = (parted.select("host", "path").distinct()
                   .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                   .withColumn("digest", _digest(F.col("suffix"), F.col("prefix"))))
    length = F.length("rule_host") + F.length("rule_path")
    winners = (expressions.join(ruled, F.substring("digest", 1, KEY_DIGITS) == F.col("key"))
               .where(F.col("digest") == F.col("full"))
               .groupBy("host", "path")
               .agg(F.max(F.struct(length, F.length("rule_host"), "rule_host", "rule_path", "ruled")).alias("won"))
               .select(F.col("host").alias("_host"), F.col("path").alias("_path"),
                       F.concat("won.rule_host", "won.rule_path").alias("_rule"), F.col("won.ruled").alias("_ruled")))
    return (parted.drop("rule", "verdict")
            .join(winners, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .withColumns({"rule": F.col("_rule"), "verdict": F.coalesce("_ruled", F.lit(otherwise))})
            .drop("_host", "_path", "_rule", "_ruled"))
