"""Block and allow rules for URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits of a digest on which urls and rules are joined


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the path starts with the rule's. The longest fitting rule decides, and of
    equally long ones ``block``; without any, the verdict is ``default`` and the rule null.

    Each distinct host and path is expanded into the host's suffixes joined to the path's
    leading directories, no deeper than the rules go. These expressions meet the rules'
    on the first digits of their digests; then the whole digest and the rest of the rule's path
    are compared. Null urls, and those without ``://``, have an empty host and path. Page
    columns with the names of added ones are replaced.
    """
    rules = rules.na.drop(subset=["host", "path", "verdict"]).select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("rule_host"),
        F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    labels, depth = rules.agg(F.max(F.size(F.split("rule_host", "\\."))),
                              F.max(_slashes(F.col("rule_path")))).first()
    directory = F.regexp_extract("rule_path", "^(?s)(.*/)?", 1)
    rules = _digested(rules, F.concat("rule_host", directory))

    added = ("host", "path", "rule", "verdict")
    held = pages.columns
    pages = pages.select(F.struct(*(F.col(f"`{c}`") for c in held)).alias("page"), host_of(F.col(url)).alias("_host"),
                         path_of(F.col(url)).alias("_path"))
    parts = F.split("_host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels or 1))),
                           lambda n: _cut("_host", ".", -n))
    prefixes = F.transform(F.sequence(F.lit(0), F.least(_slashes(F.col("_path")), F.lit(depth or 0))),
                           lambda n: F.when(n > 0, F.concat(_cut("_path", "/", n), F.lit("/")))
                           .otherwise(""))
    places = pages.select("_host", "_path").distinct()
    expressions = places.select("_host", "_path", F.explode(suffixes).alias("suffix")).select(
        "_host", "_path", "suffix", F.explode(prefixes).alias("prefix"))
    expressions = _digested(expressions, F.concat("suffix", "prefix"))
    fitting = (expressions.join(rules.withColumnRenamed("digest", "rule_digest"), "short")
               .where((F.col("digest") == F.col("rule_digest"))
                      & F.col("_path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    best = (fitting.groupBy(F.col("_host").alias("_h"), F.col("_path").alias("_p"))
            .agg(F.max(F.struct(F.length(rule), F.col("rule_verdict").alias("verdict"), rule.alias("rule")))
                 .alias("best")))
    return (pages.join(best, (F.col("_host") == F.col("_h")) & (F.col("_path") == F.col("_p")), "left")
            .select(*(F.col("page")[c].alias(c) for c in held if c.lower() not in added),
                    F.col("_host").alias("host"), F.col("_path").alias("path"),
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def _cut(column: str, mark: str, count: Column) -> Column:
    """What stands before the given number of marks; negative counts start at the end."""
    return F.call_function("substring_index", F.col(column), F.lit(mark), count)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _digested(df: DataFrame, expression: Column) -> DataFrame:
    digest = F.sha2(expression.cast("binary"), 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
