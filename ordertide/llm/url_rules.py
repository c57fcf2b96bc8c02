"""Allowing and blocking URLs by rules on host and path.

Every URL is expanded into the host suffixes and path prefixes that some rule
could name. The first eight digits of their SHA-256 find candidate rules by an
equi-join; the full digest then confirms them, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule lists up to this many bytes are sent to every executor; longer ones are
# shuffled, and adaptive execution splits expressions that many URLs share.
BROADCAST_BYTES = 64 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: str, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _digest(host: str, path: str) -> Column:
    # The length keeps host and path apart, whatever they hold.
    return F.expr(f"sha2(concat(length({path}), ':', {host}, {path}), 256)")


def _prepared(rules: DataFrame) -> DataFrame:
    """``digest, labels, chars, rule, verdict, host_chars`` of every usable rule."""
    return (
        rules.where("host is not null and path is not null and verdict is not null")
        .select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
        .select(
            _digest("host", "path").alias("rule_digest"),
            F.expr("length(host) - length(replace(host, '.', '')) + 1").alias("labels"),
            F.length("path").alias("chars"), F.concat("host", "path").alias("rule"), "verdict",
            F.length("host").alias("host_chars"),
        )
        .distinct()
    )


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every ``url`` of ``pages`` by ``rules`` (``host, path, verdict``).

    Returns ``page_id, host, path, rule, verdict``, one row per row of
    ``pages``, repeated ones included. A rule fits its host and all
    subdomains when the URL's path starts with the rule's. The longest rule
    wins, then the one with the longer host, then ``block``. Without a rule,
    ``rule`` is null and ``verdict`` is ``default``. A null URL and one without
    ``://`` have an empty host and path. Rules with a null part are ignored.
    """
    rules = _prepared(rules)
    # As many as there are combinations of label count and path length, however many rules there are.
    shapes = rules.select("labels", "chars").distinct().collect()
    known = F.array(*(F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["chars"]).alias("chars")) for s in shapes))
    if not shapes:
        known = F.expr("cast(array() as array<struct<labels: int, chars: int>>)")
    # Grouped first, so that repeated rows cost one lookup and the last step needs no further shuffle.
    urls = (
        pages.select("page_id", F.translate(_part("url", 1), _UPPER, _LOWER).alias("host"), _part("url", 2).alias("path"))
        .groupBy("page_id", "host", "path").agg(F.count("*").alias("copies"))
    )
    expressions = (
        urls.withColumn("known", known)
        .withColumn("labels", F.expr("length(host) - length(replace(host, '.', '')) + 1"))
        .withColumn("digest", F.explode_outer(F.expr("""
            transform(
                filter(known, s -> s.labels <= labels and s.chars <= length(path)),
                s -> sha2(concat(s.chars, ':', substring_index(host, '.', -s.labels), left(path, s.chars)), 256)
            )""")))
        .select("page_id", "host", "path", "copies", "digest", F.left("digest", F.lit(8)).alias("short"))
    )
    lookup = rules.select(F.left("rule_digest", F.lit(8)).alias("short"), "rule_digest", "rule", "verdict", "host_chars")
    size = rules.agg(F.sum(F.octet_length("rule") + 200)).first()[0] or 0
    found = expressions.join(F.broadcast(lookup) if size <= BROADCAST_BYTES else lookup, "short", "left")
    confirmed = F.when(
        F.col("digest") == F.col("rule_digest"), F.struct(F.length("rule").alias("chars"), "host_chars", "verdict", "rule")
    )
    return (
        found.groupBy("page_id", "host", "path", "copies").agg(F.max(confirmed).alias("best"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
