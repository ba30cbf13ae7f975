"""Allow and block lists for page addresses.

A listed rule is a host with a path; it holds for the host, all its subdomains, and every
address whose path starts with the rule's. The few rules that could hold for an address are
looked up as canonical host-and-path keys: first in a blocked Bloom filter, which costs one
small broadcast join and drops nearly all keys, then in an exact hash join with the rules,
which removes what the filter let through by mistake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filter blocks hold WORDS x 64 bits; a key sets one bit in each word of its block.
WORDS = 4
KEYS_PER_BLOCK = 16
#: Bounds what is broadcast; longer lists raise the share of false positives instead.
MOST_BLOCKS = 1 << 19
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _filter_bits(blocks: int) -> list[Column]:
    """A key's block, then the bit it sets in each word."""
    place, bits = F.xxhash64("rule_host", "rule_path"), F.xxhash64("rule_path", "rule_host", F.lit(1))
    word = lambda i: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(bits, {6 * i}) & 63 as int))")
    return [F.pmod(place, F.lit(blocks)).alias("block"), bits.alias("bits"), *(word(i) for i in range(WORDS))]


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url) under ``rules`` (host, path, verdict).

    Returns page_id, host, path, rule (host and path of the longest rule that holds, else null)
    and verdict, which is ``unlisted`` if no rule holds. Null addresses and those without
    ``://`` have an empty host and path. If a list gives one rule two verdicts, ``block`` wins.
    Repeated rows stay; other columns are left out. An empty list leaves every page unlisted.
    """
    listed = rules.groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).agg(
        F.max("verdict").alias("listed_verdict"))
    shape = listed.agg(F.count("*"), F.collect_set(F.size(F.split("rule_host", r"\."))),
                       F.collect_set(F.length("rule_path"))).first()
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not shape[0]:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))

    blocks = max(1, min(MOST_BLOCKS, -(-shape[0] // KEYS_PER_BLOCK)))
    block, bits, *words = _filter_bits(blocks)
    names = [f"word{i}" for i in range(WORDS)]
    with_bits = lambda keys: keys.select("*", block, bits)
    bloom = (with_bits(listed).select("block", *(w.alias(n) for w, n in zip(words, names)))
             .groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)))  # at most MOST_BLOCKS rows

    # only host endings and path lengths that rules have can match one
    hosts = F.array(*(F.substring_index("host", ".", -n) for n in sorted(shape[1])))
    paths = F.filter(F.array(*(F.struct(F.lit(n).alias("n"), F.substring("path", 1, n).alias("text"))
                               for n in sorted(shape[2]))), lambda p: F.length(p["text"]) == p["n"])
    places = parsed.select("host", "path").where("host != ''").distinct()
    keys = (places.withColumn("rule_host", F.explode(F.array_distinct(hosts)))
            .withColumn("p", F.explode(paths)).withColumn("rule_path", F.col("p.text")).drop("p"))
    possible = with_bits(keys).join(F.broadcast(bloom), "block")
    for word, name in zip(words, names):
        possible = possible.where(word.bitwiseAND(F.col(name)) != 0)
    held = possible.select("host", "path", "rule_host", "rule_path").join(
        listed.hint("shuffle_hash"), ["rule_host", "rule_path"])
    size = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = held.groupBy("host", "path").agg(F.max_by(F.struct(
        F.concat("rule_host", "rule_path").alias("rule"), F.col("listed_verdict").alias("verdict")), size).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
