"""URL filtering: host and path rules first, then a list of unwanted URLs.

The list may be far larger than memory. A blocked Bloom filter of bounded size goes
to every task and lets only possible hits through to an exact join with the list.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

#: Odd 31-bit multipliers that pick one bit in each of a block's eight words.
_SALTS = [(0x9E3779B97F4A7C15 * (i + 1) >> 20) % (1 << 31) | 1 for i in range(8)]
#: The largest filter takes about 200 MB in each executor. With 50 million listed URLs it lets one unlisted page in 100 through.
MAX_BLOCKS = 1 << 21


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path as written, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that lead to the same page; null without ``://``.

    Scheme, default port, fragment and ``utm_`` parameters go, the host is lower
    case, and an empty path is ``/``.
    """
    query = F.regexp_replace(F.regexp_extract(url, _AFTER_SCHEME, 3), r"(^|&)utm_[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    path = path_of(url)
    return F.when(
        url.contains("://"),
        F.concat(
            F.regexp_replace(host_of(url), r":(80|443)$", ""),
            F.when(path == "", "/").otherwise(path),
            F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)),
        ),
    )


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The position of the longest rule that fits, or null."""
    found = F.lit(None).cast("int")
    for i in sorted(range(len(rules)), key=lambda i: len(rules[i].host) + len(rules[i].path)):
        rule = rules[i]
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, i).otherwise(found)
    return found


def _bits(key: Column) -> list[Column]:
    low = key.bitwiseAND(0x7FFFFFFF)
    return [F.shiftright((low * F.lit(salt)).bitwiseAND(0xFFFFFFFF), 27).cast("int") for salt in _SALTS]


def _block(key: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(key, 32) % blocks


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """A filter of 64-bit ``key`` values: one row of eight 32-bit words for each block in use."""
    one = F.lit(1).cast("long")
    words = [F.bit_or(F.call_function("shiftleft", one, bit)).alias(f"word{i}") for i, bit in enumerate(_bits(F.col("key")))]
    return keys.groupBy(_block(F.col("key"), blocks).alias("filter_block")).agg(*words)


def may_hold(key: Column) -> Column:
    """Whether the filter block joined to a row has all bits of its key."""
    found = F.col("word0").isNotNull()
    for i, bit in enumerate(_bits(key)):
        found = found & (F.call_function("shiftright", F.col(f"word{i}"), bit).bitwiseAND(1) == 1)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page by its URL: id, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides. Where none fits, a page is blocked when
    its canonical URL is one of those in ``listed`` (a ``url`` column), else
    allowed. ``rule`` names the deciding rule as host and path.

    A null URL, or one without ``://``, has an empty host and path and is allowed.
    Null and repeated URLs in the list change nothing; repeated pages are judged
    one by one. Other columns are ignored.

    The filter grows with the list up to ``MAX_BLOCKS`` rows of eight words, and is the
    only thing that is broadcast. A list of more than 50 million URLs lets more pages
    through to the exact join, which alone decides.
    """
    canonical = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct()
    size = canonical.count()
    blocks = min(MAX_BLOCKS, max(1, size // 8))
    sieve = bloom_filter(canonical.select(F.xxhash64("canonical").alias("key")), blocks)

    url = F.col(url_col)
    found = pages.select(
        F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), canonical_url(url).alias("canonical")
    ).withColumn("rule_at", matching_rule(F.col("host"), F.col("path"), rules))
    key = F.xxhash64("canonical")
    passes = F.col("canonical").isNotNull() & F.col("rule_at").isNull() & may_hold(key)
    sifted = (
        found.withColumn("filter_block", _block(key, blocks))
        .join(F.broadcast(sieve), "filter_block", "left")
        .select(*found.columns, F.coalesce(passes, F.lit(False)).alias("possible"))
    )
    hits = sifted.where("possible").join(canonical.withColumn("is_listed", F.lit(True)), "canonical", "left")
    rest = sifted.where("not possible").withColumn("is_listed", F.lit(None).cast("boolean"))
    names = F.array(*[F.lit(r.host + r.path) for r in rules]) if rules else F.array().cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in rules]) if rules else F.array().cast("array<string>")
    return hits.unionByName(rest).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.get(names, F.col("rule_at")).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("rule_at")), F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"),
    )
