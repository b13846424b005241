"""Deciding by URL which pages to keep: host and path rules, then a list of blocked URLs.

URLs are reduced to a canonical form, so that variants of one address match. A blocked Bloom
filter of the listed URLs, one row of four 64-bit words per block, passes possible hits to
an exact hash join with the list, which removes the filter's false positives. The filter has
a fixed number of blocks, so it stays small enough to broadcast however long the list is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnow.functions.session import stored

BLOCKS = 1 << 18

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that name a visit's origin and not the page.
_TRACKING = r"^(utm_[^=]*|ref|gclid|fbclid)(=|$)"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """Host between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path between the host and the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without closing slashes, and sorted query parameters.

    The scheme, fragment and tracking parameters are left out. Null for a text without a host.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING)))
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), tail))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule is (verdict, host, path). It fits the host and all its subdomains where the path
    starts with the rule's.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        under = (host == rule_host) | host.endswith(f".{rule_host}")
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(under & path.startswith(rule_path), value).otherwise(fits)
    return fits


def _block(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS))


def _bits(url: Column) -> list[Column]:
    """One bit for each of a block's four words, from a second hash."""
    mixed = F.xxhash64(F.lit(1), url)
    places = [F.shiftright(mixed, 6 * word).bitwiseAND(F.lit(63)).cast("int") for word in range(4)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_blocks(urls: DataFrame) -> DataFrame:
    """The filter of a ``url`` column: ``block`` and words ``w0`` to ``w3`` of the blocks in use."""
    words = [F.bit_or(bit).alias(f"w{i}") for i, bit in enumerate(_bits(F.col("url")))]
    return urls.groupBy(_block(F.col("url")).alias("block")).agg(*words)


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides. Where none fits, ``rule`` is null and pages whose
    canonical URL is in column ``url`` of ``listed`` are blocked. A null url or one without
    ``://`` has an empty host and path, fits no rule and is allowed. Repeated rows are judged
    alike and all returned; an empty list blocks nothing.
    """
    blocked = stored(
        listed.select(canonical_url(F.col("url")).alias("url")).where("url is not null").distinct(), "listed-urls"
    )
    url = F.col(url_col)
    ruled = pages.select(F.col(id_col).alias("id"), url.alias("raw"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = ruled.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    result = [F.col("id").alias(id_col), "host", "path"]
    open_ = ruled.where("fits is null").withColumn("url", canonical_url(F.col("raw")))
    checked = open_.withColumn("block", _block(F.col("url"))).join(F.broadcast(bloom_blocks(blocked)), "block", "left")
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("url"))):
        hit = hit & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    maybe = F.coalesce(hit & F.col("url").isNotNull(), F.lit(False))
    exact = checked.where(maybe).join(blocked.withColumn("listed", F.lit(True)).hint("shuffle_hash"), "url", "left")
    no_rule = F.lit(None).cast("string").alias("rule")
    return (
        ruled.where("fits is not null").select(*result, "fits.rule", "fits.verdict")
        .union(checked.where(~maybe).select(*result, no_rule, F.lit("allow").alias("verdict")))
        .union(exact.select(*result, no_rule, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))
    )
