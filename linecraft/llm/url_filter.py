"""Allow and block URLs by rules, and carry block decisions over to aliases.

Pages are aliases when they name the same address (by their own URL, a
canonical link, an immediate refresh or a known redirect), directly or through
other addresses, whether pages are stored for those or not. A page that no rule fits takes the decision of its aliases: an
allow rule on any of them wins over block rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linecraft.llm.components import connected_components
from linecraft.operators.joins import materialize, skew_join

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One form for the usual variants of a URL that servers redirect to each other.

    The scheme, ``www.``, the fragment, tracking parameters, an index page and
    a closing slash are left out. Null where there is no host.
    """
    name = F.regexp_replace(host(url), "^www\\.|:(?:80|443)$", "")
    place = F.regexp_replace(path(url), "(?:/index)?(?:\\.html?)?/?$", "")
    query = F.regexp_replace(F.regexp_extract(url, "^[^?#]*\\?([^#]*)", 1), "(?:^|&)(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*", "")
    return F.when(name != "", F.concat(name, place, F.lit("?"), F.regexp_replace(query, "^&", "")))


def _join(url: str | None, base: str | None, target: str | None) -> str | None:
    if not target:
        return None
    try:
        return urljoin(urljoin(url or "", unescape(base or "")), unescape(target))
    except ValueError:  # not a URL, such as http://[
        return None


@F.arrow_udf(StringType())
def resolved(url: pa.Array, base: pa.Array, target: pa.Array) -> pa.Array:
    """Absolute form of each link target on a page with that URL and base link."""
    return pa.array(map(_join, url.to_pylist(), base.to_pylist(), target.to_pylist()), pa.string())


def _tag(html: Column, name: str, marked: str) -> Column:
    """The first tag ``name`` with an attribute like ``marked``; else empty. A tag ends before the next one begins."""
    return F.regexp_extract(html, f"(?i)<{name}\\b[^<>]*\\b{marked}\\b[^<>]*>", 0)


def link_target(url: Column, html: Column) -> Column:
    """The canonical link of a page, else the target of an immediate refresh, as absolute URL; null if it has neither.

    A refresh after some time shows a page of its own first, so it makes no alias.
    """
    href = "(?i)\\bhref=[\"']?([^\"'\\s>]+)"
    canonical = F.regexp_extract(_tag(html, "link", "rel=[\"']?canonical"), href, 1)
    at_once = "(?i)\\bcontent=[\"']?\\s*0*(?:\\.0*)?\\s*[;,]\\s*url=[\"']?([^\"'\\s>]+)"
    refresh = F.regexp_extract(_tag(html, "meta", "http-equiv=[\"']?refresh"), at_once, 1)
    base = F.regexp_extract(_tag(html, "base", "href"), href, 1)
    linked = html.rlike("(?i)canonical|refresh")
    return resolved(url, F.when(linked, base), F.when(linked, F.coalesce(F.nullif(canonical, F.lit("")), refresh)))


def matching_rule(url_host: Column, url_path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct ``rule, verdict``; else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    # The last condition added is asked first, so the longest rule comes last.
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((url_host == rule_host) | url_host.endswith("." + rule_host)) & url_path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Decide on each page: ``page_id, host, path, rule, verdict`` (``allow`` or ``block``).

    ``pages`` has ``page_id, url, html``; ``rules`` are (verdict, host, path),
    and a rule fits its host and all subdomains where the page's path starts
    with its path. ``redirects`` may add known ones (``url``, ``target``).
    ``rule`` is null where no rule fits; such a page is blocked if a rule
    blocks one of its aliases and none allows one. Null URLs have an empty
    host and path and no aliases; rows without a ``page_id`` have none either.
    Repeated rows are judged alike; an empty table gives an empty one.
    """

    def judged_by_rule(url: Column) -> Column:
        return matching_rule(host(url), path(url), rules)

    own = address(F.col("url"))
    named = F.when(F.col("page_id").isNotNull(), F.coalesce("address", "target"))
    judged = materialize(
        pages.select(
            F.col("page_id").cast("bigint").alias("page_id"),
            host(F.col("url")).alias("host"),
            path(F.col("url")).alias("path"),
            own.alias("address"),
            judged_by_rule(F.col("url")).alias("match"),
            link_target(F.col("url"), F.col("html")).alias("_target"),
        )
        .withColumn("target", address(F.col("_target")))
        .withColumn("target_verdict", judged_by_rule(F.col("_target"))["verdict"])
        .withColumn("node", named)
        .drop("_target"),
        "judged-pages",
    )
    # Nodes are addresses, so a chain of redirects holds without stored pages between its ends.
    links = judged.where("page_id IS NOT NULL").select(F.col("address").alias("a"), F.col("target").alias("b"))
    # Rules also judge addresses that pages lead to, whether pages are stored for those or not.
    verdicts = judged.select("node", F.col("match.verdict").alias("verdict")).unionByName(
        judged.where("page_id IS NOT NULL").select(F.col("target").alias("node"), F.col("target_verdict").alias("verdict"))
    )
    if redirects is not None:
        links = links.unionByName(redirects.select(own.alias("a"), address(F.col("target")).alias("b")))
        for end in map(F.col, ("url", "target")):
            verdicts = verdicts.unionByName(redirects.select(address(end).alias("node"), judged_by_rule(end)["verdict"].alias("verdict")))
    groups = connected_components(links)
    # Of the two words, the smaller one is "allow".
    found = verdicts.where("verdict IS NOT NULL AND node IS NOT NULL").groupBy("node").agg(F.min("verdict").alias("verdict"))
    found = materialize(found.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "judged-addresses")
    decided = found.groupBy("component").agg(F.min("verdict").alias("inherited"))
    alone = found.where("component = node").select("node", "component")
    members = groups.unionByName(alone).distinct()
    inherited = skew_join(decided, members, "component").select("node", "inherited")
    return skew_join(inherited, judged, "node", how="left").select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", "inherited", F.lit("allow")).alias("verdict")
    )
