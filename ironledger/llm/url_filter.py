"""Allow and block rules for URLs, carried over to their aliases.

A page can be reached by several addresses: redirects and canonical links say which belong
together, and so does their spelling (scheme, fragment, tracking parameters, a closing
slash). Addresses that are linked directly or over others form one component; a page
without a rule of its own is blocked if some address of its component is, unless one of
them is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger.llm.components import connected_components
from ironledger.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for URLs that name the same page; null where there is no host."""
    query = F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)=")), "&")
    spelled = F.concat(host(url), F.regexp_replace(path(url), "/+$", ""), F.lit("?"), kept)
    return F.when(host(url) != "", spelled)


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each page's canonical link and ``refresh`` redirect, if it has one.

    A target without a host is on the page's own.
    """
    canonical = F.regexp_extract(F.regexp_extract("html", r"(?is)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0),
                                 r"(?is)\bhref=[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>", 0),
                               r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = pages.select("url", F.explode(F.array(canonical, refresh)).alias("target")).where("target != ''")
    own = F.concat(F.lit("http://"), host(F.col("url")))
    return found.select("url", F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
                        .when(F.col("target").contains("://"), F.col("target"))
                        .when(F.col("target").startswith("/"), F.concat(own, "target"))
                        .otherwise(F.concat(own, F.lit("/"), "target")).alias("target"))


def rule_of(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``urls (url)`` with ``host``, ``path`` and the longest fitting ``rule`` and its ``verdict``.

    ``rules (host, path, verdict)``: a rule fits its host and all subdomains where the URL's
    path starts with the rule's. Each URL looks up only the suffixes of its own host.
    """
    parts = urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"),
                         F.col("verdict").alias("_verdict")).distinct()
    fits = (parts.select("url", "path", F.explode(suffixes).alias("_host")).join(known, "_host")
            .where(F.col("path").startswith(F.col("_path")))
            .withColumn("rule", F.concat("_host", "_path"))
            .groupBy(F.col("url").alias("_url")).agg(F.max(F.struct(F.length("rule"), F.length("_host"), "rule",
                                               F.col("_verdict").alias("verdict"))).alias("_best")))
    return (parts.join(fits, F.col("url") == F.col("_url"), "left")
            .select("url", "host", "path", "_best.rule", "_best.verdict"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """Every distinct URL of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links (url, target)`` are redirects and canonical links; targets that are not in
    ``urls`` count too. An explicit rule decides its own URLs; aliases follow as described
    above; everything else is allowed. Null and malformed URLs have no aliases.
    """
    links = links.select("url", "target").dropna().distinct()
    every = urls.select("url").unionByName(links.select(F.col("target").alias("url"))).distinct()
    ruled = stored(rule_of(every, rules).withColumn("node", F.xxhash64(address(F.col("url"))))
                   .withColumn("node", F.when(F.col("host") != "", F.col("node"))))
    edges = links.select(F.xxhash64(address(F.col("url"))).alias("a"), F.xxhash64(address(F.col("target"))).alias("b"))
    groups = connected_components(edges).withColumnRenamed("component", "_component")
    placed = (ruled.where("node is not null and verdict is not null").join(groups, "node", "left")
              .select(F.coalesce("_component", "node").alias("_group"), "verdict"))
    carried = placed.groupBy("_group").agg(F.min("verdict").alias("_carried"))  # 'allow' sorts before 'block'
    return (ruled.join(groups, "node", "left").withColumn("_group", F.coalesce("_component", "node"))
            .join(carried, "_group", "left")
            .select("url", "host", "path", "rule", F.coalesce("verdict", "_carried", F.lit("allow")).alias("verdict"))
            .join(urls.select("url").distinct().withColumnRenamed("url", "_url"),
                  F.col("url").eqNullSafe(F.col("_url")), "left_semi"))
