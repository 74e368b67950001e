"""URL filtering that follows redirects and canonical links.

Rules block or allow a host with all its subdomains below a path; the longest
fitting rule decides.  Urls that redirect to each other or name each other as
canonical are one page under several names, so a block on one of them holds
for all, unless one of them is allowed by a rule: allowing takes precedence.
A url's own rule always decides for that url.

Names of a page are the connected components of the links, found with grouped
minimums and joins.  All steps are DataFrame expressions over narrow url
tables; page bodies are only read to find their links.

Null urls and urls without ``://`` have an empty host and path, fit no rule
and have no other names; they are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.linkage import link_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"

#: The rules of the default filter: host, path and action.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]


def url_host(url: str) -> Column:
    """Host of a url with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """Path of a url, up to its query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``(url, rule, action)`` for each different url that a rule fits; the longest rule wins.

    ``rules`` has ``host``, ``path`` and ``action``.  Each url meets the rules
    of its own host and parent domains only, in an equi-join.
    """
    rules = rules.select(F.col("host").alias("_domain"), F.col("path").alias("_under"), "action").distinct()
    parts = F.size(F.split("_host", r"\."))
    parents = F.transform(F.sequence(F.lit(1), parts), lambda n: F.call_function("substring_index", "_host", F.lit("."), -n))
    found = (urls.select(F.col(url_col).alias("url")).where("url is not null").distinct()
             .withColumn("_host", url_host("url")).where("_host != ''")
             .select("url", F.explode(parents).alias("_domain"))
             .join(rules, "_domain").where(url_path("url").startswith(F.col("_under"))))
    rule = F.concat("_domain", "_under")
    return (found.groupBy("url").agg(F.max(F.struct(F.length(rule), rule.alias("rule"), "action")).alias("best"))
            .select("url", "best.rule", "best.action"))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)`` of canonical links and immediate redirects stated in the pages."""
    targets = F.array(F.regexp_extract(html_col, _LINK, 1), F.regexp_extract(html_col, _REFRESH, 1))
    return (pages.select(F.col(url_col).alias("url"), F.explode(targets).alias("target"))
            .where("url is not null and target != '' and target != url"))


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``links`` has ``url`` and ``target``: redirects and canonical links from
    any source.  Columns of the same names as the added ones are replaced.
    """
    names = link_components(links, "url", "target").select(F.col("node").alias("url"), "component")
    ruled = match_rules(pages.select(F.col(url_col).alias("url")).unionByName(names.select("url")), rules).checkpoint()
    allowed, blocked = (F.max(F.when(F.col("action") == a, 1).otherwise(0)) for a in ("allow", "block"))
    decided = (ruled.join(names, "url").groupBy("component").agg(allowed.alias("_allow"), blocked.alias("_block"))
               .where("_block = 1 and _allow = 0").select("component"))
    spread = names.join(decided, "component").select(F.col("url").alias("_url"), F.lit("block").alias("_spread"))
    judged = (spread.join(ruled.select(F.col("url").alias("_url"), F.col("rule").alias("_rule"), "action"), "_url", "full")
              .select("_url", "_rule", F.coalesce("action", "_spread").alias("_verdict")))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.join(judged, pages[url_col] == judged["_url"], "left")
            .select(*kept, url_host(url_col).alias("host"), url_path(url_col).alias("path"),
                    F.col("_rule").alias("rule"), F.coalesce("_verdict", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Every page's verdict under the default rules, following the links that the pages state."""
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    links = page_links(pages)
    return filter_urls(pages.select("page_id", "url"), rules, links).select("page_id", "host", "path", "rule", "verdict")
