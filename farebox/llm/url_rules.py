"""Allow and block rules for urls, with block decisions carried over to aliases."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.session import new_run_dir, read_table

# (host, path prefix, verdict) of the standing rules.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Query parameters that say where a visitor came from, not which page is meant.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*(&|$)"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null url or one without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def page_key(url: Column) -> Column:
    """What spellings of one address share: no scheme, fragment, tracking parameters or last slash."""
    query = F.regexp_replace(F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    address = F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""))
    return F.concat(address, F.regexp_replace(query, "[?&]+$", ""))


def declared_links(html: Column, url: Column) -> Column:
    """Urls that a page names as its canonical address or redirects to, resolved against its own."""
    canonical = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    found = F.array(F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
                    F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    scheme = F.regexp_extract(url, "^([^:]*:)//", 1)
    site = F.regexp_extract(url, "^[^:]*://[^/?#]*", 0)

    def resolved(link: Column) -> Column:
        link = F.replace(link, F.lit("&amp;"), F.lit("&"))
        return (F.when(link.contains("://"), link).when(link.startswith("//"), F.concat(scheme, link))
                .when(link.startswith("/"), F.concat(site, link))
                .otherwise(F.concat(site, F.regexp_extract(path_of(url), "^.*/", 0), link)))

    return F.transform(F.filter(found, lambda link: link != ""), resolved)


def with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (url, ...) with the longest rule that fits: ``rule`` and ``ruled``, or nulls.

    A rule (host, path, verdict) fits its host and all subdomains where the url's
    path starts with the rule's.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (urls.select("url", F.explode(domains).alias("domain"), "path")
               .join(rules.selectExpr("host domain", "path prefix", "verdict"), "domain")
               .where("startswith(path, prefix)")
               .groupBy("url").agg(F.max(F.struct((F.length("domain") + F.length("prefix")).alias("length"),
                                                  F.concat("domain", "prefix").alias("rule"), "verdict")).alias("best")))
    return urls.join(fitting, "url", "left").select(
        *urls.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, work_dir: str) -> DataFrame:
    """``(page_id, url, host, path, rule, verdict)`` for every row of ``pages`` (page_id, url, html).

    A url's own rule decides. Otherwise the url takes the decision of its
    aliases: spellings of the same address and all pages tied to it by
    redirects or canonical links, in any number of steps. One blocked alias
    blocks it, unless a rule allows another; without any rule it is allowed.
    A null url or one without a host is allowed and is nobody's alias.
    """
    path = f"{work_dir}/urls"
    pages.select("page_id", "url", F.coalesce(declared_links(F.col("html"), F.col("url")), F.array().cast("array<string>"))
                 .alias("links")).write.parquet(path)
    seen = spark.read.parquet(path)
    urls = seen.select("url").union(seen.select(F.explode("links"))).where("url is not null").distinct().select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), page_key(F.col("url")).alias("node"))
    with_rules(urls, rules).write.parquet(f"{work_dir}/ruled")
    ruled = spark.read.parquet(f"{work_dir}/ruled")

    links = seen.select("url", F.explode("links").alias("link")).where((host_of(F.col("url")) != "") & (host_of(F.col("link")) != ""))
    links = links.select(page_key(F.col("url")), page_key(F.col("link")))
    classes = connected_components(spark, links, f"{work_dir}/aliases")
    known = ruled.where("host != ''").join(classes, "node", "left").withColumn("alias_of", F.coalesce("component", "node"))
    decided = known.where("ruled is not null").groupBy("alias_of").agg(
        F.when(F.bool_or(F.col("ruled") == "allow"), "allow").otherwise("block").alias("inherited"))
    verdicts = known.join(decided, "alias_of", "left").select(
        "url", "rule", F.coalesce("ruled", "inherited", F.lit("allow")).alias("verdict"))
    return seen.join(verdicts, "url", "left").select(
        "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing rules applied to every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = judge_urls(spark, read_table(spark, tables_dir, "pages"), rules, new_run_dir(spark, "judged_pages"))
    return pages.select("page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                        "rule", "verdict")
