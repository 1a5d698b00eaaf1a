"""Block and allow rules for URLs, carried over to redirects and canonical copies.

A rule names a host and a path and fits that host, its subdomains and every
path that starts with its own; the longest fitting rule decides.  An address
without a rule takes the decision of the addresses it is equivalent to: those
reachable through redirects and canonical links, found as connected components
of the link table.  Among them an explicit allow outweighs any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from admitlens.operators.components import connected_components
from admitlens.session import checkpointed, sized_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Scheme, host, path and query of a URL; the fragment names no other document.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"

# Where a page says its document really is: a canonical link, or a refresh to another address.
CANONICAL_LINK = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)"""
                  r"""[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""")
REFRESH_TARGET = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)"""
                  r"""[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*([^"'\s>]+)""")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the host to the query, fragment or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def url_address(url: Column) -> Column:
    """Host, path and query: equal for URLs that differ in scheme, host case or fragment only.

    Null for a URL that is null or has no host.
    """
    address = F.concat(url_host(url), url_path(url), F.regexp_extract(url, URL_PARTS, 3))
    return F.when(url_host(url) != "", address)


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` segments carried out; ``..`` never leads above the root."""
    parts = F.split(path, "/")
    dots = F.array(F.lit("."), F.lit(".."))
    folder = F.when(F.array_contains(dots, F.element_at(parts, -1)), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))

    def follow(kept: Column, part: Column) -> Column:
        return (F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
                .when(part == ".", kept).otherwise(F.concat(kept, F.array(part))))

    return F.array_join(F.aggregate(F.concat(parts, folder), F.array().cast("array<string>"), follow), "/")


def absolute_url(link: Column, page_url: Column) -> Column:
    """``link`` as found on the page at ``page_url``, with what it leaves out filled in."""
    site = F.concat(F.lit("http://"), url_host(page_url))
    folder = F.regexp_extract(url_path(page_url), r"(?s)^(.*/)", 1)
    filled = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
              .when(link.startswith("//"), F.concat(F.lit("http:"), link))
              .when(link.startswith("/"), F.concat(site, link))
              .when(link.startswith("?"), F.concat(site, url_path(page_url), link))
              .when(link.startswith("#"), page_url)
              .when(link != "", F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))
    return F.concat(F.regexp_extract(filled, r"(?s)^(.*?://[^/?#]*)", 1), without_dots(url_path(filled)),
                    F.regexp_extract(filled, r"(?s)^.*?://[^?#]*(.*)", 1))


def decoded(link: Column) -> Column:
    """``link`` with the HTML entities of slash and ampersand read."""
    slashes = F.regexp_replace(link, r"(?i)&(?:sol|#0*47|#x0*2f);", "/")
    return F.regexp_replace(slashes, r"(?i)&(?:amp|#0*38|#x0*26);", "&")


def page_links(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``from_url``, ``to_url`` of each canonical link and refresh in the pages' HTML."""
    url, html = F.col(f"`{url_col}`"), F.col(f"`{html_col}`")
    found = F.array(F.regexp_extract(html, CANONICAL_LINK, 1), F.regexp_extract(html, REFRESH_TARGET, 1))
    return (pages.select(url.alias("from_url"), F.explode(found).alias("link")).where("link != ''")
            .select("from_url", absolute_url(decoded(F.col("link")), F.col("from_url")).alias("to_url")))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each ``address`` (with its ``host`` and ``path``), where one does.

    Of rules equally long the one with the longer host wins, then an allow.
    """
    named = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"),
                         F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (addresses.withColumn("domain", F.explode(domains))
            .join(sized_broadcast(named), F.col("domain") == F.col("rule_host"))
            .where(F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    length = F.struct(F.length(rule), F.length("rule_host"), F.col("rule_verdict") == "allow", rule)
    return (fits.groupBy("address")
            .agg(F.max_by(F.struct(rule.alias("rule"), F.col("rule_verdict").alias("verdict")), length)
                 .alias("best"))
            .select("address", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str,
               url_col: str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``),
    ``links`` has ``from_url`` and ``to_url``.  ``rule`` is the deciding rule,
    null where none fits; then the verdict is that of the equivalent addresses,
    and ``allow`` where those have no rule either.  A URL that is null or has
    no ``://`` has an empty host and path and is allowed.  Rows with repeated
    ids or URLs are all returned.
    """
    url = F.col(f"`{url_col}`")
    placed = checkpointed(pages.select(F.col(f"`{id_col}`").alias("page_id"), url_host(url).alias("host"),
                                       url_path(url).alias("path"), url_address(url).alias("address")))
    ends = checkpointed(links.select(url_address(F.col("from_url")).alias("a"),
                                     url_address(F.col("to_url")).alias("b"), "from_url", "to_url")
                        .where("a != b"))
    linked = ends.select(F.explode(F.array("from_url", "to_url")).alias("url"))
    addresses = (placed.select("address", "host", "path").unionByName(
        linked.select(url_address(F.col("url")).alias("address"), url_host(F.col("url")).alias("host"),
                      url_path(F.col("url")).alias("path")))
        .where("address IS NOT NULL").distinct())
    judged = checkpointed(fitting_rules(addresses, rules))
    groups = connected_components(ends.select("a", "b")).withColumnRenamed("node", "address")
    shared = (groups.join(judged, "address").groupBy("component")
              .agg(F.bool_or(F.col("verdict") == "allow").alias("allowed")))
    inherited = (groups.join(shared, "component")
                 .select("address", F.when(F.col("allowed"), "allow").otherwise("block").alias("by_alias")))
    return (placed.join(judged, "address", "left").join(inherited, "address", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", "by_alias", F.lit("allow")).alias("verdict")))
