"""Block and allow rules for pages, followed through redirects and aliases.

A rule names a host and the start of a path.  An address that no rule fits
takes the decision of the addresses that lead to the same page: they form a
connected component over redirects and canonical links.  Addresses that
differ only in scheme, fragment or tracking parameters are one address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.operators.components import connected_components
from hazardcast.sources.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Where a page names its main address, or sends its reader on.
CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""

#: Parameters that tell where a reader came from, not what the page shows.
TRACKING = r"(?i)(^|&)(utm_[^=&]*|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=[^&]*)?(?=&|$)"


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without what does not change the page: scheme, letter case
    of the host, fragment and tracking parameters.  Text without ``://`` stays."""
    query = F.ltrim(F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), TRACKING, ""), F.lit("&"))
    plain = F.concat(F.lit("http://"), host(url), path(url), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(url.contains("://"), plain).otherwise(url)


def fitting_rule(url: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.  ``rules`` maps ``host/path`` to
    ``allow`` or ``block``; a rule holds for its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), rules[r] == "allow")):
        name, slash, start = rule.partition("/")
        fits = ((host(url) == name) | host(url).endswith("." + name)) & path(url).startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) for the absolute canonical and refresh addresses in pages."""
    named = F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+://[^"'\s>]+)""", 1)
    sent = F.regexp_extract(F.regexp_extract(html, REFRESH, 0), r"""(?is)\burl\s*=\s*["']?([^"'\s>;]+://[^"'\s>;]+)""", 1)
    return (pages.select(F.col(url).alias("source"), F.explode(F.array(named, sent)).alias("target"))
            .where("target != ''"))


def judge_urls(pages: DataFrame, redirects: DataFrame, rules: dict[str, str],
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """For every page: page_id, host, path, rule and verdict.

    ``redirects`` holds pairs of addresses (source, target) that lead to one
    page; so do addresses with the same ``plain_address``.  A page that a rule fits gets that rule's verdict.  Any other is
    allowed if a rule allows one of its aliases, else blocked if a rule
    blocks one, else allowed.  Aliases count whether or not they are pages.
    Null addresses, and those without ``://``, have an empty host and path,
    fit no rule and are allowed.  Repeated pages give repeated rows.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    links = redirects.select(plain_address(F.col("source")).alias("a"), plain_address(F.col("target")).alias("b"))
    groups = scratch.land(connected_components(links, scratch), "groups")
    actions = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))

    def action(rule: Column) -> Column:
        return F.when(rule.isNotNull(), actions[rule])

    judged = (groups.withColumn("action", action(fitting_rule(F.col("node"), rules)))
              # "allow" sorts before "block", so the least action is the one that counts.
              .groupBy("component").agg(F.min("action").alias("inherited")).where("inherited is not null"))
    inherited = groups.join(judged, "component").select("node", "inherited")
    known = pages.select(F.col(page_id).alias("page_id"), plain_address(F.col(url)).alias("node"))
    return (known.join(inherited, "node", "left")
            .select("page_id", host(F.col("node")).alias("host"), path(F.col("node")).alias("path"),
                    fitting_rule(F.col("node"), rules).alias("rule"), "inherited")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(action(F.col("rule")), "inherited", F.lit("allow")).alias("verdict")))
