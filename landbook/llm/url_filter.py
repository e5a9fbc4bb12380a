"""Filter pages by rules on their URL, with decisions that reach a page's other addresses.

A rule allows or blocks a host with all its subdomains, below a path.  The
longest fitting rule decides.  Pages without a fitting rule follow their
aliases: redirects, and the canonical links and refreshes that pages declare,
join URLs into groups (connected components), and a group is blocked if a rule
blocks one of its URLs and no rule explicitly allows another one.  So a blocked
site cannot come back under a second address, and one bad link into an allowed
site does not block it.

Rules are looked up by equality, never by comparing every URL with every rule:
the endings of a host find the lengths that rule paths have there, and the
URL's path, cut to these lengths, finds the rules.

Host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
A-Z in lower case.  Path: what follows up to ``?``, ``#`` or the end.

Defined results for unusual rows: a null URL, or one without ``://``, has an
empty host and path and fits no rule; without aliases it gets the default
verdict.  Repeated pages get the same verdict each.  Of rules of equal length
the one with the longer host counts, then the one that allows.  Redirects with
a null end are ignored.  Empty tables of rules or redirects are fine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.llm.tables import saved
from landbook.operators.components import connected_components

#: The tags by which a page names the address to use instead of its own, and what holds it in the tag.
CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return _part(url, 2)


def url_key(url: Column) -> Column:
    """16 bytes that are equal for URLs that differ in the case of scheme and host, or after ``#``."""
    whole = F.regexp_replace(url, r"(?s)#.*$", "")
    start = F.regexp_extract(whole, r"(?s)^.*?://[^/?]*", 0)
    return F.unhex(F.md5(F.concat(F.lower(start), F.substr(whole, F.length(start) + 1)).cast("binary")))


def _resolved(link: Column, url: Column) -> Column:
    """``link``, as a page at ``url`` means it."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    site, scheme = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0), F.regexp_extract(url, r"^[^/?#]*:", 0)
    beside = F.regexp_extract(F.regexp_extract(url, r"^[^?#]*", 0), r"^([^/]*//.*/)[^/]*$", 1)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(F.when(beside != "", beside).otherwise(F.concat(site, F.lit("/"))), link))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """(src, dst) for every page whose html names a canonical address or sends the reader on."""
    tags = [(CANONICAL, HREF), (REFRESH, REFRESH_URL)]
    found = F.array(*[F.nullif(F.regexp_extract(F.regexp_extract("html", tag, 0), of, 1), F.lit("")) for tag, of in tags])
    links = pages.select(F.col("url").alias("src"), F.explode(F.array_compact(found)).alias("link"))
    return links.where("src is not null").select("src", _resolved(F.col("link"), F.col("src")).alias("dst"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(key, rule, verdict) of the longest rule that fits, for the ``urls`` that one fits.

    ``urls`` has key, host and path; ``rules`` host, path and verdict.
    """
    by_host = rules.groupBy(F.col("host").alias("ending")).agg(F.collect_set(F.length("path")).alias("lengths"))
    labels = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("n")).first()["n"] or 0
    # endings longer than any rule's host cannot fit
    endings = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(max(labels, 1))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)))
    tried = urls.where("host != ''").select("key", "path", F.explode(endings).alias("ending")).join(by_host, "ending")
    tried = tried.select("key", "ending", "path", F.explode("lengths").alias("length")).where(F.length("path") >= F.col("length"))
    tried = tried.select("key", F.col("ending").alias("host"), F.substr("path", F.lit(1), F.col("length")).alias("path"))
    order = F.struct(F.length("host") + F.length("path"), F.length("host"), F.col("verdict") == "allow")
    best = tried.join(rules, ["host", "path"]).groupBy("key").agg(
        F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), order).alias("best")
    )
    return best.select("key", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    ``pages`` has page_id, url and html; ``rules`` host, path and verdict
    ("allow" or "block"); ``redirects`` src and dst, both URLs.  ``rule`` is
    the deciding rule's host and path, null where the aliases or the default
    decided.
    """
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("src", "dst").where("src is not null and dst is not null"))
    ends = [F.struct(url_key(F.col(c)).alias("key"), url_host(F.col(c)).alias("host"), url_path(F.col(c)).alias("path")) for c in ("src", "dst")]
    links = saved(links.select(ends[0].alias("a"), ends[1].alias("b")).where("a.key != b.key").distinct(), "url_links")

    found = pages.select("page_id", url_key(F.col("url")).alias("key"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = found.select("key", "host", "path").unionByName(links.select("a.*")).unionByName(links.select("b.*"))
    ruled = saved(match_rules(urls.where("key is not null").dropDuplicates(["key"]), rules), "url_rules")

    groups = connected_components(links.select(F.col("a.key").alias("src"), F.col("b.key").alias("dst")))
    has = lambda verdict: F.max(F.col("verdict") == verdict)
    blocked = groups.join(ruled, F.col("node") == F.col("key")).groupBy("label").agg(has("block").alias("b"), has("allow").alias("a"))
    aliases = groups.join(blocked.where("b and not a"), "label", "left_semi").select(F.col("node").alias("key"), F.lit("block").alias("shared"))
    verdict = F.coalesce("verdict", "shared", F.lit(default)).alias("verdict")
    return found.join(ruled, "key", "left").join(aliases, "key", "left").select("page_id", "host", "path", "rule", verdict)
