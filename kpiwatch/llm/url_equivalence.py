"""URL rules that follow redirects and canonical links.

A page that no rule names is judged by its aliases: pages joined by redirects
or canonical links, over any number of steps, share block decisions.  An
explicit allow among the aliases outweighs their blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.components import connected_components
from kpiwatch.llm.tables import read_table, saved


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the start of a path, such as ``example.net/en/``; ``verdict`` is allow or block."""

    place: str
    verdict: str


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
         Rule("org/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty for null and other texts."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_key(url: Column) -> Column:
    """The address by which aliases meet: host, path and query, without scheme and fragment."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^#?]*(\?[^#]*)", 1), F.lit(""))
    return F.when(F.instr(url, "://") > 0, F.concat(url_host(url), url_path(url), query))


def absolute_url(link: Column, page: Column) -> Column:
    """``link`` as seen from the address ``page``: a missing scheme, host or folder is that of the page."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    rooted = F.when(link.startswith("/"), link).otherwise(
        F.concat(F.coalesce(F.nullif(F.regexp_extract(url_path(page), r"(?s)^(.*/)", 1), F.lit("")), F.lit("/")), link))
    path = F.regexp_extract(rooted, r"(?s)^([^?#]*)", 1)
    steps = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    walked = F.aggregate(
        F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(site == "", F.lit(None).cast("string"))
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link))
            .when(link.startswith("#"), page)
            .when(link.startswith("?"), F.concat(site, url_path(page), link))
            .otherwise(F.concat(site, F.lit("/"), F.array_join(walked, "/"), F.regexp_extract(rooted, r"(?s)^[^?#]*(.*)", 1))))


def matched_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that names the host or a parent of it and a start of the path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        name, slash, start = rule.place.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, rule.place).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``(from_url, to_url)`` for canonical links and refresh redirects in the pages' own markup.

    Relative targets are resolved against the page's ``<base>``, if it has one, else against its own address.
    """
    attribute = lambda tag, name: F.regexp_extract(tag, name + r"""\s*=\s*["']?([^"'>\s]+)""", 1)
    html = F.coalesce("html", F.lit(""))
    canonical = F.regexp_extract(html, r"""(?is)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)""", 1)
    refresh = F.regexp_extract(
        html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*?\burl\s*=\s*["']?([^"'>\s]+)""", 1)
    base = attribute(F.regexp_extract(html, r"(?is)(<base\b[^>]*>)", 1), r"(?i)\bhref")
    found = (pages.select(F.col("url").alias("from_url"), base.alias("base"), F.explode(F.array(
        attribute(canonical, r"(?i)\bhref"), refresh)).alias("link")).where("link != ''"))
    found = saved(found, "page-links")  # few pages have links; whatever is asked of these must not search the markup again
    start = F.when(F.col("base") == "", F.col("from_url")).otherwise(absolute_url(F.col("base"), F.col("from_url")))
    return found.select("from_url", absolute_url(F.col("link"), start).alias("to_url"))


def judge_pages(pages: DataFrame, redirects: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``redirects`` holds further ``(from_url, to_url)`` pairs, such as a
    crawler's log.  Own rules come first, then those of the aliases (allow
    before block), else the page is allowed.  Null urls, urls without a host
    and repeated rows are judged like any other row and have no aliases
    beyond equal urls; links with a null or unusable end are left out.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    nodes = connected_components(links.select(url_key(F.col("from_url")).alias("a"), url_key(F.col("to_url")).alias("b")))
    verdicts = {r.place: r.verdict for r in rules}
    verdict_of = lambda rule: F.try_element_at(F.create_map(*[F.lit(x) for kv in verdicts.items() for x in kv]), rule) \
        if verdicts else F.lit(None).cast("string")
    own = matched_rule(F.substring_index(F.regexp_extract("node", r"(?s)^([^/?]*)", 1), "/", 1),
                       F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1), rules)
    judged = nodes.withColumn("__own", verdict_of(own))
    shared = judged.groupBy("root").agg(F.min("__own").alias("__shared")).where("__shared is not null")
    aliases = nodes.join(shared, "root").select(F.col("node").alias("__key"), "__shared")

    host, path = url_host(F.col("url")), url_path(F.col("url"))
    return (pages.select("page_id", host.alias("host"), path.alias("path"), url_key(F.col("url")).alias("__key"))
            .withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules))
            .join(aliases, "__key", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(verdict_of(F.col("rule")), "__shared", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page, from the rules and the links that the pages declare."""
    return judge_pages(read_table(spark, data_dir, "pages"))
