"""URL filter: explicit rules first, then a tree of path templates judged by the labels of known pages.

Under every host the tree follows the path's segments down to the last.  Segments with digits and few known pages, and
rare ones among many that hardly repeat, become wildcards.  Branches whose share of bad pages does not differ
significantly from their parent's are merged into the wildcard as well.  Each template's share of bad pages is smoothed
towards its parent's, and templates that are mostly bad are blocked.  A stretch of segments that all paths of a branch
share is followed in one step, so the work grows with the places where paths part and not with their length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.sources.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a url without query and fragment; empty if the url has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null.

    A rule such as ``("block", "example.com/en/")`` fits its host and all subdomains if the path starts with its path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_form(path: Column) -> Column:
    """The path's segments joined by slashes, without empty ones."""
    return F.array_join(F.filter(F.split(path, "/"), lambda x: x != ""), "/")


def _numbered(part: Column, strength: float) -> Column:
    """Whether a segment holds digits and its branch has too few known pages to stand for itself."""
    return part.rlike(r"\d") & (F.col("known") < strength)


def _similar(share: Column, significance: float) -> Column:
    """Whether a branch's known pages do not tell it from its parent with ``share``; true without known pages."""
    known = F.greatest("known", F.lit(1))
    return (F.col("known") == 0) | (F.abs(F.col("bad") / known - share) <= significance * F.sqrt(share * (1 - share) / known))


def _stretched(nodes: DataFrame, strength: float, significance: float) -> DataFrame:
    """Follow the segments that all paths of a node have in common; ``shared`` is their number.

    These are what its least and its greatest path, ``low`` and ``high``, have in common.
    """
    parting = F.array_position(F.zip_with("low", "high", lambda a, b: ~a.eqNullSafe(b)), True)
    shared = F.when(F.col("known") == 0, 0).when(parting == 0, F.size("low")).otherwise(parting - 1).cast("int")

    def step(at: Column, part: Column) -> Column:
        wild = _similar(at["share"], significance) | _numbered(part, strength)
        name = F.when(part == "", "").when(wild, "/*").otherwise(F.concat(F.lit("/"), part))
        share = (F.col("bad") + strength * at["share"]) / (F.col("known") + strength)
        return F.struct(F.concat(at["template"], name).alias("template"), share.alias("share"))

    nodes = nodes.withColumn("shared", shared).withColumn("end", F.aggregate(F.slice("low", 1, F.col("shared")), F.struct("template", "share"), step))
    return nodes.withColumns({"template": F.col("end.template"), "share": F.col("end.share"), "unknown": F.col("known") == 0}).drop("end", "low", "high", "pages", "known", "bad")


def template_shares(pages: DataFrame, strength: float = 20.0, significance: float = 3.0) -> DataFrame:
    """``host, form, template, bad_share`` of every distinct path form of pages with ``host, form, bad``.

    ``bad`` is true, false or null for unknown pages.  Work after the first grouping is on path forms, not pages.  Each
    level of the tree is summed up by branch first, so a host with very many forms needs no task of its own.  Levels
    go on until every path has ended or is alone in its branch.  Where 20 or more branches with fewer known pages than
    ``strength`` hardly repeat, these are merged; branches with more known pages are judged by their share alone.
    """
    counts = [F.sum(x).alias(x) for x in ("pages", "known", "bad")]
    ends = [F.min("rest").alias("low"), F.max("rest").alias("high")]
    # The empty segment marks the end of a path.
    rest = F.concat(F.filter(F.split("form", "/"), lambda x: x != ""), F.array(F.lit("")))
    forms = staged(pages.groupBy("host", "form").agg(
        F.count("*").alias("pages"), F.count("bad").alias("known"), F.count_if("bad").alias("bad")
    ).withColumn("rest", rest), "path-forms")
    whole = forms.agg(((F.sum("bad") + 1) / (F.sum("known") + 2)).alias("share"))

    def smoothed(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("share", (F.col("bad") + strength * F.col("share")) / (F.col("known") + strength))

    def moved(forms: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
        """Every form at its new node, with the segments that are still to follow."""
        at = forms.join(_stretched(nodes, strength, significance), keys)
        return staged(at.withColumn("rest", F.slice("rest", F.col("shared") + 1, F.greatest(F.size("rest"), F.lit(1)))).drop("shared"), "path-forms")

    hosts = forms.groupBy("host").agg(*counts, *ends).withColumn("share", F.coalesce(whole.scalar(), F.lit(0.5)))
    forms = moved(forms, smoothed(hosts).withColumn("template", F.col("host")), ["host"])
    found = []
    while True:
        # Without known pages nothing tells branches apart: all further segments are wildcards.
        wildcards = F.when(F.size("rest") > 1, F.repeat(F.lit("/*"), F.size("rest") - 1)).otherwise("")
        last = F.col("unknown") | (F.size("rest") == 0)
        found.append(forms.where(last).select("host", "form", F.concat("template", wildcards).alias("template"), F.col("share").alias("bad_share")))
        forms = forms.where(~last).drop("unknown")
        if forms.isEmpty():
            return reduce(DataFrame.unionByName, found)
        forms = forms.withColumnsRenamed({"template": "parent"}).withColumns({"name": F.col("rest")[0], "rest": F.slice("rest", 2, F.size("rest"))})
        # Numbered segments are many, and few have enough known pages to stand for themselves; all others are one branch.
        digits = F.col("name").rlike(r"\d")
        frequent = forms.where(digits & (F.col("known") > 0)).groupBy("parent", "name").agg(F.sum("known").alias("sum")).where(F.col("sum") >= strength)
        frequent = staged(frequent.select("parent", "name", F.lit(True).alias("frequent")), "frequent-numbers")
        name = F.when(digits & F.col("frequent").isNull(), "*").otherwise(F.col("name"))
        forms = forms.join(frequent, ["parent", "name"], "left").withColumn("name", name).drop("frequent")
        branches = staged(forms.groupBy("parent", "name").agg(*counts, *ends, F.first("share").alias("share")), "branches")
        numbered = F.col("name") == "*"
        rare = (F.col("known") < strength) & ~numbered
        kinds = branches.groupBy("parent").agg(F.count_if(rare).alias("kinds"), F.sum(F.when(rare, F.col("pages"))).alias("rare_pages"))
        scattered = rare & (F.col("kinds") >= 20) & (F.col("rare_pages") < 3 * F.col("kinds"))
        wild = numbered | scattered | _similar(F.col("share"), significance)
        step = F.when(F.col("name") == "", "").when(wild, "/*").otherwise(F.concat(F.lit("/"), "name"))
        branches = branches.join(kinds, "parent").withColumn("step", step)
        nodes = branches.groupBy("parent", "step").agg(*counts, F.min("low").alias("low"), F.max("high").alias("high"), F.first("share").alias("share"))
        nodes = branches.select("parent", "name", "step").join(smoothed(nodes), ["parent", "step"]).withColumn("template", F.concat("parent", "step"))
        forms = moved(forms.drop("share"), nodes.drop("step"), ["parent", "name"]).drop("parent", "name")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], known: DataFrame, key: str = "page_id", url: str = "url",
               limit: float = 0.5) -> DataFrame:
    """Key, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` of every row.

    ``known`` holds ``key, bad`` of labelled pages, one row each.  Without a fitting rule a page is blocked if its
    template's smoothed share of bad pages is above ``limit``.  Null urls and urls without ``://`` have an empty host
    and path and are judged as one template.  Other columns are not read.
    """
    parts = pages.select(F.col(key).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("form", path_form(F.col("path")))
    labelled = parts.join(known.select(F.col(key).alias("id"), "bad"), "id", "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        parts.join(template_shares(labelled), ["host", "form"]).withColumn("found", rule)
        .select(
            F.col("id").alias(key), "host", "path", "found.rule",
            F.coalesce("found.verdict", F.when(F.col("bad_share") > limit, "block").otherwise("allow")).alias("verdict"),
            "template", "bad_share",
        )
    )
