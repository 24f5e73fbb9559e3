"""URL filtering by a path-template tree per host, in DataFrame functions only.

The URLs that a rule list decides are the labelled ones.  Every path becomes a template:
numbers, codes and other variable segments turn into ``*``.  The templates of a host form
a tree.  Each node has its share of blocked URLs, smoothed towards its parent's share (the
root's towards the share of all URLs), and a branch that cannot be told from its siblings
as a whole is merged into them.  URLs without a rule are blocked when their template's
share is at least a half.  A branch without labelled URLs has no share: nothing speaks
against its pages, so they are allowed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SMOOTHING = 4.0
DEVIATIONS = 2.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lowered; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def template_of(path: Column) -> Column:
    """The path's segments with variable ones as ``*``: those with a digit or a ``%``, and
    those of over 24 characters."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9%]") | (F.length(s) > 24), "*").otherwise(s))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (name, verdict), else null.  A rule fits its
    host and all subdomains if the path starts with the rule's."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("name"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _purity(blocked: Column, labelled: Column, above: Column) -> Column:
    return (blocked + SMOOTHING * above) / (labelled + SMOOTHING)


def template_purity(urls: DataFrame, overall: float) -> DataFrame:
    """Each template's smoothed share of blocked URLs: ``host``, ``template``, ``purity``.

    ``urls`` has ``host``, ``template`` and ``verdict`` (null: not labelled).  Walking down
    from the root, a node whose own share lies within ``DEVIATIONS`` standard errors of the
    share above is merged with its siblings: it keeps the share above.

    The purity is null where no labels speak for the template: neither its own URLs have
    any, nor at least half of the templates in its branch (so one blocked section does not
    condemn the host's front page)."""
    blocked = F.sum(F.when(F.col("verdict") == "block", 1).otherwise(0)).alias("blocked")
    leaves = urls.groupBy("host", "template").agg(blocked, F.count("verdict").alias("labelled"))
    steps = leaves.select("host", "template", "blocked", "labelled", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("depth")).withColumn(
        "node", F.slice("template", F.lit(1), F.col("depth")))
    nodes = steps.groupBy("host", "node").agg(
        F.sum("blocked").alias("b"), F.sum("labelled").alias("n"), F.count_if(F.col("labelled") > 0).alias("known"), F.count("*").alias("templates"))
    lines = steps.select("host", "template", "labelled", "depth", "node").join(nodes, ["host", "node"]).groupBy("host", "template").agg(
        F.array_sort(F.collect_list(F.struct("depth", "b", "n", "known", "templates"))).alias("line"), F.max("labelled").alias("labelled"))

    def step(above: Column, node: Column) -> Column:
        own = _purity(node["b"], node["n"], above)
        error = F.sqrt(own * (1 - own) / (node["n"] + SMOOTHING))
        return F.when(F.abs(own - above) <= DEVIATIONS * error, above).otherwise(own)

    branch = F.element_at("line", -1)
    spoken_for = (F.col("labelled") > 0) | (2 * branch["known"] >= branch["templates"])
    return lines.select("host", "template", F.when(spoken_for, F.aggregate("line", F.lit(overall), step)).alias("purity"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """A verdict for every URL: ``page_id``, ``host``, ``path``, ``rule`` (null without one),
    ``verdict`` (``allow`` or ``block``) and ``purity`` (null where a rule decides, and where
    no labelled URL speaks for or against the page).

    ``pages`` has ``page_id`` and ``url``.  A null URL, or one without ``://``, has an empty
    host and path and is judged like any other; repeated rows are each answered; without
    any labelled URL all others are allowed.  A host with many pages is summed up in the
    tasks that read it before anything is shuffled."""
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    urls = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "found", longest_rule(host, path, rules)).select(
        "page_id", "host", "path", F.col("found.name").alias("rule"), F.col("found.verdict").alias("verdict"), template_of(path).alias("template"))
    overall = urls.agg(F.avg(F.when(F.col("verdict") == "block", 1.0).when(F.col("verdict") == "allow", 0.0))).first()[0] or 0.0
    judged = urls.join(template_purity(urls, overall), ["host", "template"], "left")
    verdict = F.coalesce("verdict", F.when(F.col("purity") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("purity")).alias("purity"))
