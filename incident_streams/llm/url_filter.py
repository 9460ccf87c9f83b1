"""URL filtering by fixed rules and a tree of path templates.

Rules allow or block a host, its subdomains and a path prefix.  URLs that a rule
decides are the labelled examples for all others: each host's paths form a tree
whose variable segments are wildcards, and every branch counts blocked and
allowed examples.  Siblings with like shares are merged, and so is a branch that
does not differ from the host's branch above it or from the same branch over all
hosts.  A template whose smoothed share of blocked examples passes a threshold is
rejected.

Paths count as a whole, however deep.  The tree is a table of nodes, each named by
a digest of its path, so the number of joins does not grow with its depth.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.llm.common import pinned, read_table


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Segments under one branch become a wildcard when at least this many differ and half of them are single.
VARIABLE_FROM = 20
# Examples that the branch above counts for when a share is smoothed.
PRIOR_WEIGHT = 4.0
# Two shares further apart than this many standard errors are different branches.
DIFFERENT = 1.96


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def _rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of its text and verdict, else null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _smoothed(blocked: Column, seen: Column, above: Column) -> Column:
    return (blocked + PRIOR_WEIGHT * above) / (seen + PRIOR_WEIGHT)


def _differs(blocked: Column, seen: Column, share: Column) -> Column:
    """Whether a branch's examples contradict a share; without examples they don't."""
    error = F.sqrt(F.try_divide(share * (1 - share), seen))
    return F.coalesce(F.abs(F.try_divide(blocked, seen) - share) > DIFFERENT * error, F.lit(False))


def _nodes(templates: DataFrame) -> DataFrame:
    """A row per template and node on its way down: depth, node, above and segment, the root with depth 0."""
    down = F.aggregate("template", F.array(F.md5(F.lit(""))),
                       lambda path, s: F.concat(path, F.array(F.md5(F.concat(F.element_at(path, -1), s)))))
    return (templates.withColumn("_path", down).select("*", F.posexplode("_path").alias("depth", "node"))
            .withColumns({"above": F.get("_path", F.col("depth") - 1), "segment": F.get("template", F.col("depth") - 1)})
            .drop("_path"))


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to host, raw and urls: segments that vary freely under their branch are wildcards.

    Branches that become one may vary together further down, so this repeats
    until no segment varies: one round more than there are variable names in a row.
    """
    templates = paths.withColumn("template", F.col("raw"))
    while True:
        templates = pinned(templates)
        varying = pinned(
            _nodes(templates.groupBy("host", "template").agg(F.sum("urls").alias("urls"))).filter("depth > 0")
            .groupBy("host", "above", "segment").agg(F.sum("urls").alias("n"))
            .groupBy("host", "above").agg(F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("single"))
            .filter((F.col("kinds") >= VARIABLE_FROM) & (F.col("single") * 2 >= F.col("kinds")))
            .select("host", "above", F.lit("*").alias("wildcard")))
        if varying.isEmpty():
            return templates
        general = (_nodes(templates.select("host", "raw", "template")).filter("depth > 0")
                   .join(varying, ["host", "above"], "left")
                   .groupBy("host", "raw")
                   .agg(F.array_sort(F.collect_list(F.struct("depth", F.coalesce("wildcard", "segment").alias("s")))).alias("found")))
        templates = (templates.drop("template").join(general, ["host", "raw"], "left")
                     .withColumn("template", F.coalesce("found.s", "raw")).drop("found"))


def _branches(nodes: DataFrame) -> DataFrame:
    """Examples per host and node: those of its like siblings together, and those of the node over all hosts."""
    own = pinned(nodes.groupBy("host", "above", "node").agg(F.sum("blocked").alias("b"), F.sum("seen").alias("s")))
    everywhere = own.groupBy("node").agg(F.sum("b").alias("all_b"), F.sum("s").alias("all_s"))
    parents = own.select("host", F.col("node").alias("above"), F.try_divide("b", "s").alias("share"))
    share = F.coalesce("share", F.lit(0.5))
    alike = F.when(_differs(F.col("b"), F.col("s"), share),
                   F.floor(10 * _smoothed(F.col("b"), F.col("s"), share))).otherwise(-1)
    placed = own.join(parents, ["host", "above"], "left").withColumn("alike", alike)
    merged = placed.filter("above is not null").groupBy("host", "above", "alike").agg(
        F.sum("b").alias("like_b"), F.sum("s").alias("like_s"))
    return (placed.join(merged, ["host", "above", "alike"], "left").join(everywhere, "node")
            .select("host", "node", F.coalesce("like_b", "b").alias("b"), F.coalesce("like_s", "s").alias("s"),
                    "all_b", "all_s"))


def template_shares(urls: DataFrame) -> DataFrame:
    """Per host and raw template the smoothed share of blocked examples.

    ``urls`` has host, raw (the path's segments, with those that hold digits
    already generalised) and verdict, null where no rule decides.  Works on
    counts per template, so a host with a third of all URLs is no larger than others.
    """
    counted = urls.groupBy("host", "raw").agg(
        F.count("*").alias("urls"), F.count("verdict").alias("seen"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked"))
    tree = path_templates(counted)
    blocked, seen = tree.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    nodes = _nodes(tree.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen")))

    def step(state: Column, at: Column) -> Column:
        """Estimates one level further down; ``apart`` holds where the host has its own."""
        shared = _smoothed(at["all_b"], at["all_s"], state["shared"])
        stays = state["apart"] & ~_differs(at["b"], at["s"], state["own"])
        apart = _differs(at["b"], at["s"], shared)
        own = F.when(stays, state["own"]).when(apart, _smoothed(at["b"], at["s"], shared)).otherwise(shared)
        return F.struct(shared.alias("shared"), own.alias("own"), (stays | apart).alias("apart"))

    overall = _smoothed(F.lit(blocked), F.lit(seen), F.lit(0.5))
    start = F.struct(overall.alias("shared"), overall.alias("own"), F.lit(False).alias("apart"))
    way = F.array_sort(F.collect_list(F.struct("depth", "b", "s", "all_b", "all_s")))
    shares = (nodes.join(_branches(nodes), ["host", "node"]).groupBy("host", "template").agg(way.alias("way"))
              .select("host", "template", F.aggregate("way", start, step)["own"].alias("blocked_share")))
    return (tree.join(shares, ["host", "template"])
            .select("host", "raw", "blocked_share", F.array_join("template", "/").alias("template")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, reject_from: float = 0.5) -> DataFrame:
    """Allow or block every URL: page_id, host, path, rule, verdict, template, blocked_share.

    The longest fitting rule decides; without one, a template is blocked when its
    smoothed share of blocked examples is above ``reject_from``.  Null URLs and
    texts without ``://`` have an empty host and path and are judged the same way.
    Repeated rows are judged each; further columns of ``pages`` are not read.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    general = F.transform(segments, lambda s: F.when(F.regexp_like(s, F.lit("[0-9]")), F.lit("*")).otherwise(s))
    ruled = parsed.select("*", _rule(rules, F.col("host"), F.col("path")).alias("ruling"), general.alias("raw"))
    urls = ruled.select("page_id", "host", "path", "raw", F.col("ruling.rule").alias("rule"),
                        F.col("ruling.verdict").alias("verdict"))
    learned = F.when(F.col("blocked_share") > reject_from, F.lit("block")).otherwise(F.lit("allow"))
    return (urls.join(template_shares(urls), ["host", "raw"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
                    "template", "blocked_share"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
