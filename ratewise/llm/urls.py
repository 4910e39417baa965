"""Judge URLs by rules, and the rest by path templates learnt from labelled URLs and those that rules judge.

Each host has a tree of path templates: a path segment that only one URL of the host has becomes ``*``,
unless a rule names it.
A branch whose share of blocked URLs does not differ from its parent's beyond chance is merged with it.
A URL without a rule is blocked if the smoothed share of blocked URLs in its branch reaches one half;
a branch without any judged or labelled URL takes its parent's.

A rule judges the branch that it names and all below.  To the branch above it that is one section among
others: what share of them rules block counts there, with those that no rule names in the denominator.  So
two blocked sections of thirty leave the others alone, and nine blocked ones of ten do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import kept_names
from ratewise.session import new_folder, write_table

PRIOR_SHARE = 0.1
SMOOTHING = 2.0
DEVIATIONS = 2.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own_host, slash, rest = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _templates(urls: DataFrame) -> DataFrame:
    """Add each URL's template: the segments of its path, the variable ones written as ``*``.

    The first ``named`` segments are those that the URL's rule names, and stay.
    """
    urls = urls.withColumn("code", F.xxhash64("path"))
    # A segment with equal bounds has one URL, so that no key of the join has many rows on this side.
    single = (urls.selectExpr("host", "code", "posexplode(segments) AS (level, segment)").where("segment != '*'")
              .groupBy("host", "level", "segment").agg(F.min("code").alias("code"), F.max("code").alias("last"))
              .where("code = last").groupBy("host", "code").agg(F.collect_list("level").alias("single")))
    single = write_table(single, new_folder(urls.sparkSession, "url-segments"))
    return urls.join(single, ["host", "code"], "left").withColumn("template", F.expr(
        "transform(segments, (s, i) -> CASE WHEN i >= named AND array_contains(single, i) THEN '*' ELSE s END)"
    )).drop("code", "single", "segments")


def _template_shares(templates: DataFrame) -> DataFrame:
    """Smoothed share of blocked URLs of each template, taken from the deepest branch that stands out."""
    nodes = templates.selectExpr("host", "template", "named", "n", "blocked", """posexplode(transform(
        sequence(0, size(template)), d -> array_join(slice(template, 1, d), '/'))) AS (level, node)""")
    judged = nodes.where("n > 0 AND level >= named").select("host", "level", "node", "n", "blocked")
    above = F.array_join(F.slice("template", F.lit(1), F.col("level") - 1), "/")
    sections = nodes.where("level > 0").groupBy("host", "level", above.alias("above"), "node").agg(
        F.max(F.expr("level = named AND n > 0")).alias("named"), F.max(F.expr("level = named AND blocked > 0")).alias("blocked"))
    sections = sections.groupBy("host", (F.col("level") - 1).alias("level"), F.col("above").alias("node")).agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("blocked"), F.max("named").alias("named")).where("named").drop("named")
    sums = judged.unionByName(sections).groupBy("host", "level", "node").agg(
        F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    sums = write_table(sums, new_folder(templates.sparkSession, "url-branches"))
    chains = (nodes.select("host", "template", "level", "node").distinct().join(sums, ["host", "level", "node"])
              .groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("level", "n", "blocked"))).alias("chain")))
    return chains.selectExpr("host", "template", f"""aggregate(chain, {PRIOR_SHARE!r}D, (p, x) ->
        CASE WHEN abs(x.blocked - x.n * p) <= {DEVIATIONS} * sqrt(x.n * p * (1 - p)) THEN p
             ELSE (x.blocked + {SMOOTHING} * p) / (x.n + {SMOOTHING}) END) AS share""")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", keep: tuple[str, ...] = (),
               labelled: DataFrame | None = None) -> DataFrame:
    """``allow`` or ``block`` for every URL.

    ``rules`` map a host with the beginning of a path, like ``example.com/en/``, to a verdict; they
    hold for subdomains as well, and the longest one decides.  Returns the ``keep`` columns with
    ``host``, ``path``, ``rule`` (null without one), ``template``, ``share`` and ``verdict``.  Null URLs and those
    without ``://`` have an empty host and path.  Each row is judged, repeated ones alike.
    Kept columns named like one of these get ``_input`` appended.

    ``labelled`` has URLs as ``url`` and whether they are unwanted as ``blocked``.  They count as evidence
    for their templates, beside the pages that rules judge, and are not returned.  Rows with a null are left out.
    """
    names = [f"c{i}" for i in range(len(keep))]
    host, path = host_and_path(F.col("url"))
    rows = pages.select(*keep, url).toDF(*names, "url").withColumn("label", F.lit(None).cast("boolean"))
    if labelled is not None:
        known = labelled.select("url", F.col("blocked").cast("boolean").alias("label")).dropna()
        rows = rows.unionByName(known, allowMissingColumns=True)
    rows = rows.select(*names, "label", host.alias("host"), path.alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    named = F.coalesce(F.size(F.split("rule", r"/(?!\z)")) - 1, F.lit(0))
    # Other segments with a digit vary within any host.
    segments = F.expr("""transform(slice(split(path, '/'), 2, length(path)), (s, i) ->
        CASE WHEN i >= named AND s RLIKE '[0-9]' THEN '*' ELSE s END)""")
    named = F.when(F.col("label").isNull(), named).otherwise(0)  # a label says something about all branches above
    judged = rows.withColumn("rule", rule).withColumn("named", named).withColumn("segments", segments)
    found = write_table(_templates(judged), new_folder(pages.sparkSession, "url-templates"))
    is_blocked = F.coalesce(F.col("rule").isin(blocked), F.lit(False))
    templates = write_table(found.groupBy("host", "template", "named").agg(
        F.count_if(F.col("label").isNotNull() | F.col("rule").isNotNull()).alias("n"),
        F.count_if(F.coalesce("label", is_blocked)).alias("blocked")), new_folder(pages.sparkSession, "url-counts"))
    shares = write_table(_template_shares(templates), new_folder(pages.sparkSession, "url-shares"))
    own = F.when(F.col("share") >= 0.5, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), own).when(is_blocked, "block").otherwise("allow")
    keep = kept_names(keep, ("host", "path", "rule", "template", "share", "verdict"))
    return found.where("label IS NULL").join(shares, ["host", "template"], "left").select(
        *[F.col(n).alias(k) for n, k in zip(names, keep, strict=True)], "host", "path", "rule",
        F.array_join("template", "/").alias("template"), F.coalesce("share", F.lit(PRIOR_SHARE)).alias("share"),
        verdict.alias("verdict"))
