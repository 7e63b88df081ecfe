"""URL verdicts from rules, and from path templates learned where no rule fits.

Rules name hosts and path beginnings.  The pages that they decide are the
labelled examples for the rest.  Each host's paths form a tree of segments.
Level by level, segments that hardly repeat (numbers, titles) become a
wildcard, and so do those whose share of blocked pages doesn't differ
significantly from that of their siblings.  A segment without labelled pages
can't be compared, and stays apart.  What remains are a few path templates for
each host.  One is rejected if the smoothed blocked share of its own labelled
pages is above a half; without any it is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load

#: Levels that a tree has at most; a template covers all that lies below.
LEVELS = 6
#: Segments with at least so many siblings, and fewer pages each on average than this, are variable.
SIBLINGS, PAGES_EACH = 10, 20
#: Standard errors from which a segment differs from its siblings.
DIFFERENT = 3.0
#: Pages that the smoothing counts for, and the blocked share that it starts from.
SMOOTHING, USUAL_SHARE = 4.0, 0.25

ALLOW_AND_BLOCK = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z lower-cased; empty if there is none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_templates(paths: DataFrame) -> DataFrame:
    """Templates for rows (host, path, pages, labelled, blocked): adds `template` and `blocked_share`, smoothed."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = materialize(paths.withColumn("segments", segments).withColumn("template", F.lit("")), "paths")
    deepest = tree.agg(F.max(F.size("segments"))).first()[0] or 0
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    for level in range(min(deepest, LEVELS)):
        here = tree.withColumn("segment", F.get("segments", F.lit(level)))
        children = here.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*sums)
        parents = children.groupBy("host", "template").agg(F.count("*").alias("siblings"), *(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")))
        variable = (F.col("siblings") >= SIBLINGS) & (F.col("all_pages") < PAGES_EACH * F.col("siblings"))
        others = F.col("all_labelled") - F.col("labelled")
        share = F.col("all_blocked") / F.col("all_labelled")
        error = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
        apart = F.abs(F.col("blocked") / F.col("labelled") - (F.col("all_blocked") - F.col("blocked")) / others)
        different = F.when((F.col("labelled") > 0) & (others > 0), apart > DIFFERENT * error).otherwise(True)
        named = children.join(parents, ["host", "template"]).select("host", "template", "segment", F.when(~variable & different, F.col("segment")).otherwise("*").alias("name"))
        tree = here.join(named, ["host", "template", "segment"], "left")
        tree = materialize(tree.withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), "name"), F.lit("")))).drop("segment", "name"), "paths")
    share = (F.sum("blocked") + SMOOTHING * USUAL_SHARE) / (F.sum("labelled") + SMOOTHING)
    shares = tree.groupBy("host", "template").agg(share.alias("blocked_share"))
    return tree.select("host", "path", "template").join(shares, ["host", "template"])


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...], id_column: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every row's url: `id_column`, host, path, rule (null if none fits), template (null if one does) and verdict.

    A null url, or one without ://, has an empty host and path and is judged
    like any host without labels.  Rows with null or repeated ids are judged
    each.
    """
    parsed = pages.select(F.col(id_column).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parsed = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = F.col("found").isNotNull()
    paths = parsed.groupBy("host", "path").agg(F.count("*").alias("pages"), F.count("found").alias("labelled"), F.count_if(known & (F.col("found.verdict") == "block")).alias("blocked"))
    learned = parsed.join(path_templates(paths), ["host", "path"], "left")
    by_template = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return learned.select(
        F.col("id").alias(id_column), "host", "path", F.col("found.rule").alias("rule"), F.when(~known, F.col("template")).alias("template"), F.coalesce("found.verdict", by_template).alias("verdict")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page by the allow and block rules and, where none fits, by its path template."""
    return judge_urls(load(spark, data_dir, "pages"), ALLOW_AND_BLOCK)
