"""URL verdicts from explicit rules and learned path templates.

Rules name a host and the beginning of a path; the longest that fits decides.  The other
pages are judged by a tree of path templates for each host:

1.  Path segments that vary become wildcards: by their form (numbers, long hexadecimal
    strings, dates), and where a place in the tree has many different segments.
2.  Branches that differ in one segment are merged if they have the same shape below and
    labels in statistically similar shares.
3.  A template is rejected if pages known to be bad make up enough of it, counting a few
    imaginary pages of either kind, so that a handful of pages decides nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.llm.staging import staged

#: (host, start of the path) and verdict.
RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block",
         ("org", "/fr/"): "allow"}
#: Path segments that templates look at; what lies deeper is one more segment.
DEPTH = 4
#: Different segments in one place from which they are a wildcard, and their most pages each.
VARIANTS = 20
PAGES_PER_VARIANT = 5
#: Standard errors by which merged branches may differ.
SIMILAR = 2.0
#: Imaginary pages in every template, half of them bad, and the share of bad pages that rejects.
SMOOTHING = 4.0
REJECTED = 0.8


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, with A-Z lower-cased; empty without a scheme."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host's end to the query, the fragment or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: dict[tuple[str, str], str]) -> Column:
    """The longest rule that fits a page, like ``net/``, or null."""
    rule = F.lit(None).cast("string")
    for domain, start in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        rule = F.when(fits, F.lit(domain + start)).otherwise(rule)
    return rule


def segments_of(path: Column) -> Column:
    """The first DEPTH segments with typed wildcards, and one for all below them."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    typed = F.transform(F.slice(parts, 1, DEPTH), lambda s: F.regexp_replace(F.regexp_replace(F.regexp_replace(
        s, r"^\d{4}-\d{2}-\d{2}", "<date>"), r"^(?=[0-9a-f-]*\d)[0-9a-f-]{12,}", "<id>"), r"\d+", "<n>"))
    return F.when(F.size(parts) > DEPTH, F.concat(typed, F.array(F.lit("<more>")))).otherwise(typed)


def generalised(shapes: DataFrame) -> DataFrame:
    """``shapes`` (host, segments, n, ...) with the segments that vary turned into wildcards.

    Goes down the tree level by level; each level counts, per place, its different segments.
    """
    for level in range(DEPTH):
        above = F.slice("segments", 1, level)
        here = F.get("segments", F.lit(level))
        variants = (shapes.where(here.isNotNull()).groupBy("host", above.alias("above"), here.alias("here"))
                    .agg(F.sum("n").alias("n")).groupBy("host", "above")
                    .agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n"))
                    .where((F.col("kinds") >= VARIANTS) & (F.col("n") <= PAGES_PER_VARIANT * F.col("kinds")))
                    .select("host", "above", F.lit(True).alias("varies")))
        shapes = (shapes.withColumn("above", above).join(variants, ["host", "above"], "left")
                  .withColumn("segments", F.when(F.col("varies") & here.isNotNull(), F.concat(
                      "above", F.array(F.lit("<any>")), F.slice("segments", level + 2, DEPTH + 1)))
                      .otherwise(F.col("segments"))).drop("above", "varies"))
    return shapes


def template_verdicts(pages: DataFrame) -> DataFrame:
    """(host, shape, template, purity, verdict) from ``pages`` (host, path, bad).

    ``bad`` is 1 or 0 for pages with a known verdict and null for others.  ``shape`` is what
    ``segments_of`` makes of a path, and ``purity`` the smoothed share of bad pages.
    """
    shapes = staged(pages.groupBy("host", segments_of(F.col("path")).alias("shape")).agg(
        F.count(F.lit(1)).alias("n"), F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")),
        "path-shapes")
    tree = staged(generalised(shapes.withColumn("segments", F.col("shape"))), "path-tree")
    leaves = tree.groupBy("host", "segments").agg(*[F.sum(c).alias(c) for c in ("n", "known", "bad")])
    # Siblings: templates that agree on all but their first segment.
    family = Window.partitionBy("host", "below")
    share = F.col("all_bad") / F.col("all_n")
    error = F.sqrt(share * (1 - share) / F.col("n")) + 1 / (2 * F.col("n"))
    # The share of known bad pages among all pages tells a labelled branch from an unlabelled one.
    merged = (leaves.withColumn("below", F.slice("segments", 2, DEPTH + 1))
              .withColumn("all_n", F.sum("n").over(family)).withColumn("all_bad", F.sum("bad").over(family))
              .withColumn("similar", (F.size("segments") > 1)
                          & (F.abs(F.col("bad") / F.col("n") - share) <= SIMILAR * error))
              .withColumn("template", F.when(F.col("similar"), F.concat(F.array(F.lit("<any>")), "below"))
                          .otherwise(F.col("segments"))))
    purity = (F.col("bad") + SMOOTHING / 2) / (F.col("known") + SMOOTHING)
    judged = merged.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad")).select(
        "host", "template", purity.alias("purity"), F.when(purity >= REJECTED, "block").otherwise("allow").alias("verdict"))
    return (tree.select("host", "shape", "segments").join(merged.select("host", "segments", "template"), ["host", "segments"])
            .join(judged, ["host", "template"])
            .select("host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity",
                    "verdict"))


def judge(pages: DataFrame, rules: dict[tuple[str, str], str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) of every row of ``pages`` (page_id, url).

    Pages that a rule decides are the labelled ones that the templates learn from.  Null urls
    and urls without a scheme have an empty host and path, and are allowed unless a rule
    or their template says otherwise.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parts.withColumn("rule", deciding_rule(F.col("host"), F.col("path"), rules))
    given = F.lit(None).cast("string")
    for (domain, start), verdict in rules.items():
        given = F.when(F.col("rule") == domain + start, verdict).otherwise(given)
    ruled = ruled.withColumn("given", given)
    templates = template_verdicts(ruled.select("host", "path", (F.col("given") == "block").cast("int").alias("bad")))
    return (ruled.withColumn("shape", segments_of(F.col("path"))).join(templates, ["host", "shape"])
            .select("page_id", "host", "path", "rule", F.coalesce("given", "verdict").alias("verdict"), "template",
                    "purity"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule or template."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), RULES)
