"""URL filtering: prefix rules first, trust spread over the host link graph for the rest.

Two rankings run over the links between hosts. Trust starts at hosts whose
pages the rules allow and follows the links; distrust starts at hosts whose
pages the rules block and follows them backwards, since a host that links to
blocked ones is suspect while being linked from one proves nothing. A host is
blocked if its distrust exceeds its trust by more than a threshold.

The graph holds one row per pair of hosts with its number of links, so pages
of a very large host are added up before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.llm.joins import salted_left_join
from tableside.session import work_dir


class Rule(NamedTuple):
    """Verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
TOLERANCE = 1e-4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that fit each distinct ``host`` or a domain above it, longest first, as ``rules``."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("domain"), F.struct(
        (-F.length(F.concat("host", "path"))).alias("order"), F.concat("host", "path").alias("rule"),
        "path", "verdict").alias("fits"))
    return (hosts.select("host", F.explode(F.array_distinct(above)).alias("domain")).join(named, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_list("fits")).alias("rules")))


def spread_rank(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of every host that seeds reach: ``host``, ``rank``.

    ``links`` has ``src``, ``dst`` and a positive ``weight``; ``seeds`` has
    ``host`` and ``rank``. A host passes ``DAMPING`` of its rank on, in
    proportion to its links, so a rank of 1 is that of a full seed that nothing
    links to. Ends once a step carries less than ``TOLERANCE`` of the seeds.
    """
    shares = links.join(links.groupBy("src").agg(F.sum("weight").alias("total")), "src").select(
        "src", "dst", (DAMPING * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    steps = [seeds.select("host", "rank").checkpoint()]
    sizes = [steps[0].agg(F.sum("rank")).first()[0] or 0.0]
    while sizes[-1] > TOLERANCE * sizes[0]:
        steps.append(steps[-1].join(shares, F.col("host") == F.col("src")).groupBy(F.col("dst").alias("host"))
                     .agg(F.sum(F.col("rank") * F.col("share")).alias("rank")).checkpoint())
        sizes.append(steps[-1].agg(F.sum("rank")).first()[0] or 0.0)
    return reduce(DataFrame.unionByName, steps).groupBy("host").agg(F.sum("rank").alias("rank"))


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. The
    longest rule whose host is the page's or a domain above it, and whose path
    starts the page's, decides. For the other pages the host decides: it seeds
    trust with the share of its pages that rules allow, and distrust with the
    share that they block, and is blocked if after spreading distrust exceeds
    trust by more than ``threshold``. A host without any evidence is allowed.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits) and ``verdict``. A null or malformed URL has an empty
    host and path; null html has no links; other columns are ignored.
    """
    work_dir(pages.sparkSession)
    parts = [url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")]
    split = pages.select("page_id", *parts)
    ruled = host_rules(split.select("host").distinct(), rules)
    first = F.get(F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    decided = salted_left_join(split, ruled, "host", ["page_id", "path"]).select("page_id", "host", "path", first.alias("fit")).checkpoint()

    linked = F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))
    links = (pages.select(parts[0].alias("src"), linked.alias("dst"))
             .select("src", F.translate("dst", UPPER, LOWER).alias("dst")).where("src <> dst")
             .groupBy("src", "dst").agg(F.count("*").alias("weight")).checkpoint())
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    shares = decided.groupBy("host").agg(*(
        F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0)).alias(verdict)
        for verdict in ("allow", "block"))).checkpoint()
    trust, distrust = (
        spread_rank(graph, shares.where(F.col(verdict) > 0).select("host", F.col(verdict).alias("rank")))
        for graph, verdict in ((links, "allow"), (back, "block")))
    blocked = (distrust.unionByName(trust.withColumn("rank", -F.col("rank"))).groupBy("host")
               .agg(F.sum("rank").alias("against")).where(F.col("against") > threshold)
               .select("host", F.lit("block").alias("by_host")))
    return salted_left_join(decided, blocked, "host", ["page_id", "path"]).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "by_host", F.lit("allow")).alias("verdict"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
