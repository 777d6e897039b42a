"""Allow or block pages by URL: listed rules first, then what a host's path templates say.

A segment that many of a host's pages share at the same depth stays as it is; all others
become a wildcard, so ``/en/4819`` and ``/en/12`` are both ``/en/*``.  The templates of a
host form a tree.  Pages that a rule decides serve as labels.  Branches of one parent whose
shares of allowed pages do not differ are merged, and a template is rejected if its share,
smoothed by that of the branch above, is below one half.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COMMON_PAGES = 5
COMMON_SHARE = 0.01
PRIOR_PAGES = 4.0
DIFFERENT = 1.96
ALLOW_FROM = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, url.substr(scheme + 3, F.length(url))).otherwise("")
    head = F.regexp_extract(rest, "^[^?#]*", 0)
    host = F.substring_index(head, "/", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), head.substr(F.length(host) + 1, F.length(head))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules, such as ``example.org/es/``, that fits the host or a parent domain and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, start = rule.split("/", 1)
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _segments(path: str) -> Column:
    return F.filter(F.split(path, "/"), lambda segment: segment != "")


def _templates(pages: DataFrame) -> DataFrame:
    """``pages`` with the ``template`` of their path, which has as many segments as the path.

    At each depth a host has at most ``1 / COMMON_SHARE`` common segments, so they travel with the host.
    """
    pages = pages.withColumn("segments", _segments("path"))
    counts = pages.select("host", F.posexplode("segments").alias("depth", "segment")).groupBy("host", "depth", "segment").agg(F.count("*").alias("n"))
    totals = counts.groupBy("host", "depth").agg(F.sum("n").alias("total"))
    common = counts.where(F.col("n") >= COMMON_PAGES).join(totals, ["host", "depth"]).where(F.col("n") >= COMMON_SHARE * F.col("total"))
    levels = common.groupBy("host", "depth").agg(F.collect_list("segment").alias("names"))
    kept = levels.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("depth", "names"))).alias("kept"))
    steps = F.transform("segments", lambda s, i: F.when(F.array_contains(F.element_at("kept", i), s), s).otherwise("*"))
    template = F.concat_ws("", F.transform(steps, lambda s: F.concat(F.lit("/"), s)))
    return pages.join(kept, "host", "left").withColumn("template", template).drop("segments", "kept")


def _purities(pages: DataFrame) -> DataFrame:
    """Smoothed share of allowed pages per host and template, down the tree from the host.

    Every branch starts from its parent's share and moves towards that of its own listed
    pages, or of all siblings that do not differ from the others.  A branch without
    listed pages keeps its parent's share.
    """
    counts = pages.groupBy("host", "template").agg(F.count("allowed").alias("n"), F.coalesce(F.sum("allowed"), F.lit(0)).alias("good"))
    good, n = counts.agg(F.sum("good"), F.sum("n")).first()
    prior = ((good or 0) + 1) / ((n or 0) + 2)
    steps = counts.withColumn("steps", _segments("template"))
    steps = steps.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("steps"))))
    parent = F.slice("steps", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0)))
    steps = steps.withColumn("branch", F.xxhash64(F.slice("steps", F.lit(1), F.col("depth")))).withColumn("parent", F.xxhash64(parent)).drop("steps")

    # A parent has at most one branch for each common segment, and one for all others.
    siblings = Window.partitionBy("host", "depth", "parent")
    branches = steps.groupBy("host", "depth", "parent", "branch").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    branches = branches.withColumn("all_n", F.sum("n").over(siblings)).withColumn("all_good", F.sum("good").over(siblings))
    rest_n, rest_good = F.col("all_n") - F.col("n"), F.col("all_good") - F.col("good")
    share = F.try_divide("all_good", "all_n")
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), "n") + F.try_divide(F.lit(1), rest_n)))
    alike = F.abs(F.try_divide("good", "n") - F.try_divide(rest_good, rest_n)) <= DIFFERENT * spread  # null without pages to compare
    branches = branches.withColumn("alike", F.coalesce(alike, F.lit(False)))
    n, good = (F.when(F.col("alike"), F.sum(F.when(F.col("alike"), F.col(c))).over(siblings)).otherwise(F.col(c)) for c in ("n", "good"))
    branches = branches.select("host", "depth", "branch", n.alias("n"), good.alias("good"))

    down = steps.select("host", "template", "depth", "branch").join(branches, ["host", "depth", "branch"])
    down = down.groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("depth", "n", "good"))).alias("down"))
    purity = F.aggregate("down", F.lit(prior), lambda share, at: (at["good"] + PRIOR_PAGES * share) / (at["n"] + PRIOR_PAGES))
    return down.select("host", "template", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every page.

    ``rules`` maps a domain with a path start to ``allow`` or ``block``; the longest
    that fits decides.  Other pages are allowed if their template's ``purity`` is one
    half or more; templates without listed pages have the purity of the branch above, and
    hosts without any that of all listed pages.  A null URL, or one without ``://``, has an
    empty host and path and is judged the same way.  Repeated pages count and are returned
    as often as they occur.  Only ``page_id`` and ``url`` are read.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    listed = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruling = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruling = F.when(F.col("rule") == rule, verdict).otherwise(ruling)
    found = _templates(listed.withColumn("ruling", ruling).withColumn("allowed", (F.col("ruling") == "allow").cast("int"))).checkpoint()
    by_method = F.when(F.col("purity") >= ALLOW_FROM, "allow").otherwise("block")
    judged = found.join(_purities(found), ["host", "template"])
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruling", by_method).alias("verdict"), "template", "purity")
