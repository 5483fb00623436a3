"""Judge URLs by path templates learned from URLs whose verdict is known.

The paths of each host form a tree of segments. Segments that vary, such as numbers and names that few
URLs share, become wildcards. Branches whose URLs are spread and judged like those of their siblings are
merged into one. Each template that is left has a purity, the share of its judged URLs that are blocked,
smoothed towards that of its host and all hosts, and templates that are blocked too often are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct of the longest rule that fits (``rule``, as host and path, and ``verdict``), or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    ]
    return F.coalesce(*fits)


def segments(path: Column) -> Column:
    """All segments of the path with varying parts as wildcards; slashes at the end don't count.

    Numbers, long hexadecimal names and anything with three or more digits become ``*``, and a file
    ending is kept.
    """

    def general(part: Column) -> Column:
        stem = F.regexp_extract(part, r"(?s)^(.*?)(\.[A-Za-z]{1,5})?$", 1)
        ending = F.regexp_extract(part, r"(?s)^(.*?)(\.[A-Za-z]{1,5})?$", 2)
        varies = stem.rlike(r"^[0-9]+$|^[0-9a-fA-F-]{16,}$|[0-9].*[0-9].*[0-9]")
        return F.when(varies, F.concat(F.lit("*"), ending)).otherwise(part)

    parts = F.split(F.regexp_replace(path, r"/+\z", ""), "/", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), general)


def judge_by_templates(
    urls: DataFrame, rare: int = 5, confidence: float = 0.05, prior: float = 2.0, reject: float = 0.5
) -> DataFrame:
    """Adds ``template`` and ``purity``, the smoothed share of blocked URLs, and ``judged``: ``block``
    where the purity is ``reject`` or more, else ``allow``.

    ``urls`` has ``host``, ``path`` and ``known`` (``block``, ``allow``, or null to learn nothing from it);
    its other columns are kept, and those with a name of the result are replaced. An empty host is a host.

    * A segment that fewer than ``rare`` URLs share under its parent becomes ``*``. Where no branch is shared by
      that many, all further segments are one ``*``, so the tree grows as deep as the URLs have a common form.
    * A branch merges with its siblings unless the share of its URLs that go on below it, or the share of
      its judged URLs that are blocked, differs from theirs by more than chance allows at ``confidence``
      (Hoeffding's bound, as for merging states of automata).
    * ``prior`` is the weight, in URLs, of the host's purity for a template and of all hosts' for a host.

    Each branch is held against the sum of its siblings, never against each one, and all that is joined
    back to the URLs are counts per branch, so one host may own any share of the rows.
    """
    kept = [c for c in urls.columns if c not in ("template", "purity", "judged")]
    n_blocked = F.sum(F.when(F.col("known") == "block", 1).otherwise(0)).alias("blocked")
    n_known = F.sum(F.when(F.col("known").isNotNull(), 1).otherwise(0)).alias("judged_urls")
    rows = urls.select(
        F.struct(*kept).alias("row"), "host", "known", segments(F.coalesce("path", F.lit(""))).alias("segments")
    )
    # One row per distinct generalised path: from here on the work follows these, not the URLs.
    tree = rows.groupBy("host", "segments").agg(F.count(F.lit(1)).alias("n"), n_blocked, n_known).checkpoint()
    names, grows = [], True
    while grows:
        level, parent = len(names), ["host", *names]
        branch, goes_on = f"t{level + 1}", F.size("segments") > level + 1
        tree = tree.withColumn(branch, F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        branches = tree.groupBy(*parent, branch).agg(
            F.sum("n").alias("b_n"), F.sum(F.when(goes_on, F.col("n")).otherwise(0)).alias("b_on"),
            F.sum("blocked").alias("b_blocked"), F.sum("judged_urls").alias("b_judged"),
        )
        sums = branches.groupBy(*parent).agg(*(F.sum(c).alias(c.replace("b_", "p_")) for c in ("b_n", "b_on", "b_blocked", "b_judged")))

        def differs(part: str, whole: str) -> Column:
            one, all_ = F.col(f"b_{whole}"), F.col(f"p_{whole}")
            others = all_ - one
            gap = F.abs(F.col(f"b_{part}") / one - (F.col(f"p_{part}") - F.col(f"b_{part}")) / others)
            chance = F.sqrt(F.log(F.lit(2 / confidence)) / 2) * (1 / F.sqrt(one) + 1 / F.sqrt(others))
            return F.when((one > 0) & (others > 0), gap > chance).otherwise(False)

        own = (F.col(branch) == "") | (F.col("b_n") >= rare) & (differs("on", "n") | differs("blocked", "judged"))
        merged = branches.join(sums, parent).select(
            *(F.col(c).alias(f"of_{c}") for c in (*parent, branch)), F.when(own, F.col(branch)).otherwise("*").alias("as")
        )
        same = [F.col(c) == F.col(f"of_{c}") for c in (*parent, branch)]
        tree = tree.join(merged, same).select(*(c for c in tree.columns if c != branch), F.col("as").alias(branch)).checkpoint()
        names.append(branch)
        grows = not tree.where(goes_on).groupBy("host", *names).agg(F.sum("n").alias("n")).where(F.col("n") >= rare).isEmpty()
    tree = tree.withColumn("rest", F.when(F.size("segments") > len(names), "*").otherwise(""))
    names.append("rest")
    of_template = tree.groupBy("host", *names).agg(F.sum("blocked").alias("blocked"), F.sum("judged_urls").alias("judged_urls"))
    of_host = tree.groupBy("host").agg(F.sum("blocked").alias("h_blocked"), F.sum("judged_urls").alias("h_judged"))
    of_all = tree.agg(((F.sum("blocked") + prior / 2) / (F.sum("judged_urls") + prior)).alias("share")).first()["share"]
    host_purity = (F.col("h_blocked") + prior * F.lit(of_all if of_all is not None else 0.5)) / (F.col("h_judged") + prior)
    purity = of_template.join(of_host, "host").select(
        "host", *names, ((F.col("blocked") + prior * host_purity) / (F.col("judged_urls") + prior)).alias("purity")
    )
    decided = tree.join(purity, ["host", *names]).select(
        F.col("host").alias("of_host"), F.col("segments").alias("of_segments"),
        F.concat(F.col("host"), *(F.when(F.col(t) != "", F.concat(F.lit("/"), t)).otherwise("") for t in names)).alias("template"),
        "purity",
    )
    match = [F.col(c) == F.col(f"of_{c}") for c in ("host", "segments")]
    return rows.join(decided, match).select(
        "row.*", "template", "purity", F.when(F.col("purity") >= reject, "block").otherwise("allow").alias("judged")
    )
