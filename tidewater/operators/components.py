"""Connected components over links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_work_dir
from tidewater.sources.sinks import write_format


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``name`` reachable from it, its own included.

    ``nodes`` has distinct ``node`` values with a ``name``; ``links`` has pairs ``a``, ``b`` of nodes.
    Each step draws a new random order of the nodes, merges every node into the first of itself and its
    neighbours, and keeps the links between the merged nodes. That removes a fixed share of the nodes of
    any component, chains included, so the number of steps grows with the logarithm of the largest one.
    Only nodes that still have links take part in a step. The merges are followed from the last step back
    to the first, so all steps together write little more than the first one.

    Every step is written as a table and read again. A checkpoint would hand on Spark's estimate of its size,
    which a join multiplies: after a dozen steps that number alone fills the driver's memory.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(table.schema).parquet(write_format(table, f"{folder}/{name}"))

    links = written(links.where("a != b").select("a", "b").distinct(), "links")
    merges: list[DataFrame] = []
    while not links.isEmpty():
        step = len(merges)
        both = links.union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64(F.lit(step), "b").alias("draw"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64(F.lit(step), "a").alias("draw"), F.col("a").alias("node"))
        into = both.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own)["node"].alias("root"))
        merges.append(written(into, f"merges-{step}"))
        one, two = merges[-1].toDF("one", "a_into"), merges[-1].toDF("two", "b_into")
        left = (
            links.join(one, F.col("a") == F.col("one")).join(two, F.col("b") == F.col("two"))
            .where("a_into != b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
            .distinct()
        )
        links = written(left, f"links-{step}")
    if not merges:
        return nodes.select("node", "name")
    merged = merges.pop()
    while merges:
        later = merged.toDF("merged", "later_root")
        followed = merges.pop().join(later, F.col("root") == F.col("merged"), "left")
        merged = written(followed.select("node", F.coalesce("later_root", "root").alias("root")), f"roots-{len(merges)}")
    named = merged.join(nodes, "node").select("node", "root", "name")
    least = named.groupBy("root").agg(F.min("name").alias("least"))
    linked = merged.join(least, "root").select(F.col("node").alias("linked"), "least")
    return nodes.join(linked, F.col("node") == F.col("linked"), "left").select(
        "node", F.when(F.col("linked").isNull(), F.col("name")).otherwise(F.col("least")).alias("name")
    )
