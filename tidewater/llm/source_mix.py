"""Mix documents of many sources to target weights.

Every source gets a target number of words. The words of all targets are cut into blocks of equal
length, and the blocks are dealt to the sources, and then to the shards of each source, by the
Sainte-Laguë rule: the next block goes to whoever has the highest quotient target / (2 * blocks + 1).
A shard lays its documents end to end in an order drawn from the seed and takes blocks from the start
of that line, going round again when its quota exceeds what it holds. So most documents are taken
whole, and reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share the sum of all sizes.
    A target stops at ``max_repeats`` times its source's size, and what is left over is shared again by
    weight. In ascending order of size to weight the sources that stop come first, so the common words
    per weight of the others is the highest level that any prefix of stopped sources leaves.

    The window runs over the table of sources, not over documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("ratio", F.col("most") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = ranked.withColumn("level", left / F.sum("weight").over(rest))
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))
    return level.withColumn("target", target).drop("weight", "most", "ratio", "level")


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Adds ``quota``: the ``seats`` of each group dealt to its parties by the Sainte-Laguë rule.

    Rounding each party's proportional share misses the number of seats by at most half the number of
    parties, which bounds how far any quota lies from that share. Only quotients inside that bound are
    ranked, about three per party, however many seats there are. Ties go to the smaller party, null last.
    """
    whole = Window.partitionBy(*group)
    share = F.try_divide(F.col(votes) * F.col(seats), F.sum(votes).over(whole))
    slack = F.ceil(F.try_divide(F.col("share") * F.count(F.lit(1)).over(whole), 2 * F.col(seats))) + 1
    ranked = (
        parties.withColumn("share", F.coalesce(share, F.lit(0.0)))
        .withColumn("slack", F.coalesce(slack, F.lit(0)).cast("long"))
        .withColumn("sure", F.greatest(F.lit(0), F.round("share") - F.col("slack")).cast("long"))
        .withColumn("open", F.col(seats) - F.sum("sure").over(whole))
    )
    may_take = F.round("share").cast("long") + F.col("slack")
    seat = F.when(F.col(votes) > 0, F.sequence(F.col("sure") + 1, F.greatest(F.col("sure") + 1, may_take)))
    columns = [*parties.columns, "sure", "open"]
    quotients = ranked.select(*columns, F.explode_outer(seat).alias("seat")).withColumn(
        "quotient", F.col(votes) / (2 * F.col("seat") - 1)
    )
    place = F.row_number().over(whole.orderBy(F.col("quotient").desc_nulls_last(), F.col(party).asc_nulls_last()))
    won = F.when(F.col("seat").isNotNull() & (F.col("place") <= F.col("open")), 1).otherwise(0)
    return (
        quotients.withColumn("place", place)
        .groupBy(*parties.columns, "sure")
        .agg(F.sum(won).alias("won"))
        .withColumn("quota", F.col("sure") + F.col("won"))
        .drop("sure", "won")
    )


def mix_sources(
    rows: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 16,
    shard_rows: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``rows`` has ``doc_id``, ``source`` and ``size`` (words). Returns its columns with ``source_size``,
    ``target`` (words, of the row's source) and ``taken`` (words of the row, repeats counted); an input
    column with one of these names is replaced. No row exceeds ``max_repeats`` times its size, and a
    source misses its target by less than two blocks per shard.

    Null sources are one source. A null size counts as 0, and such rows are kept with 0 taken. Rows that
    are equal in ``doc_id`` are separate rows in a tied order. An empty table gives an empty table.

    A source of any size is split into shards of about ``shard_rows`` rows, so no task holds a source.
    The quotas are written as tables, whose size tells Spark whether to broadcast them; while they are
    small, the rows are shuffled only once, to their shards.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "source-mix")
    keep = [c for c in rows.columns if c not in ("source_size", "target", "taken")]
    sized = rows.select(
        F.struct(*keep).alias("row"), "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("draw"),
    )
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows")),
        weights, max_repeats,
    )
    all_blocks = F.round(F.sum("target").over(Window.partitionBy("pool")) / block_words).cast("long")
    apportion(
        sources.withColumn("pool", F.lit(0)).withColumn("blocks", all_blocks), ["pool"], "source", "target", "blocks"
    ).select(
        F.col("source").alias("of"), "source_size", "target", F.col("quota").alias("source_quota"),
        F.ceil(F.col("n_rows") / shard_rows).cast("long").alias("n_shards"),
    ).write.parquet(f"{folder}/sources")
    quotas = spark.read.parquet(f"{folder}/sources")
    dealt = sized.join(quotas, sized.source.eqNullSafe(quotas.of)).withColumn("shard", F.pmod("draw", "n_shards"))
    apportion(
        dealt.groupBy("of", "shard", "source_quota").agg(F.sum("size").alias("shard_size")),
        ["of"], "shard", "shard_size", "source_quota",
    ).select(F.col("of").alias("shard_of"), F.col("shard").alias("shard_no"), "shard_size", "quota").write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    placed = dealt.join(shards, dealt.of.eqNullSafe(shards.shard_of) & (dealt.shard == shards.shard_no))
    line = Window.partitionBy("of", "shard").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    held = F.nullif(F.ceil(F.col("shard_size") / block_words), F.lit(0))
    quota = F.least(F.col("quota"), held * max_repeats)
    start = F.coalesce(F.sum("size").over(line), F.lit(0))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), quota % held * block_words - F.col("start")))
    taken = F.when(F.col("size") > 0, F.floor(quota / held) * F.col("size") + extra).otherwise(0)
    return (
        placed.withColumn("start", start)
        .withColumn("taken", taken.cast("long"))
        .select("row.*", "source_size", "target", "taken")
    )


def repeat_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with the columns it came with.

    Documents are never cut. Of the few that the mix takes in part, one per shard at most, that part becomes
    a whole copy if it is half of the document or more, and none otherwise. Documents of which nothing is
    taken, such as those without words, go.
    """
    packed = documents.select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), F.struct(*documents.columns).alias("document")
    )
    copies = F.expr("(2 * taken + size) div (2 * size)")
    mixed = mix_sources(packed, **settings).where("taken > 0").select("document", copies.cast("int").alias("copies"))
    return mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
