"""Ratings: parse ``user::item::rating`` lines, summarise them, and build the stand-in recommender.

Ratings are centred by subtracting 2.5 from the raw 1-to-5 value, so a centred rating above zero marks a
relevant item. Every valid line counts: repeated lines and re-ratings of a pair are separate ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.numbers import binary_label, clamp_unit, finite_double_or_null, int32_or_null
from tidewater.session import work_root

RATING_CENTRE = 2.5
FIELD_SEPARATOR = "::"


def _fields(value: Column) -> tuple[Column, Column]:
    stripped = F.regexp_replace(value, r"^\s+|\s+$", "")
    return stripped, F.split(stripped, FIELD_SEPARATOR, -1)


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every rating line with its parsed fields and ``reason``: null when it parses, else the first of
    'blank', 'too_few_fields', 'bad_user', 'bad_item', 'bad_rating'."""
    stripped, fields = _fields(F.col("value"))
    parsed = lines.select(
        "source_file",
        "line_no",
        "value",
        stripped.alias("_stripped"),
        F.size(fields).alias("_nfields"),
        int32_or_null(F.get(fields, 0)).alias("user"),
        int32_or_null(F.get(fields, 1)).alias("item"),
        finite_double_or_null(F.get(fields, 2)).alias("_raw"),
    )
    reason = (
        F.when(F.col("_stripped") == "", "blank")
        .when(F.col("_nfields") < 3, "too_few_fields")
        .when(F.col("user").isNull(), "bad_user")
        .when(F.col("item").isNull(), "bad_item")
        .when(F.col("_raw").isNull(), "bad_rating")
    )
    return parsed.select(
        "source_file",
        "line_no",
        "value",
        "user",
        "item",
        (F.col("_raw") - F.lit(RATING_CENTRE)).alias("rating"),
        reason.alias("reason"),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Valid ratings: ``source_file, line_no, user int, item int, rating double`` (centred)."""
    return classify_rating_lines(lines).where(F.col("reason").isNull()).select(
        "source_file", "line_no", "user", "item", "rating"
    )


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with the first reason: ``source_file, line_no, value, reason``."""
    return classify_rating_lines(lines).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "value", "reason"
    )


def ratings_summary(ratings: DataFrame) -> DataFrame:
    """Exact rating count and distinct users and items, in one aggregation."""
    return ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("item").alias("items"),
    )


def approx_ratings_summary(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rating count with HyperLogLog++ distinct user and item counts (relative error ``rsd``).

    Unlike the exact form, the sketches merge in constant memory per task, so no shuffle of distinct
    ids is needed however many users there are.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user", rsd).alias("approx_users"),
        F.approx_count_distinct("item", rsd).alias("approx_items"),
    )


def count_ratings_by_value(ratings: DataFrame) -> DataFrame:
    """Valid ratings per raw value (4 and 4.0 are one value)."""
    return ratings.groupBy((F.col("rating") + F.lit(RATING_CENTRE)).alias("raw_rating")).agg(
        F.count(F.lit(1)).alias("ratings")
    )


def binarize_ratings(ratings: DataFrame) -> DataFrame:
    """Each valid rating with ``label`` 1.0 when relevant (centred rating above zero), else 0.0."""
    return ratings.select("source_file", "line_no", "user", "item", binary_label(F.col("rating")).alias("label"))


def collect_relevant(ratings: DataFrame) -> DataFrame:
    """Per user, the ascending array of distinct relevant items; users with none keep an empty array.

    Grouping comes before filtering, which is what keeps those users. The set is bounded by the number
    of distinct items, and it is merged map-side before the shuffle.
    """
    return ratings.groupBy("user").agg(
        F.array_sort(F.collect_set(F.when(F.col("rating") > 0, F.col("item")))).alias("relevant")
    )


def extract_item_ids(ratings: DataFrame) -> DataFrame:
    """Per user, the items of its relevant ratings in (source_file, line_no) order, repeats kept."""
    records = F.collect_list(
        F.when(F.col("rating") > 0, F.struct("source_file", "line_no", "item"))
    )
    return ratings.groupBy("user").agg(
        F.transform(F.array_sort(records), lambda r: r["item"]).alias("items")
    )


def item_mean_scores(ratings: DataFrame) -> DataFrame:
    """Each item's mean centred rating over all its valid ratings: ``item, score``."""
    return ratings.groupBy("item").agg(F.avg("rating").alias("score"))


def score_by_item_mean(ratings: DataFrame) -> DataFrame:
    """The stand-in recommender: every distinct rated (user, item) pair scored by its item's mean.

    The per-item table has one row per item; AQE broadcasts it when its measured size is under the
    broadcast threshold and otherwise keeps a shuffle join (with skew splitting) on item.
    """
    pairs = ratings.select("user", "item").distinct()
    return pairs.join(item_mean_scores(ratings), "item").select("user", "item", "score")


def top_k_per_user(scores: DataFrame, k: int = 10, score_col: str = "score") -> DataFrame:
    """Each user's ``k`` highest-scoring items, best first, ties by item: ``user, rank, item, score``.

    ``row_number <= k`` is planned as a window group limit, applied before the shuffle as well as after
    it, so a user with very many items sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy("user").orderBy(F.col(score_col).desc(), F.col("item").asc())
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user", F.col("rank").cast("int").alias("rank"), "item", F.col(score_col).alias("score"))
    )


def ranked_lists(top: DataFrame) -> DataFrame:
    """Per user, the item array of a (user, rank, item) table in rank order: ``user, recs``."""
    return top.groupBy("user").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "item"))), lambda r: r["item"]).alias("recs")
    )


def join_recs_relevant(top: DataFrame, relevant: DataFrame) -> DataFrame:
    """Pair each user's ranked list with its relevant items (inner join on user).

    Both sides are aggregated by user, so the join reuses their hash partitioning without a new shuffle.
    """
    return ranked_lists(top).join(relevant, "user", "inner").select("user", "recs", "relevant")


def join_predictions_labels(
    ratings: DataFrame, predictions: DataFrame, prediction_col: str = "score", keys: Sequence[str] = ("user", "item")
) -> DataFrame:
    """Each valid rating once, with the prediction of its (user, item): ``..., prediction, label``.

    ``predictions`` holds one row per distinct ``keys``, so no rating is repeated. Predictions that are the
    same for all users are joined by item alone.
    """
    return ratings.join(predictions.select(*keys, F.col(prediction_col).alias("prediction")), list(keys)).select(
        "source_file", "line_no", "user", "item", "prediction", F.col("rating").alias("label")
    )


def clamp_scores(scores: DataFrame) -> DataFrame:
    """Scores with ``clamped`` = min(max(score, 0), 1); null stays null."""
    return scores.select("user", "item", "score", clamp_unit(F.col("score")).alias("clamped"))


def popular_titles(ratings: DataFrame, titles: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` catalogue titles with the most relevant ratings, ties by item id.

    Ratings are reduced to one row per item before the join, so only the per-item table meets the
    catalogue; the final top-n is a bounded take, not a global sort.
    """
    per_item = ratings.groupBy("item").agg(
        F.count_if(F.col("rating") > 0).alias("relevant_ratings"),
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.col("rating") + F.lit(RATING_CENTRE)).alias("mean_rating"),
    )
    joined = per_item.join(titles.select("item_id", "title"), per_item["item"] == titles["item_id"])
    top = joined.orderBy(F.col("relevant_ratings").desc(), F.col("item_id").asc()).limit(n)
    w = Window.orderBy(F.col("relevant_ratings").desc(), F.col("item_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "item_id",
        "title",
        "relevant_ratings",
        "ratings",
        "mean_rating",
    )


def related_items(ratings: DataFrame, titles: DataFrame, k: int = 10, items_per_slice: int = 500) -> DataFrame:
    """For every item, the ``k`` items that most of its users like too, ties by item id: ``item, rank,
    related_item, shared_users, title``.

    A user likes the items they rated above the centre, each once. Every two items of a user make a pair,
    and pairs are counted where they arise, before the shuffle. A user's items are cut into slices of about
    ``items_per_slice``, and each slice meets all of that user's items in a task of its own, so that a user
    with very many items is spread over the cluster.
    """
    work_root(ratings.sparkSession)
    liked = ratings.where(F.col("rating") > 0).select("user", "item").distinct().checkpoint()
    sizes = liked.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / items_per_slice).cast("int").alias("slices"))
    sliced = liked.join(sizes, "user")
    one = sliced.select("user", F.pmod(F.xxhash64("item"), "slices").cast("int").alias("slice"), "item")
    other = sliced.select("user", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("item").alias("related_item"))
    # Each pair is counted in one order and read in both.
    counted = (
        one.join(other, ["user", "slice"]).where(F.col("item") < F.col("related_item"))
        .groupBy("item", "related_item").agg(F.count(F.lit(1)).alias("shared_users"))
    )
    both = F.array(F.struct("item", "related_item"), F.struct(F.col("related_item").alias("item"), F.col("item").alias("related_item")))
    best = Window.partitionBy("item").orderBy(F.desc("shared_users"), "related_item")
    top = (
        counted.select(F.explode(both).alias("pair"), "shared_users").select("pair.*", "shared_users")
        .withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    )
    named = titles.select(F.col("item_id").alias("related_item"), "title")
    return top.join(named, "related_item", "left").select("item", "rank", "related_item", "shared_users", "title")


def rating_file_stats(lines: DataFrame) -> DataFrame:
    """Per rating file: lines, valid ratings, and rejected lines by first reason."""
    classified = classify_rating_lines(lines)
    reasons = ("blank", "too_few_fields", "bad_user", "bad_item", "bad_rating")
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons],
    )
