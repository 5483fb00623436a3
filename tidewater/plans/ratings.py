"""Ratings jobs over the landed ``rating_lines`` table, and the stand-in recommender's evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import metrics, ratings
from tidewater.session import new_work_dir, work_root
from tidewater.sources.landed import read_table


def valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The parsed, centred ratings of the landed rating lines."""
    return ratings.parse_ratings(read_table(spark, root, "rating_lines"))


def parse_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed, centred ratings; lines that do not parse are left out."""
    return valid_ratings(spark, root)


def rejected_rating_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the rating lines that do not parse, with the first reason, to a quarantine folder and
    return them."""
    target = out_dir or f"{new_work_dir(spark, 'ratings-quarantine')}/lines"
    ratings.quarantine_rating_lines(read_table(spark, root, "rating_lines")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def summarise_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating count with exact distinct users and items."""
    return ratings.ratings_summary(valid_ratings(spark, root))


def summarise_ratings_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rating count with approximate distinct users and items."""
    return ratings.approx_ratings_summary(valid_ratings(spark, root))


def ratings_per_value(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings per raw rating value."""
    return ratings.count_ratings_by_value(valid_ratings(spark, root))


def relevance_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every valid rating with a binary relevance label."""
    return ratings.binarize_ratings(valid_ratings(spark, root))


def relevant_items(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ascending array of relevant items, empty when none."""
    return ratings.collect_relevant(valid_ratings(spark, root))


def relevant_item_ids_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Each user's relevant items in (file, line) order, repeats kept."""
    return ratings.extract_item_ids(valid_ratings(spark, root))


def item_mean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every rated (user, item) pair scored by the item's mean centred rating."""
    return ratings.score_by_item_mean(valid_ratings(spark, root))


def clamped_item_mean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Item-mean scores with their values clipped into [0, 1]."""
    return ratings.clamp_scores(item_mean_scores(spark, root))


def top10_item_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ten best items by item-mean score."""
    return ratings.top_k_per_user(item_mean_scores(spark, root), 10)


def _parsed_once(spark: SparkSession, root: str) -> DataFrame:
    """The valid ratings written once to the checkpoint folder: the metric jobs read them several
    times (pairs, item means, relevant sets), and the cut keeps each read from re-parsing the lines."""
    work_root(spark)
    return valid_ratings(spark, root).checkpoint()


def _recs_and_relevant(spark: SparkSession, root: str) -> DataFrame:
    valid = _parsed_once(spark, root)
    top = ratings.top_k_per_user(ratings.score_by_item_mean(valid), 10)
    return ratings.join_recs_relevant(top, ratings.collect_relevant(valid))


def recs_with_relevant(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top-ten list from the item-mean scores paired with its relevant items."""
    return _recs_and_relevant(spark, root)


def item_mean_precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Mean precision at 1, 3 and 5 of the item-mean top-ten lists."""
    return metrics.precision_at_k(_recs_and_relevant(spark, root))


def item_mean_average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Mean average precision of the item-mean top-ten lists."""
    return metrics.mean_average_precision(_recs_and_relevant(spark, root))


def item_mean_ndcg_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Mean NDCG at 1, 3 and 5 of the item-mean top-ten lists."""
    return metrics.ndcg_at_k(_recs_and_relevant(spark, root))


def _predictions_and_labels(spark: SparkSession, root: str) -> DataFrame:
    valid = _parsed_once(spark, root)
    return ratings.join_predictions_labels(valid, ratings.item_mean_scores(valid), keys=["item"])


def item_mean_predictions_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every valid rating with the item-mean prediction for its pair."""
    return _predictions_and_labels(spark, root)


def item_mean_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error of the item-mean predictions."""
    return metrics.rmse(_predictions_and_labels(spark, root))


def item_mean_r_squared(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of determination of the item-mean predictions."""
    return metrics.r_squared(_predictions_and_labels(spark, root))


def related_titles(spark: SparkSession, root: str) -> DataFrame:
    """For every liked item, the ten other items that most of the same users like, with their titles."""
    return ratings.related_items(valid_ratings(spark, root), read_table(spark, root, "titles"))


def most_relevant_titles(spark: SparkSession, root: str) -> DataFrame:
    """The twenty catalogue titles with the most relevant ratings."""
    return ratings.popular_titles(valid_ratings(spark, root), read_table(spark, root, "titles"), 20)


def rating_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landed rating file: lines, valid ratings and rejected lines by reason."""
    return ratings.rating_file_stats(read_table(spark, root, "rating_lines"))


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for these jobs.
VALID_RATINGS_SQL = r"""
WITH stripped AS (
    SELECT source_file, line_no, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS s
    FROM rating_lines
), fields AS (
    SELECT *, string_split(s, '::') AS f FROM stripped
), typed AS (
    SELECT source_file, line_no, value, s, len(f) AS n,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS "user",
        CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS item,
        CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(f[3] AS DOUBLE) END AS raw
    FROM fields
), classified AS (
    SELECT *, CASE WHEN s = '' THEN 'blank' WHEN n < 3 THEN 'too_few_fields' WHEN "user" IS NULL THEN 'bad_user'
                   WHEN item IS NULL THEN 'bad_item' WHEN raw IS NULL THEN 'bad_rating' END AS reason
    FROM typed
), valid AS (
    SELECT source_file, line_no, "user", item, raw - 2.5 AS rating FROM classified WHERE reason IS NULL
), item_scores AS (
    SELECT item, avg(rating) AS score FROM valid GROUP BY item
), scores AS (
    SELECT p."user", p.item, s.score FROM (SELECT DISTINCT "user", item FROM valid) p JOIN item_scores s USING (item)
), top10 AS (
    SELECT "user", CAST(rank AS INTEGER) AS rank, item, score FROM (
        SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item ASC) AS rank FROM scores
    ) WHERE rank <= 10
), relevant AS (
    SELECT "user", list_sort(coalesce(list_distinct(list(item) FILTER (WHERE rating > 0)), [])) AS relevant
    FROM valid GROUP BY "user"
), pairs AS (
    SELECT r."user", r.recs, v.relevant FROM (
        SELECT "user", list(item ORDER BY rank) AS recs FROM top10 GROUP BY "user"
    ) r JOIN relevant v USING ("user")
), per_user AS (
    SELECT "user", recs, relevant, len(relevant) AS nrel,
        list_transform(range(1, 11), lambda i: CASE WHEN i <= len(recs) AND list_contains(relevant, recs[i]) THEN 1 ELSE 0 END) AS hits
    FROM pairs
), predictions AS (
    SELECT v.source_file, v.line_no, v."user", v.item, s.score AS prediction, v.rating AS label
    FROM valid v JOIN scores s USING ("user", item)
)
"""

PARSE_RATINGS_SQL = VALID_RATINGS_SQL + 'SELECT source_file, line_no, "user", item, rating FROM valid'
QUARANTINE_RATING_LINES_SQL = VALID_RATINGS_SQL + "SELECT source_file, line_no, value, reason FROM classified WHERE reason IS NOT NULL"
RATINGS_SUMMARY_SQL = VALID_RATINGS_SQL + 'SELECT count(*) AS ratings, count(DISTINCT "user") AS users, count(DISTINCT item) AS items FROM valid'
RATINGS_BY_VALUE_SQL = VALID_RATINGS_SQL + "SELECT rating + 2.5 AS raw_rating, count(*) AS ratings FROM valid GROUP BY 1"
BINARIZED_RATINGS_SQL = VALID_RATINGS_SQL + (
    'SELECT source_file, line_no, "user", item, CASE WHEN rating > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label FROM valid'
)
RELEVANT_ITEMS_SQL = VALID_RATINGS_SQL + 'SELECT "user", relevant FROM relevant'
RELEVANT_ITEMS_IN_ORDER_SQL = VALID_RATINGS_SQL + (
    'SELECT "user", coalesce(list(item ORDER BY source_file, line_no) FILTER (WHERE rating > 0), []) AS items '
    'FROM valid GROUP BY "user"'
)
ITEM_MEAN_SCORES_SQL = VALID_RATINGS_SQL + 'SELECT "user", item, score FROM scores'
CLAMPED_SCORES_SQL = VALID_RATINGS_SQL + 'SELECT "user", item, score, least(greatest(score, 0.0), 1.0) AS clamped FROM scores'
TOP10_SQL = VALID_RATINGS_SQL + 'SELECT "user", rank, item, score FROM top10'
RECS_WITH_RELEVANT_SQL = VALID_RATINGS_SQL + 'SELECT "user", recs, relevant FROM pairs'
PRECISION_AT_K_SQL = VALID_RATINGS_SQL + """
SELECT k, avg(list_sum(hits[1:k]) / k) AS precision
FROM per_user, (SELECT unnest([1, 3, 5]) AS k) ks GROUP BY k
"""
MEAN_AVERAGE_PRECISION_SQL = VALID_RATINGS_SQL + """
SELECT avg(CASE WHEN nrel = 0 THEN 0.0 ELSE list_sum(list_transform(range(1, 11),
    lambda i: CASE WHEN hits[i] = 1 THEN list_sum(hits[1:i]) / i ELSE 0.0 END)) / nrel END) AS map
FROM per_user
"""
NDCG_AT_K_SQL = VALID_RATINGS_SQL + """
SELECT k, avg(CASE WHEN nrel = 0 THEN 0.0 ELSE
    list_sum(list_transform(range(1, k + 1), lambda i: hits[i] / log2(i + 1)))
    / list_sum(list_transform(range(1, least(k, nrel) + 1), lambda i: 1.0 / log2(i + 1))) END) AS ndcg
FROM per_user, (SELECT unnest([1, 3, 5]) AS k) ks GROUP BY k
"""
PREDICTIONS_WITH_LABELS_SQL = VALID_RATINGS_SQL + "SELECT * FROM predictions"
RMSE_SQL = VALID_RATINGS_SQL + "SELECT sqrt(avg((prediction - label) ^ 2)) AS rmse FROM predictions"
R_SQUARED_SQL = VALID_RATINGS_SQL + """
SELECT 1 - sum((prediction - label) ^ 2) / nullif(sum((label - m) ^ 2), 0) AS r_squared
FROM predictions, (SELECT avg(label) AS m FROM predictions)
"""
POPULAR_TITLES_SQL = VALID_RATINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY relevant_ratings DESC, item_id) AS INTEGER) AS rank, * FROM (
    SELECT t.item_id, t.title, count(*) FILTER (WHERE v.rating > 0) AS relevant_ratings, count(*) AS ratings,
           avg(v.rating + 2.5) AS mean_rating
    FROM valid v JOIN titles t ON v.item = t.item_id GROUP BY t.item_id, t.title
) ORDER BY relevant_ratings DESC, item_id LIMIT 20
"""
RATING_FILE_STATS_SQL = VALID_RATINGS_SQL + """
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
    count(*) FILTER (WHERE reason = 'blank') AS blank, count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
    count(*) FILTER (WHERE reason = 'bad_user') AS bad_user, count(*) FILTER (WHERE reason = 'bad_item') AS bad_item,
    count(*) FILTER (WHERE reason = 'bad_rating') AS bad_rating
FROM classified GROUP BY source_file
"""
RELATED_TITLES_SQL = VALID_RATINGS_SQL + """
, liked AS (
    SELECT DISTINCT "user", item FROM valid WHERE rating > 0
), shared AS (
    SELECT a.item, b.item AS related_item, count(*) AS shared_users
    FROM liked a JOIN liked b ON a."user" = b."user" AND a.item <> b.item GROUP BY ALL
)
SELECT s.item, CAST(s.rank AS INTEGER) AS rank, s.related_item, s.shared_users, t.title FROM (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY shared_users DESC, related_item) AS rank FROM shared
) s LEFT JOIN titles t ON t.item_id = s.related_item WHERE s.rank <= 10
"""
