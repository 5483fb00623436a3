"""ALS recommender jobs over the landed ``rating_lines`` table."""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ratings as R
from tidewater.operators import recommend
from tidewater.plans.ratings import valid_ratings
from tidewater.session import new_work_dir, work_root
from tidewater.sources.landed import read_table

log = logging.getLogger(__name__)


def fitted_model(spark: SparkSession, root: str, seed: int = recommend.DEFAULT_SEED, model_dir: str | None = None) -> ALSModel:
    """The model kept in ``model_dir``; without one, a model is fitted to the valid ratings under ``root`` and
    kept in a new folder."""
    if model_dir:
        return ALSModel.load(model_dir)
    target = f"{new_work_dir(spark, 'recommender')}/model"
    log.info("keeping the fitted model in %s", target)
    return recommend.kept_model(recommend.train_als(valid_ratings(spark, root), seed=seed), target)


def als_factors(spark: SparkSession, root: str, seed: int = recommend.DEFAULT_SEED) -> DataFrame:
    """Fit the model, keep it and return its user and item factors."""
    return recommend.factor_table(fitted_model(spark, root, seed))


def als_pair_predictions(spark: SparkSession, root: str, seed: int = recommend.DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Score every distinct rated (user, item) pair with the kept model, or with a new one."""
    model = fitted_model(spark, root, seed, model_dir)
    return recommend.predict_pairs(model, valid_ratings(spark, root).select("user", "item").distinct())


def als_top10_with_titles(spark: SparkSession, root: str, seed: int = recommend.DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Each user's ten best items by the kept model, or by a new one, with catalogue titles."""
    return recommend.recommend_top_k(fitted_model(spark, root, seed, model_dir), 10, read_table(spark, root, "titles"))


def als_for_new_users(spark: SparkSession, root: str, new_users: str = "user % 10 = 0") -> DataFrame:
    """Recommend to users who came after the model was fitted, from their ratings and the kept model.

    The model is fitted to the ratings of all others and kept. Returns its features of users and items, and
    for every new user the features found without fitting again and the ten best items.
    """
    ratings = valid_ratings(spark, root)
    target = f"{new_work_dir(spark, 'recommender')}/model"
    model = recommend.kept_model(recommend.train_als(ratings.where(f"not ({new_users})")), target)
    fitted = recommend.factor_table(model).withColumn("recommended", F.lit(None).cast("array<int>"))
    new = recommend.fold_in_users(model, ratings.where(new_users))
    return fitted.unionByName(new.withColumn("kind", F.lit("new_user")))


def als_model_choice(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Compare four settings of the recommender by their error on a fifth of the ratings, which no model saw,
    and keep the best setting's model, fitted again to all ratings, in ``model`` under ``out_dir``."""
    base = out_dir or new_work_dir(spark, "recommender-choice")
    work_root(spark)
    ratings = valid_ratings(spark, root).checkpoint()
    compared = recommend.compare_settings(ratings, (F.col("user").cast("long") + F.col("item")) % 5 == 0)
    chosen = compared.where("chosen").first()
    recommend.train_als(ratings, rank=chosen["rank"], reg_param=chosen["regularisation"]).write().save(f"{base}/model")
    return compared


def als_evaluation(spark: SparkSession, root: str, seed: int = recommend.DEFAULT_SEED, quarantine_dir: str | None = None) -> DataFrame:
    """The whole recommender job: set aside unparseable lines, summarise, train once, recommend ten per
    user and report the ranking and error metrics in one row."""
    lines = read_table(spark, root, "rating_lines")
    target = quarantine_dir or f"{new_work_dir(spark, 'ratings-quarantine')}/lines"
    R.quarantine_rating_lines(lines).write.mode("errorifexists").parquet(target)
    # The parsed ratings feed the summary, training, the relevant sets and the scored pairs; writing
    # them once to the checkpoint folder cuts the lineage so none of those re-reads the raw lines.
    valid = R.parse_ratings(lines).checkpoint()
    summary = R.ratings_summary(valid).first()
    log.info("ratings=%d users=%d items=%d", summary["ratings"], summary["users"], summary["items"])
    model = recommend.train_als(valid, seed=seed)
    return recommend.evaluate(valid, model).select(
        F.lit(summary["ratings"]).cast("bigint").alias("ratings"),
        F.lit(summary["users"]).cast("bigint").alias("users"),
        F.lit(summary["items"]).cast("bigint").alias("items"),
        "precision_at_1", "precision_at_3", "precision_at_5", "map", "ndcg_at_1", "ndcg_at_3", "ndcg_at_5", "rmse", "r_squared",
    )
