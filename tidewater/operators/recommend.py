"""Matrix-factorisation recommendations with ``pyspark.ml`` ALS, and their evaluation.

The model is explicit-feedback ALS on centred ratings with rank 10, 10 iterations and regularisation
0.01 (``pyspark.ml`` defaults to 0.1). ALS shuffles factor blocks in every iteration; with a checkpoint
folder set it checkpoints the blocks so a lost executor does not replay the whole lineage.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import metrics
from tidewater.operators import ratings as R

log = logging.getLogger(__name__)

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.01
DEFAULT_SEED = 42
# Factor blocks per side: as many tasks can work on the users, or the items, at once.
FACTOR_BLOCKS = 10


def train_als(
    ratings: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = DEFAULT_SEED,
    blocks: int = FACTOR_BLOCKS,
) -> ALSModel:
    """Fit explicit ALS to ``user, item, rating``; the ratings stay cached only while fitting.

    Factors are seeded per block, so the same seed and ``blocks`` give the same model on any cluster.
    """
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        implicitPrefs=False,
        coldStartStrategy="nan",
        checkpointInterval=5,
    )
    cached = ratings.select("user", "item", "rating").persist()
    try:
        return als.fit(cached)
    finally:
        cached.unpersist()


def kept_model(model: ALSModel, path: str) -> ALSModel:
    """Save the model to the new folder ``path`` and return it as read from there, so that no use of it fits
    it again. ``ALSModel.load(path)`` serves later jobs."""
    model.write().save(path)
    return ALSModel.load(path)


# (rank, regularisation) of the models to choose from.
SETTINGS = ((10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1))


def compare_settings(ratings: DataFrame, held_out: Column, settings: Sequence[tuple[int, float]] = SETTINGS) -> DataFrame:
    """One row per setting, numbered from 1, with its errors: ``setting, rank, regularisation, trained, scored,
    train_rmse, heldout_rmse, chosen``.

    Each model is fitted to the ratings that are not ``held_out``. Held-out ratings are scored if their user
    and item occur among the others. The lowest held-out error is chosen, ties going to the lower setting.
    """
    split = ratings.select("user", "item", "rating", held_out.alias("held_out")).checkpoint()
    train = split.where("not held_out")
    users, items = (train.select(c).distinct() for c in ("user", "item"))
    known = split.join(users, "user", "left_semi").join(items, "item", "left_semi").checkpoint()
    rows = []
    for number, (rank, regularisation) in enumerate(settings, 1):
        model = train_als(train, rank=rank, reg_param=regularisation)
        error = F.pow(F.col("prediction").cast("double") - F.col("rating"), 2)
        found = {r["held_out"]: r for r in model.transform(known).groupBy("held_out").agg(F.count(error).alias("n"), F.sqrt(F.avg(error)).alias("rmse")).collect()}
        (trained, fit), (scored, miss) = ((found[h]["n"], found[h]["rmse"]) if h in found else (0, None) for h in (False, True))
        rows.append((number, rank, float(regularisation), trained, scored, fit, miss))
    best = min((r for r in rows if r[6] is not None), key=lambda r: (r[6], r[0]), default=rows[0])
    schema = "setting int, rank int, regularisation double, trained long, scored long, train_rmse double, heldout_rmse double, chosen boolean"
    return ratings.sparkSession.createDataFrame([(*r, r is best) for r in rows], schema)


def fold_in_users(model: ALSModel, ratings: DataFrame, k: int = 10, reg_param: float = REG_PARAM) -> DataFrame:
    """Features and ``k`` best items of users whom the model has not seen: ``id, features, recommended``.

    With the items' features left as they are, a user's features are the solution of the least-squares
    problem that fitting solves for each user in turn. Ratings of items unknown to the model are ignored, and
    users without others have no row.

    Ratings are first added up per user and item, so a user has at most as many rows as there are items. Every
    task holds the features of all items, which are a catalogue and don't grow with the ratings.
    """
    items = model.itemFactors.toPandas().sort_values("id")
    ids = items["id"].to_numpy("i8")
    rank = model.rank
    factors = np.array(items["features"].tolist(), "f8").reshape(len(ids), rank)

    def solve(own: pd.DataFrame) -> pd.DataFrame:
        at = np.searchsorted(ids, own["item"])
        held, n = factors[at], own["n"].to_numpy("f8")
        left = (held * n[:, None]).T @ held + reg_param * n.sum() * np.eye(rank)
        features = np.linalg.solve(left, held.T @ own["total"].to_numpy("f8"))
        best = np.argsort(-(factors @ features), kind="stable")[:k]
        return pd.DataFrame({"id": own["user"].iloc[:1], "features": [features.astype("f4")], "recommended": [ids[best]]})

    known = ratings.join(model.itemFactors.select(F.col("id").alias("item")), "item", "left_semi")
    summed = known.groupBy("user", "item").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return summed.groupBy("user").applyInPandas(solve, "id int, features array<float>, recommended array<int>")


def factor_table(model: ALSModel) -> DataFrame:
    """The fitted factors: ``kind`` ('user' or 'item'), ``id``, ``features`` (rank floats)."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items)


def predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score ``user, item`` pairs: the dot product of their factors as ``prediction``."""
    return model.transform(pairs.select("user", "item")).select("user", "item", "prediction")


def recommend_top_k(model: ALSModel, k: int = 10, titles: DataFrame | None = None) -> DataFrame:
    """Each trained user's ``k`` best items, rated ones included: ``user, rank, item, score[, title]``.

    ALS scores users against items block by block and keeps a bounded top-k per user, so the full
    user x item matrix is never materialised.
    """
    recs = model.recommendForAllUsers(k).select(
        "user", F.posexplode("recommendations").alias("pos", "rec")
    ).select(
        F.col("user").cast("int").alias("user"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").cast("int").alias("item"),
        F.col("rec.rating").alias("score"),
    )
    if titles is None:
        return recs
    return recs.join(titles.select(F.col("item_id"), "title"), recs["item"] == titles["item_id"], "left").select(
        "user", "rank", "item", "score", "title"
    )


def evaluate(ratings: DataFrame, model: ALSModel, k: int = 10) -> DataFrame:
    """One row: the rating summary, precision, MAP and NDCG of the model's top-``k`` lists against each
    user's relevant items (every user counted), and RMSE and R squared of its unclamped predictions
    over every valid rating."""
    summary = R.ratings_summary(ratings)
    pairs = R.join_recs_relevant(recommend_top_k(model, k), R.collect_relevant(ratings))
    ranking = metrics.ranking_metrics(pairs)
    distinct_pairs = ratings.select("user", "item").distinct()
    scored = R.join_predictions_labels(ratings, predict_pairs(model, distinct_pairs), "prediction")
    errors = scored.agg(metrics.rmse_expr().alias("rmse"), metrics.r_squared_expr().alias("r_squared"))
    return summary.crossJoin(ranking).crossJoin(errors)
