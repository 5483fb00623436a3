"""Rating parsing, the stand-in recommender and the metric formulas, on small built inputs."""

import math

import pytest
from pyspark.sql import functions as F

from tidewater.operators import metrics, ratings, recommend


def lines(spark, values):
    return spark.createDataFrame([("r.dat", i + 1, v) for i, v in enumerate(values)], "source_file string, line_no long, value string")


def test_parse_and_quarantine_reasons(spark):
    # Made-up rating lines for the test, most deliberately malformed.
    values = [
        " 1::2::4 ",
        "3::4::3.5::1790000000",
        "",
        "   ",
        "5::6",
        "5:6:4",
        "x::6::4",
        "5::99999999999::4",
        "5::6::NaN",
        "5::6::",
        "+7::-8::2.5",
    ]
    classified = {r["line_no"]: r for r in ratings.classify_rating_lines(lines(spark, values)).collect()}
    reasons = [classified[i + 1]["reason"] for i in range(len(values))]
    assert reasons == [None, None, "blank", "blank", "too_few_fields", "too_few_fields", "bad_user", "bad_item", "bad_rating", "bad_rating", None]
    assert classified[1]["rating"] == 1.5 and classified[2]["rating"] == 1.0
    assert (classified[11]["user"], classified[11]["item"], classified[11]["rating"]) == (7, -8, 0.0)


def test_binarize_and_clamp(spark):
    df = spark.createDataFrame([("f", 1, 1, 1, 0.0), ("f", 2, 1, 2, 0.1)], "source_file string, line_no long, user int, item int, rating double")
    assert [r["label"] for r in ratings.binarize_ratings(df).orderBy("line_no").collect()] == [0.0, 1.0]
    scores = spark.createDataFrame([(1, 1, -0.2), (1, 2, 0.4), (1, 3, 1.7), (1, 4, None)], "user int, item int, score double")
    assert [r["clamped"] for r in ratings.clamp_scores(scores).orderBy("item").collect()] == [0.0, 0.4, 1.0, None]


def test_collect_relevant_keeps_users_with_nothing_relevant(spark):
    df = spark.createDataFrame(
        [("f", 1, 1, 5, 1.0), ("f", 2, 1, 3, 2.0), ("f", 3, 1, 5, 1.5), ("f", 4, 2, 7, -1.0)],
        "source_file string, line_no long, user int, item int, rating double",
    )
    got = {r["user"]: r["relevant"] for r in ratings.collect_relevant(df).collect()}
    assert got == {1: [3, 5], 2: []}
    items = {r["user"]: r["items"] for r in ratings.extract_item_ids(df).collect()}
    assert items == {1: [5, 3, 5], 2: []}


def test_top_k_ties_by_item_and_ranks_from_one(spark):
    scores = spark.createDataFrame([(1, i, 1.0 if i < 5 else 0.5) for i in range(1, 15)], "user int, item int, score double")
    top = ratings.top_k_per_user(scores, 10).orderBy("rank").collect()
    assert [r["item"] for r in top] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert [r["rank"] for r in top] == list(range(1, 11))


RANKED = [([1, 2, 3, 4, 5], [1, 3, 9]), ([4, 5], [5]), ([7, 8, 9], []), ([1, 2, 3], [6])]


def pairs(spark):
    return spark.createDataFrame([(i, r, rel) for i, (r, rel) in enumerate(RANKED)], "user int, recs array<int>, relevant array<int>")


def test_precision_ndcg_map_on_known_lists(spark):
    p = {r["k"]: r["precision"] for r in metrics.precision_at_k(pairs(spark)).collect()}
    assert p[1] == pytest.approx(0.25) and p[3] == pytest.approx(0.25) and p[5] == pytest.approx(0.15)
    n = {r["k"]: r["ndcg"] for r in metrics.ndcg_at_k(pairs(spark)).collect()}
    assert n[1] == pytest.approx(0.25) and n[3] == pytest.approx(0.333712, abs=1e-6) and n[5] == pytest.approx(0.333712, abs=1e-6)
    assert metrics.mean_average_precision(pairs(spark)).first()["map"] == pytest.approx(0.263889, abs=1e-6)


def test_metrics_agree_with_spark_ranking_evaluator(spark):
    from pyspark.ml.evaluation import RankingEvaluator

    df = spark.createDataFrame(
        [([float(x) for x in r], [float(x) for x in rel]) for r, rel in RANKED], "prediction array<double>, label array<double>"
    )
    ev = RankingEvaluator(predictionCol="prediction", labelCol="label")
    assert metrics.mean_average_precision(pairs(spark)).first()["map"] == pytest.approx(ev.evaluate(df, {ev.metricName: "meanAveragePrecision"}))
    for k in (1, 3, 5):
        ndcg = {r["k"]: r["ndcg"] for r in metrics.ndcg_at_k(pairs(spark)).collect()}[k]
        assert ndcg == pytest.approx(ev.evaluate(df, {ev.metricName: "ndcgAtK", ev.k: k}))


def test_rmse_and_r_squared(spark):
    df = spark.createDataFrame([(1.0, 1.5), (-0.5, -1.5), (2.0, 2.5), (0.0, 0.5)], "prediction double, label double")
    assert metrics.rmse(df).first()["rmse"] == pytest.approx(0.661438, abs=1e-6)
    assert metrics.r_squared(df).first()["r_squared"] == pytest.approx(0.8)
    flat = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "prediction double, label double")
    assert metrics.r_squared(flat).first()["r_squared"] is None
    assert math.isfinite(metrics.rmse(flat).first()["rmse"])


def test_score_table_scores_each_pair_by_item_mean_and_predictions_count_each_rating_once(spark):
    df = spark.createDataFrame(
        [("f", 1, 1, 5, 1.0), ("f", 2, 1, 5, 2.0), ("f", 3, 2, 5, 0.0), ("f", 4, 2, 6, -1.0)],
        "source_file string, line_no long, user int, item int, rating double",
    )
    scores = {(r["user"], r["item"]): r["score"] for r in ratings.score_by_item_mean(df).collect()}
    assert scores == {(1, 5): 1.0, (2, 5): 1.0, (2, 6): -1.0}
    joined = ratings.join_predictions_labels(df, ratings.score_by_item_mean(df))
    assert joined.count() == 4
    assert joined.where(F.col("line_no") == 2).first()["prediction"] == 1.0


def test_als_fits_scores_and_recommends(spark):
    import random

    from tidewater.operators import recommend

    rng = random.Random(3)
    rows = []
    for u in range(30):
        for i in range(20):
            if rng.random() < 0.5:
                # Made-up ratings for the test: users prefer items of their own parity.
                rows.append(("f", len(rows) + 1, u, i, 2.0 if (u + i) % 2 == 0 else -2.0))
    df = spark.createDataFrame(rows, "source_file string, line_no long, user int, item int, rating double")
    model = recommend.train_als(df, seed=7)
    factors = recommend.factor_table(model)
    assert factors.where(F.size("features") != 10).count() == 0
    scored = ratings.join_predictions_labels(df, recommend.predict_pairs(model, df.select("user", "item").distinct()), "prediction")
    err = metrics.rmse(scored).first()["rmse"]
    spread = df.agg(F.stddev_pop("rating")).first()[0]
    assert err < spread
    top = recommend.recommend_top_k(model, 5)
    assert top.groupBy("user").agg(F.max("rank").alias("m"), F.count("*").alias("n")).where("m != 5 OR n != 5").count() == 0
    evaluation = recommend.evaluate(df, model, 5).first()
    assert 0 <= evaluation["precision_at_1"] <= 1 and evaluation["r_squared"] > 0


def test_related_items_equal_brute_force_with_a_user_who_likes_thousands(spark):
    import random
    from collections import Counter

    draw = random.Random(3)
    liked = {user: {draw.randrange(3000) for _ in range(8)} for user in range(300)} | {300: set(range(1500)), 301: set()}
    rows = [("f", i, user, item, 1.0) for user, items in liked.items() for i, item in enumerate(items)]
    rows += rows[:50] + [("f", 0, 5, 9999, -1.0), ("f", 0, 6, 9999, 0.0)]
    table = spark.createDataFrame(rows, "source_file string, line_no long, user int, item int, rating double")
    titles = spark.createDataFrame([(1, "One"), (2, "Two")], "item_id long, title string")
    got = {}
    for r in ratings.related_items(table, titles, items_per_slice=100).collect():
        got.setdefault(r["item"], []).append((r["rank"], r["related_item"], r["shared_users"], r["title"]))
    shared = {}
    for items in liked.values():
        for a in items:
            shared.setdefault(a, Counter()).update(b for b in items if b != a)
    names = {1: "One", 2: "Two"}
    for item, counts in shared.items():
        best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
        assert sorted(got.pop(item, [])) == [(i + 1, other, n, names.get(other)) for i, (other, n) in enumerate(best)]
    assert not got


def test_the_best_setting_is_chosen_on_ratings_no_model_saw(spark, tmp_path):
    from pyspark.ml.recommendation import ALSModel

    rows = [(u, i, float((u % 3) * (i % 4)) - 2) for u in range(30) for i in range(20) if (u * i) % 7] + [(99, 1, 1.0)]
    table = spark.createDataFrame(rows, "user int, item int, rating double")
    held_out = (F.col("user") + F.col("item")) % 5 == 0
    settings = recommend.compare_settings(table, held_out, [(1, 10.0), (3, 0.01), (3, 0.01)]).orderBy("setting").collect()
    outside = [r for r in rows if (r[0] + r[1]) % 5 == 0]
    assert {(r["trained"], r["scored"]) for r in settings} == {(len(rows) - len(outside), len(outside) - 1)}
    assert [r["chosen"] for r in settings] == [False, True, False]
    assert settings[1]["heldout_rmse"] == settings[2]["heldout_rmse"] < settings[0]["heldout_rmse"]
    model = recommend.train_als(table, rank=2)
    kept = recommend.kept_model(model, f"{tmp_path}/model")
    assert sorted(map(str, ALSModel.load(f"{tmp_path}/model").userFactors.collect())) == sorted(map(str, model.userFactors.collect()))
    assert kept.rank == 2


def test_features_of_new_users_solve_the_least_squares_problem(spark):
    import numpy as np

    rows = [(u, i, float((u * i) % 5) - 2) for u in range(20) for i in range(15) if (u + i) % 3]
    model = recommend.train_als(spark.createDataFrame(rows, "user int, item int, rating double"), rank=3)
    new = [(99, i, 1.5 - i % 4) for i in range(6)] + [(99, 2, -1.0), (99, 777, 2.0), (98, 777, 1.0)]
    got = recommend.fold_in_users(model, spark.createDataFrame(new, "user int, item int, rating double"), k=4).collect()
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    held = np.array([items[i] for _, i, _ in new[:7]])
    x = np.linalg.solve(held.T @ held + 0.01 * 7 * np.eye(3), held.T @ np.array([r for _, _, r in new[:7]]))
    assert [r["id"] for r in got] == [99] and got[0]["features"] == pytest.approx(x, abs=1e-5)
    assert got[0]["recommended"] == sorted(items, key=lambda i: -items[i] @ x)[:4]
