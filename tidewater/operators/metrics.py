"""Ranking and error metrics as column expressions over per-user arrays and prediction tables.

Ranking metrics take one row per user with ``recs`` (ranked items) and ``relevant`` (the relevant set)
and average over users; a user with no relevant item scores 0 and still counts. Higher-order array
functions evaluate each user's list inside the JVM, and the mean is a single global aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hit(i: Column) -> Column:
    return F.array_contains(F.col("relevant"), F.try_element_at(F.col("recs"), i))


def precision_expr(k: int) -> Column:
    """Hits among the first ``k`` ranks divided by ``k``, even when the list is shorter."""
    top = F.slice(F.col("recs"), 1, k)
    return F.size(F.filter(top, lambda x: F.array_contains(F.col("relevant"), x))) / F.lit(float(k))


def average_precision_expr() -> Column:
    """Sum over hit ranks of (hits so far / rank), divided by the number of relevant items."""
    ranks = F.sequence(F.lit(1), F.greatest(F.size("recs"), F.lit(1)))
    acc = F.aggregate(
        ranks,
        F.struct(F.lit(0).alias("hits"), F.lit(0.0).alias("total")),
        lambda a, i: F.when(
            (i <= F.size("recs")) & _hit(i),
            F.struct((a["hits"] + 1).alias("hits"), (a["total"] + (a["hits"] + 1) / i).alias("total")),
        ).otherwise(a),
    )
    return F.when(F.size("relevant") > 0, acc["total"] / F.size("relevant")).otherwise(F.lit(0.0))


def _discount_sum(upto: Column, weight) -> Column:
    ranks = F.sequence(F.lit(1), F.greatest(upto, F.lit(1)))
    return F.aggregate(
        ranks,
        F.lit(0.0),
        lambda a, i: a + F.when(i <= upto, weight(i) / F.log2(i + 1)).otherwise(F.lit(0.0)),
    )


def ndcg_expr(k: int) -> Column:
    """Binary-relevance NDCG at ``k``: DCG over the ideal DCG of min(k, |relevant|) hits; 0 when none."""
    dcg = _discount_sum(F.least(F.size("recs"), F.lit(k)), lambda i: F.when(_hit(i), 1.0).otherwise(0.0))
    ideal = _discount_sum(F.least(F.size("relevant"), F.lit(k)), lambda i: F.lit(1.0))
    return F.when(F.size("relevant") > 0, dcg / ideal).otherwise(F.lit(0.0))


def _per_k(pairs: DataFrame, ks: Sequence[int], expr, name: str) -> DataFrame:
    means = pairs.agg(*[F.avg(expr(k)).alias(f"m{k}") for k in ks])
    rows = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"m{k}").alias(name)) for k in ks])
    return means.select(F.inline(rows))


def precision_at_k(pairs: DataFrame, ks: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """One row per k: ``k int, precision double``."""
    return _per_k(pairs, ks, precision_expr, "precision")


def ndcg_at_k(pairs: DataFrame, ks: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """One row per k: ``k int, ndcg double``."""
    return _per_k(pairs, ks, ndcg_expr, "ndcg")


def mean_average_precision(pairs: DataFrame) -> DataFrame:
    """One row: ``map double``."""
    return pairs.agg(F.avg(average_precision_expr()).alias("map"))


def ranking_metrics(pairs: DataFrame, ks: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """All ranking metrics in one pass: precision_at_k, map, ndcg_at_k for each k."""
    cols = [F.avg(precision_expr(k)).alias(f"precision_at_{k}") for k in ks]
    cols.append(F.avg(average_precision_expr()).alias("map"))
    cols += [F.avg(ndcg_expr(k)).alias(f"ndcg_at_{k}") for k in ks]
    return pairs.agg(*cols)


def _sq_err() -> Column:
    return F.pow(F.col("prediction") - F.col("label"), 2)


def rmse_expr() -> Column:
    return F.sqrt(F.avg(_sq_err()))


def r_squared_expr() -> Column:
    """1 - SSE / SST with SST = n * var_pop(label), so one pass suffices; null when SST is 0."""
    sst = F.count(F.col("label")) * F.var_pop("label")
    return F.lit(1.0) - F.try_divide(F.sum(_sq_err()), F.when(sst != 0, sst))


def rmse(pairs: DataFrame) -> DataFrame:
    """One row: ``rmse double`` over ``prediction`` and ``label``."""
    return pairs.agg(rmse_expr().alias("rmse"))


def r_squared(pairs: DataFrame) -> DataFrame:
    """One row: ``r_squared double`` (not the squared correlation)."""
    return pairs.agg(r_squared_expr().alias("r_squared"))
