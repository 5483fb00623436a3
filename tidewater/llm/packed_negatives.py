"""Hard negatives: for an anchor and one of its positives, rows of other labels that score almost as high.

All scores are exact integer inner products, computed for several candidates at once. The components of the
candidates are made non-negative by adding a bias, and those of several candidates are packed into separate
fields of one wide integer. One multiplication by an anchor's component then serves all of them, the sums
stay within their fields, and taking the fields apart and removing the bias gives the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shards import matrix, one_per_id, search_shards

#: Whole numbers up to 2 to this power are exact as floating-point numbers, whose products are fastest.
EXACT_BITS = 53
#: Candidates in one integer where such numbers can't hold two of them, and Python's integers serve.
WIDE_FIELDS = 8
#: Scores that a task holds at once.
SCORES = 4_000_000


class PackedProducts:
    """Inner products of queries with ``vectors``, whose components all lie within plus or minus ``largest``."""

    def __init__(self, vectors: np.ndarray, largest: int):
        self.n, self.width = vectors.shape
        self.bias = largest
        self.field = max(1, (self.width * (2 * largest) ** 2).bit_length())
        exact = EXACT_BITS // self.field
        self.fields, self.kind, self.whole = (exact, "f8", "i8") if exact > 1 else (WIDE_FIELDS, object, object)
        held = np.zeros((-(-self.n // self.fields) * self.fields, self.width), "i8")
        held[: self.n] = vectors
        self.sums = held.astype(self.whole).sum(1)
        biased = held.astype(self.kind) + largest
        self.packed = sum(biased[f :: self.fields] * (1 << self.field * f) for f in range(self.fields)).T

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """A row of exact scores per query."""
        wide = (queries.astype(self.kind) + self.bias) @ self.packed
        wide, mask = wide.astype(self.whole), (1 << self.field) - 1
        found = np.stack([wide >> self.field * f & mask for f in range(self.fields)], axis=2).reshape(len(queries), -1)
        own = queries.astype(self.whole).sum(1)
        added = self.bias * (own[:, None] + self.sums + self.width * self.bias)
        return (found - added)[:, : self.n]


class Shard:
    """Candidates in the order of their ids, ready to be multiplied."""

    def __init__(self, rows: pa.Table, largest: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.products = PackedProducts(matrix(rows["vector"].chunk(0)), largest)

    def scored(self, anchors: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """The place of every anchor in its batch, and its scores with all candidates."""
        vectors, step = matrix(anchors["vector"]), max(1, SCORES // len(self.ids))
        for at in range(0, len(vectors), step):
            yield from enumerate(self.products.scores(vectors[at : at + step]), at)


def highest_first(scores: np.ndarray, rows: np.ndarray, k: int | None = None) -> np.ndarray:
    """``rows``, or the first ``k`` of them, by falling score; equal scores keep their order."""
    if k is not None and len(rows) > k:
        rows = rows[scores[rows] >= np.sort(scores[rows])[-k]]
    return rows[np.argsort(-scores[rows], kind="stable")][:k]


def as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    shard_size: int = 20_000,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``n_positives`` other rows of its label with the highest scores. For each of
    them, the negatives are the ``n_negatives`` highest-scoring rows of other labels whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's. Ties go to the smaller id, and where there are
    fewer rows, all are taken.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of integers. Rows with a null in any of these
    take no part. Rows that share an id count as one, with the smallest vector and label. A shorter vector
    counts as filled up with zeros. Scores must fit 64 bits. Empty tables give an empty result.

    Every anchor meets every row once for its positives and once for its negatives. A shard of rows is packed
    once a time, and the anchors stream past it.
    """
    held = one_per_id(rows, "vector", "label").checkpoint()
    n_rows, largest = held.select(F.count(F.lit(1)), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    n_shards, largest = max(1, -(-n_rows // shard_size)), int(largest or 0)
    held = held.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    asked = held.drop("shard").join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))).alias("shard")

    def find_positives(shard: Shard, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        ids, labels = batch["vec_id"].to_pylist(), batch["label"].to_pylist()
        for at, scores in shard.scored(batch):
            same = np.flatnonzero((shard.labels == labels[at]) & (shard.ids != ids[at]))
            found += [(ids[at], shard.ids[row], scores[row]) for row in highest_first(scores, same, n_positives)]
        yield as_batch(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(shard: Shard, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        ids, labels, positives = (batch[c].to_pylist() for c in ("vec_id", "label", "positives"))
        for at, scores in shard.scored(batch):
            lowest = min(p["positive_score"] * least_percent for p in positives[at])
            others = highest_first(scores, np.flatnonzero((shard.labels != labels[at]) & (100 * scores >= lowest)))
            hundredfold = 100 * scores[others]
            for positive_id, score in (p.values() for p in positives[at]):
                first = np.searchsorted(-hundredfold, -most_percent * score)
                for row in others[first : first + n_negatives]:
                    if 100 * scores[row] >= least_percent * score:
                        found.append((ids[at], positive_id, shard.ids[row], score, scores[row]))
        yield as_batch(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def search(asked: DataFrame, answer, schema: str) -> DataFrame:
        return search_shards(held, asked.select("*", every_shard), n_shards, lambda part: Shard(part, largest), answer, schema)

    def first(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    positives = first(
        search(asked, find_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_score", "positive_id", n_positives
    )
    chosen = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    negatives = search(
        asked.join(chosen, "vec_id").checkpoint(), find_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return first(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
