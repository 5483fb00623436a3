"""Exact top-k search by inner product with ball trees.

The candidates are dealt to balls, each with a centre c and radius r, in which no vector's product with a query
q exceeds q.c + |q| r, and the balls to shards of bounded size. A query first searches one shard of the ball
with the highest bound. The k-th score it finds there goes with it to the other shards, of which it skips those
whose ball cannot reach that score. Within a shard a tree of smaller balls is searched in the same way: nodes in
the order of their bound, none that cannot reach the current k-th score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shards import search_shards

LEAF = 256
#: Shards lie in at most this many balls, whose centres come from about ``SAMPLE`` candidates for each.
MOST_BALLS, SAMPLE = 1_000, 50
NOTHING = np.iinfo("i8").min


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def as_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` components as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width).astype("f8")


def highest_products(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """What no product of a query (rows) with a vector in a ball (columns) exceeds."""
    reach = queries @ centres.T + np.sqrt((queries**2).sum(1))[:, None] * radii
    # A little higher than computed, so that rounding never hides a vector.
    return np.floor(reach * (1 + 1e-12 * np.sign(reach)) + 1e-3)


def ball_centres(sample: np.ndarray, n_balls: int) -> np.ndarray:
    """Centres of up to ``n_balls`` parts of the sample; the largest part is halved along its widest component."""
    parts = [sample]
    while len(parts) < n_balls and len(parts[0]) > 1:
        part = parts.pop(0)
        order = np.argsort(part[:, np.ptp(part, axis=0).argmax()], kind="stable")
        parts = sorted([*parts, *np.array_split(part[order], 2)], key=len, reverse=True)
    return np.array([part.mean(0) for part in parts])


class BallTree:
    """Balls over the rows of ``vectors``, halved along their widest component down to small leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centres, self.radii, self.least_ids, self.rows, self.children = [], [], [], [], []
        self._build(np.arange(len(ids)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _build(self, rows: np.ndarray) -> int:
        node, held = len(self.rows), self.vectors[rows]
        centre = held.mean(0)
        self.centres.append(centre)
        # A little wider than measured, so that rounding never hides a vector.
        self.radii.append(np.sqrt(((held - centre) ** 2).sum(1).max()) * (1 + 1e-9) + 1e-6)
        self.least_ids.append(self.ids[rows].min())
        self.rows.append(rows)
        self.children.append(())
        if len(rows) > LEAF:
            order = np.argsort(held[:, np.ptp(held, axis=0).argmax()], kind="stable")
            half = len(rows) // 2
            self.children[node] = self._build(rows[order[:half]]), self._build(rows[order[half:]])
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows per query, ties to the smaller id; missing ones score
        ``NOTHING``. Rows below a query's ``known`` score are not needed and may be missing."""
        scores = np.full((len(queries), k), NOTHING)
        ids = np.full((len(queries), k), np.iinfo("i8").max)
        everyone = np.arange(len(queries))

        def bound(node: int, among: np.ndarray) -> np.ndarray:
            return highest_products(queries[among], self.centres[[node]], self.radii[[node]])[:, 0]

        limits = bound(0, everyone)
        waiting = [(-limits.max(), 0, everyone, limits)]
        while waiting:
            _, node, among, limits = heapq.heappop(waiting)
            last = scores[among, -1]
            useful = (limits >= known[among]) & (
                (limits > last) | (limits == last) & (self.least_ids[node] < ids[among, -1])
            )
            among = among[useful]
            if not len(among):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    reach = bound(child, among)
                    heapq.heappush(waiting, (-reach.max(), child, among, reach))
                continue
            rows = self.rows[node]
            found = np.rint(queries[among] @ self.vectors[rows].T).astype("i8")
            found[query_ids[among][:, None] == self.ids[rows]] = NOTHING
            all_scores = np.c_[scores[among], found]
            all_ids = np.c_[ids[among], np.broadcast_to(self.ids[rows], found.shape)]
            best = np.lexsort((all_ids, -all_scores.astype("f8")), axis=1)[:, :k]
            scores[among] = np.take_along_axis(all_scores, best, 1)
            ids[among] = np.take_along_axis(all_ids, best, 1)
        return ids, scores


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, shard_size: int = 20_000) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of integers; a query's own ``vec_id`` is no
    candidate for it. Ties go to the smaller ``vec_id``. Null vectors take no part, and a shorter vector
    counts as filled up with zeros. Scores are exact below 2^53. A candidate that repeats with its id
    counts each time, and a query that repeats is answered once. Fewer candidates give fewer ranks.

    A sample of the candidates only places the balls; all candidates are dealt and searched. A task holds one
    shard and a batch of queries, and each candidate is sent to its shard twice, however many queries there are.
    """
    candidates, queries = (t.where("vec_id is not null and vector is not null").select("vec_id", "vector") for t in (candidates, queries))
    n_rows, width = candidates.select(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)

    def filled(rows: DataFrame) -> DataFrame:
        zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
        return rows.withColumn("vector", F.concat(F.col("vector").cast("array<long>"), zeros))

    n_balls = min(MOST_BALLS, -(-n_rows // shard_size))
    centres = np.zeros((1, width))
    if n_balls > 1:
        sample = filled(candidates.sample(min(1.0, n_balls * SAMPLE / n_rows), seed=1)).select("vector").toArrow()["vector"]
        if len(sample):
            centres = ball_centres(as_rows(sample.combine_chunks(), width), n_balls)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_rows(batch["vector"], width)
            ball = ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)
            distance = np.sqrt(((vectors - centres[ball]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ball), pa.array(distance)], [*batch.schema.names, "ball", "distance"])

    dealt = filled(candidates).mapInArrow(deal, "vec_id long, vector array<long>, ball long, distance double").checkpoint()
    # One row per ball.
    balls = dealt.groupBy("ball").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).orderBy("ball").toArrow()
    numbers, radii = balls["ball"].to_numpy(), balls["radius"].to_numpy() * (1 + 1e-9) + 1e-6
    n_parts = -(-balls["n"].to_numpy() // shard_size)
    first_shards, n_shards, met_centres = np.cumsum(n_parts) - n_parts, max(1, int(n_parts.sum())), centres[numbers]
    spans = dealt.sparkSession.createDataFrame(
        list(zip(numbers.tolist(), first_shards.tolist(), n_parts.tolist())), "ball long, first_shard long, n_parts long"
    )
    held = dealt.join(F.broadcast(spans), "ball").select(
        "vec_id", "vector", (F.col("first_shard") + F.pmod(F.xxhash64("vec_id", "vector"), "n_parts")).alias("shard")
    )

    def reached(asked: DataFrame, first_only: bool) -> DataFrame:
        """The queries with every ``ball`` that can hold one of their best, or only the likeliest."""

        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                limits = highest_products(as_rows(batch["vector"], width), met_centres, radii)
                known = batch["known"].to_numpy(zero_copy_only=False)
                met = [numbers[np.argsort(-row)[:1] if first_only else row >= least] for row, least in zip(limits, known)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(met, pa.list_(pa.int64()))], [*batch.schema.names, "balls"])

        columns = "vec_id long, vector array<long>, known long, searched long"
        met = asked.select("vec_id", "vector", "known", "searched").mapInArrow(meet, columns + ", balls array<long>")
        return met.withColumn("ball", F.explode("balls")).join(F.broadcast(spans), "ball")

    def answer(tree: BallTree, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        query_ids = batch["vec_id"].to_numpy()
        ids, scores = tree.search(query_ids, as_rows(batch["vector"], width), k, batch["known"].to_numpy(zero_copy_only=False))
        found = scores > NOTHING
        columns = np.repeat(query_ids, k)[found.ravel()], ids[found], scores[found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def search(asked: DataFrame) -> DataFrame:
        return search_shards(
            held, asked, n_shards, lambda part: BallTree(part["vec_id"].to_numpy(), as_rows(part["vector"].combine_chunks(), width)),
            answer, "query_id long, vec_id long, score long",
        )

    one_part = F.col("first_shard") + F.pmod(F.xxhash64("vec_id"), "n_parts")
    unasked = filled(queries).dropDuplicates(["vec_id"]).withColumns({"known": F.lit(NOTHING), "searched": F.lit(-1).cast("long")})
    first = reached(unasked, True).select("vec_id", "vector", "known", one_part.alias("shard")).checkpoint()
    found = search(first).checkpoint()
    if n_shards > 1:
        kth = F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth")
        shared = found.groupBy(F.col("query_id").alias("of")).agg(kth)
        asked = first.join(shared, F.col("vec_id") == F.col("of"), "left").select(
            "vec_id", "vector", F.coalesce("kth", F.lit(NOTHING)).alias("known"), F.col("shard").alias("searched")
        )
        every_part = F.explode(F.sequence("first_shard", F.col("first_shard") + F.col("n_parts") - 1)).alias("shard")
        others = reached(asked, False).select("vec_id", "vector", "known", "searched", every_part).where("shard != searched").drop("searched")
        found = found.unionByName(search(others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
