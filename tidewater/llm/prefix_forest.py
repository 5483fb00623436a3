"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

In every tree a vector has a long string of bits, each telling on which side of a random plane it lies, and
the strings are kept as a sorted array. Vectors that share a prefix stand together there, so a query descends
to its longest matching prefix, however long that is. Then all trees ascend together, shortening the prefix
bit by bit, until they have met enough candidates, whose exact scores decide.

How many are enough depends on the vectors. Each forest finds it out by asking for the known neighbours of
some of its own vectors. A large table is cut into shards, each with a forest, by the upper part of one more
tree; queries visit the shards that lie nearest to them, and how many they visit is measured in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shards import matrix, one_per_id, search_shards, usable_vector
from tidewater.llm.shared import share

TREES, BITS = 32, 32
#: The share of the true neighbours that the trials of a forest, and those of the shards, must find.
RECALL = 0.97
#: Vectors that a forest asks for, and queries that choose how many shards are visited.
TRIALS = 100
SEED = 20


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


class PrefixForest:
    """Sorted arrays of hash strings over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, k: int):
        self.vectors = vectors
        draw = np.random.default_rng(SEED)
        self.planes = draw.standard_normal((vectors.shape[1] + 1, TREES * BITS))
        # With one more component all vectors are equally long, and the nearest direction has the largest product.
        squares = (vectors**2).sum(1)
        lifted = np.c_[vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]
        keys = self.strings(lifted)
        self.order = np.argsort(keys, axis=0, kind="stable")
        self.sorted = np.take_along_axis(keys, self.order, 0)
        self.enough = len(vectors)
        self._measure(draw.permutation(len(vectors))[:TRIALS], keys, k)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """A column per tree, of strings as whole numbers whose highest bit comes first."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return np.packbits(sides, axis=2).view(">u4")[:, :, 0].astype("i8")

    def ranges(self, keys: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where, in every tree's array, the strings begin and end that share the first ``length`` bits of a key."""
        free = (BITS - length)[:, None]
        low = keys >> free << free
        high = low + (1 << free)
        columns = range(TREES)
        return tuple(np.stack([np.searchsorted(self.sorted[:, t], edge[:, t]) for t in columns], 1) for edge in (low, high))

    def _measure(self, asked: np.ndarray, keys: np.ndarray, k: int) -> None:
        """Sets how many entries the trees must meet, so that the trials find their neighbours."""
        directions = unit(self.vectors[asked])
        products = directions @ self.vectors.T
        products[np.arange(len(asked)), asked] = -np.inf
        near = np.argsort(-products, axis=1)[:, : min(k, len(self.vectors) - 1)]
        if not near.size:
            return
        own = self.strings(np.c_[directions, np.zeros(len(asked))])
        differing = (keys[near] ^ own[:, None]).min(2)
        shared = BITS - np.ceil(np.log2(differing + 1)).astype("i8")
        lengths = np.arange(BITS + 1)
        met = np.stack([np.subtract(*self.ranges(own, np.full(len(own), n))[::-1]).sum(1) for n in lengths], 1)
        found = (shared[:, :, None] >= lengths).mean(1)
        self.enough = k
        while True:
            reached = (met >= self.enough).cumsum(1).argmax(1)  # the longest prefix with enough entries
            if reached.max() == 0 or found[np.arange(len(own)), reached].mean() >= RECALL:
                return
            self.enough = self.enough * 5 // 4 + 1

    def candidates(self, directions: np.ndarray) -> Iterator[np.ndarray]:
        """The rows that the trees meet for every query."""
        keys = self.strings(np.c_[directions, np.zeros(len(directions))])
        # Descend: a key's neighbours in the sorted array share its longest prefix.
        length = np.zeros(len(keys), "i8")
        for t in range(TREES):
            at = np.searchsorted(self.sorted[:, t], keys[:, t])
            for beside in (np.maximum(at - 1, 0), np.minimum(at, len(self.sorted) - 1)):
                differing = self.sorted[beside, t] ^ keys[:, t]
                length = np.maximum(length, BITS - np.ceil(np.log2(differing + 1)).astype("i8"))
        # Ascend in all trees at once.
        rising = np.arange(len(keys))
        low, high = self.ranges(keys, length)
        while len(rising):
            low[rising], high[rising] = self.ranges(keys[rising], length[rising])
            rising = rising[((high - low)[rising].sum(1) < self.enough) & (length[rising] > 0)]
            length[rising] -= 1
        for begins, ends in zip(low, high):
            met = np.zeros(len(self.vectors), bool)
            for t in range(TREES):
                met[self.order[begins[t] : ends[t], t]] = True
            yield np.flatnonzero(met)


class ShardTree:
    """Halves a sample of vectors by random planes, ``depth`` times; the leaves are the shards."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.planes = np.random.default_rng(SEED + 1).standard_normal((sample.shape[1], depth))
        self.splits = [np.zeros(2**level) for level in range(depth)]
        leaf, sides = np.zeros(len(sample), "i8"), sample @ self.planes
        for level, splits in enumerate(self.splits):
            for node in np.unique(leaf):
                splits[node] = np.median(sides[leaf == node, level])
            leaf = 2 * leaf + (sides[:, level] > splits[leaf])

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        leaf, sides = np.zeros(len(vectors), "i8"), vectors @ self.planes
        for level, splits in enumerate(self.splits):
            leaf = 2 * leaf + (sides[:, level] > splits[leaf])
        return leaf

    def nearest_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """All leaves for every vector, those first that it is least far from, by the planes in between."""
        away, sides = np.zeros((len(vectors), 1)), vectors @ self.planes
        for level, splits in enumerate(self.splits):
            beyond = sides[:, level, None] - splits
            away = np.stack([away + np.maximum(beyond, 0) ** 2, away + np.minimum(beyond, 0) ** 2], 2).reshape(len(vectors), -1)
        return np.argsort(away, axis=1, kind="stable")


def map_vectors(rows: DataFrame, column: str, made: str, of) -> DataFrame:
    """``rows`` with ``column``, which ``of`` makes from a matrix of their vectors."""

    def run(vectors: pa.Array) -> pa.Array:
        return pa.array(list(of(matrix(vectors).astype("f8"))) if len(vectors) else [], kind)

    kind = pa.list_(pa.int64()) if made.startswith("array") else pa.int64()
    return rows.withColumn(column, F.arrow_udf(run, made)("vector"))


def shards_to_visit(held: DataFrame, tree: ShardTree, trials: np.ndarray, k: int) -> int:
    """How many of its nearest shards a query must visit to meet its ``k`` nearest vectors there, measured
    by comparing the trial queries with all vectors."""
    shared = share(held.sparkSession, trials)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, leaves = np.empty((len(shared.value), 0)), np.empty((len(shared.value), 0), "i8")
        for batch in batches:
            products = shared.value @ matrix(batch["vector"]).astype("f8").T
            scores = np.c_[scores, products]
            leaves = np.c_[leaves, np.broadcast_to(batch["shard"].to_numpy(), products.shape)]
            first = np.argsort(-scores, axis=1)[:, :k]
            scores, leaves = np.take_along_axis(scores, first, 1), np.take_along_axis(leaves, first, 1)
        trial = np.repeat(np.arange(len(scores)), scores.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(trial), pa.array(leaves.ravel()), pa.array(scores.ravel())], ["trial", "leaf", "score"])

    found = held.select("vector", "shard").mapInArrow(best, "trial long, leaf long, score double")
    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    near = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("trial", "leaf").toPandas()
    places = np.argsort(tree.nearest_leaves(trials), axis=1)[near["trial"], near["leaf"]]
    return int(np.quantile(places, RECALL, method="higher")) + 1


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 20, shard_size: int = 20_000, sample_size: int = 50_000) -> DataFrame:
    """``query_id, rank`` (from 1), ``vec_id`` and ``score`` of about the ``k`` candidates with the largest inner
    product for every query, nearest first, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``, an array of floats. A query's own id is no candidate for it. Rows
    whose vector is null, zero, or holds a null or a component that is not finite take no part. Rows that share
    an id count as one, with the smallest vector, and shorter vectors are filled up with zeros. With ``k``
    candidates or fewer, all are returned. Scores are exact; which candidates are found is approximate.

    Equal vectors are searched once, however many rows have them: of their ids, only the smallest can be among
    the nearest. The planes that cut the shards are fitted to ``sample_size`` vectors at most.
    """
    there, asking = (
        one_per_id(t.select("vec_id", usable_vector(F.col("vector")).alias("vector")), "vector").where(F.exists("vector", lambda x: x != 0))
        for t in (candidates, queries)
    )
    # One more than k, as a query may meet itself.
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    copies = there.withColumn("copy", F.row_number().over(smallest)).where(F.col("copy") <= k + 1)
    held = copies.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    asked = asking.select("vector").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()

    n = held.count()
    depth = max(0, int(np.ceil(np.log2(max(1, n) / shard_size))))
    fitted = held.select("vector").where(F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) < 1_000_003 * sample_size / max(1, n))
    sample = np.array(fitted.toPandas()["vector"].tolist() if depth else [], "f8")
    tree = ShardTree(sample.reshape(len(sample), -1), depth) if len(sample) else None
    if tree is None:
        held, asked = held.withColumn("shard", F.lit(0).cast("long")), asked.withColumn("shard", F.lit(0).cast("long"))
    else:
        held = map_vectors(held, "shard", "long", tree.leaf)
        trials = np.array(asked.orderBy(F.xxhash64("vector")).limit(TRIALS).toPandas()["vector"].tolist(), "f8")
        visits = shards_to_visit(held, tree, trials, k) if len(trials) else 1
        asked = map_vectors(asked, "shards", "array<long>", lambda v: tree.nearest_leaves(v)[:, :visits])
        asked = asked.select("node", "vector", F.explode("shards").alias("shard"))

    def prepare(rows: pa.Table) -> tuple[PrefixForest, np.ndarray, np.ndarray]:
        ids = rows["ids"].chunk(0)
        starts = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        return PrefixForest(matrix(rows["vector"].chunk(0)).astype("f8"), k), ids.flatten().to_numpy(), starts

    def answer(shard: tuple[PrefixForest, np.ndarray, np.ndarray], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        forest, ids, starts = shard
        vectors, nodes, found = matrix(batch["vector"]).astype("f8"), batch["node"].to_numpy(), []
        for node, vector, rows in zip(nodes, vectors, forest.candidates(unit(vectors))):
            scores = np.einsum("ij,j->i", forest.vectors[rows], vector)
            best = np.lexsort((ids[starts[rows]], -scores))[: k + 1]
            for row, score in zip(rows[best], scores[best]):
                found += [(node, vec_id, score) for vec_id in ids[starts[row] : starts[row + 1]]]
        columns = list(zip(*found)) or [[], [], []]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["node", "vec_id", "score"])

    keyed = asked.withColumn("vec_id", F.col("node"))
    found = search_shards(held.withColumn("vec_id", F.col("ids")[0]), keyed, 2**depth, prepare, answer, "node long, vec_id long, score double")
    order = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    lists = best.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    answers = asked.select("node", "vector").distinct().join(lists, "node").drop("node")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return (
        asking.withColumnRenamed("vec_id", "query_id").join(answers, "vector")
        .select("query_id", F.posexplode(others).alias("at", "f"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "f.vec_id", "f.score")
    )
