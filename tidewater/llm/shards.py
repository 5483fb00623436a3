"""Search vectors that are dealt to shards: every shard is prepared once, and its queries stream past it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vector(vector: Column) -> Column:
    """The vector, or null if it is null or holds a null or a component that is not finite."""
    return F.when(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), vector)


def one_per_id(rows: DataFrame, *columns: str) -> DataFrame:
    """``vec_id`` and ``columns``, without nulls; of rows with the same id, the smallest values stay. Shorter
    vectors are filled up with zeros to the length of the longest."""
    known = rows.select("vec_id", *columns).dropna()
    least = known.groupBy("vec_id").agg(F.min(F.struct(*columns)).alias("r")).select("vec_id", "r.*")
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(width) - F.size("vector"))
    return least.withColumn("vector", F.concat("vector", zeros))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def search_shards(
    held: DataFrame,
    asked: DataFrame,
    n_shards: int,
    prepare: Callable[[pa.Table], object],
    answer: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """What ``answer`` gives for every batch of ``asked`` rows and the prepared ``held`` rows of their shard.

    Both tables have ``shard``, from 0 to ``n_shards`` - 1, and ``vec_id``. One task works on one shard: it holds
    the shard's rows, in the order of ``vec_id``, and one batch of queries, however many queries there are.
    """
    both = held.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, prepared = None, [], None
        for batch in batches:
            numbers = 2 * batch["shard"].to_numpy() + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for at, end in zip(cuts, cuts[1:]):
                part, (now, asks) = batch.slice(at, end - at), divmod(int(numbers[at]), 2)
                if now != shard:
                    shard, rows, prepared = now, [], None
                if not asks:
                    rows.append(part)
                    continue
                if rows:
                    prepared, rows = prepare(pa.Table.from_batches(rows).combine_chunks()), []
                if prepared is not None:
                    yield from answer(prepared, part)

    placed = both.repartitionById(n_shards, F.col("shard").cast("int"))
    return placed.sortWithinPartitions("shard", "asks", "vec_id").mapInArrow(run, schema)
