"""Draw the documents that look most like a target text collection, by importance resampling.

A feature is a run of consecutive words, hashed into a bucket. A bucket's gain is the log of its share in the
target over its share in the documents, and a document's weight is the mean gain of its features. Adding
Gumbel noise to the weights and keeping the highest sums draws without replacement, in proportion to the
exponentials of the weights.

The highest sums are found by parallel sorting by regular sampling. Every task writes its rows as a sorted
run; regularly spaced rows of all runs give the splitters; rows are exchanged so that each segment between
two splitters meets in one place and is merged there; and the sizes of the segments before it give each row
its exact rank. Segments that lie wholly below the last rank drawn are never exchanged.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import share
from tidewater.session import new_work_dir

#: A-Z lower-cased; ASCII signs other than letters and digits end a word. Other characters belong to words.
WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Bytes of a text whose words are held at once.
BLOCK = 1 << 20
#: monotonically_increasing_id keeps a row's place within its partition in this many bits.
PLACE_BITS = 33


def feature_buckets(text: bytes, run: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of a UTF-8 text, its number of words and the buckets of all runs of 1 to ``run`` words
    that end in it."""
    line = text.translate(WORD_BYTES)
    at, before = 0, []
    while at < len(line):
        end = line.find(b" ", at + BLOCK)
        end = len(line) if end < 0 else end
        fresh = line[at:end].split()
        words = before + fresh
        features = [
            b" ".join(words[i : i + length]) if length > 1 else words[i]
            for length in range(1, run + 1)
            for i in range(max(0, len(before) - length + 1), len(words) - length + 1)
        ]
        yield len(fresh), np.fromiter(map(zlib.crc32, features), "i8", len(features)) % buckets
        at, before = end, words[max(0, len(words) - run + 1) :]


def count_buckets(texts: DataFrame, run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, "i8")
        for batch in batches:
            for text in batch.column(0):
                for _, block in feature_buckets(text.as_py() or b"", run, buckets):
                    found += np.bincount(block, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    total = np.zeros(buckets, "i8")
    held = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    for row in held.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the corpus, rounded down;
    one feature is added to every bucket."""
    n = len(corpus)
    ours, theirs = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * ours / ((s + 1.0) * theirs))) for s, t in zip(corpus.tolist(), target.tolist())])


def gumbel_noise(seed: int, doc_id: object) -> int:
    """A thousand times a Gumbel draw that depends on the seed and the id only, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def scores_of(documents: DataFrame, gain: np.ndarray, run: int, seed: int) -> Callable[[str, str], Column]:
    """A column function: id and text to ``n_words, n_features, weight, score``."""
    shared = share(documents.sparkSession, gain)

    def score(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        held = shared.value
        for ids, texts in columns:
            rows = np.zeros((len(ids), 4), "i8")
            for row, doc_id, text in zip(rows, ids, texts):
                for n_words, block in feature_buckets(text or b"", run, len(held)):
                    row[:3] += n_words, len(block), held[block].sum()
                row[2] = row[2] // row[1] if row[1] else 0
                row[3] = row[2] + gumbel_noise(seed, doc_id or "")
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])

    scored = F.pandas_udf(score, "n_words long, n_features long, weight long, score long")
    # An id travels as text, so that a missing one doesn't turn the others into floating-point numbers.
    return lambda doc_id, text: scored(F.col(doc_id).cast("string"), F.col(text).cast("binary"))


def segment_of(splitters: np.ndarray) -> Callable[..., Column]:
    """A column function: the number of splitters that come before a row. Splitters and rows are compared by
    their three columns in turn, all ascending."""

    def search(one: pd.Series, two: pd.Series, three: pd.Series) -> pd.Series:
        rows = np.c_[one, two, three]
        low, high = np.zeros(len(rows), "i8"), np.full(len(rows), len(splitters))
        while (low < high).any():
            middle = (low + high) // 2
            held = splitters[np.minimum(middle, len(splitters) - 1)]
            differs = held != rows
            first = np.arange(len(rows)), differs.argmax(1)
            before = (held[first] < rows[first]) & (low < high)
            low, high = np.where(before, middle + 1, low), np.where(before, high, np.maximum(low, middle))
        return pd.Series(low)

    return F.pandas_udf(search, "long")


def rank_highest(rows: DataFrame, percent: int, samples: int = 100_000, segment_rows: int = 500_000) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3... for the highest ``score``, ties to the smaller ``doc_id``, of
    ``percent`` of the rows with ``takes_part`` (rounded down), and null for all others.

    About ``samples`` rows reach the driver, whatever the size of the table, and one row per segment. Runs are
    written to the shared work folder, so a lost executor repeats no scoring and moves no boundary.
    """
    spark = rows.sparkSession
    folder = f"{new_work_dir(spark, 'sorted-runs')}/rows"
    order = [F.desc("takes_part"), F.desc("score"), F.asc("doc_id")]
    rows.sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    held = spark.read.parquet(folder)
    taking = held.where("takes_part")
    n = taking.count()
    n_drawn = percent * n // 100

    # Each run starts its regular spacing at another place, so that short runs have their share of samples.
    spacing = max(1, n // samples)
    start = F.xxhash64(F.shiftright("row", PLACE_BITS))
    place = F.col("row").bitwiseAND((1 << PLACE_BITS) - 1)
    key = [-F.col("score"), F.coalesce("doc_id", F.lit(-(2**63))), F.col("row")]
    sampled = taking.where(F.pmod(F.pmod(start, F.lit(spacing)) + place, F.lit(spacing)) == 0).select(*key).toPandas().to_numpy("i8")
    sampled = sampled[np.lexsort(sampled.T[::-1])]
    n_segments = max(spark.sparkContext.defaultParallelism, -(-n // segment_rows))
    splitters = sampled[np.unique(np.arange(1, n_segments) * len(sampled) // n_segments)] if len(sampled) else sampled

    placed = taking.withColumn("segment", segment_of(splitters)(*key)) if len(splitters) else taking.withColumn("segment", F.lit(0))
    sizes = dict(placed.groupBy("segment").count().collect())
    ends = np.cumsum([sizes.get(s, 0) for s in range(len(splitters) + 1)]).tolist()
    last = next((s for s, end in enumerate(ends) if end >= n_drawn), 0)
    before = spark.createDataFrame([(s, end - sizes.get(s, 0)) for s, end in enumerate(ends[: last + 1])], "segment long, before long")

    merged = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc("doc_id"), F.asc("row"))
    rank = (F.col("before") + F.row_number().over(merged)).cast("long")
    exchanged = placed.where(F.col("segment") <= last).join(F.broadcast(before), "segment").withColumn("rank", rank)
    first = exchanged.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    rest = placed.where(F.col("segment") > last).unionByName(held.where("not takes_part"), allowMissingColumns=True)
    columns = [*rows.columns, "rank"]
    return first.select(*columns).unionByName(rest.withColumn("rank", F.lit(None).cast("long")).select(*columns))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, run: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score`` and ``rank``, which is null unless it was drawn.

    Both tables have ``text``. Of the documents with ``min_words`` words or more, ``percent`` are drawn, rounded
    down. A null text has no words, and a text without words has weight 0. Repeated rows take part one by one,
    in any order among themselves; a null id counts as an empty one and comes first in ties. Empty tables give
    empty results, and an empty target favours no document. Other columns are not read.
    """
    gain = gains(count_buckets(documents, run, buckets), count_buckets(target, run, buckets))
    scored = documents.select("doc_id", scores_of(documents, gain, run, seed)("doc_id", "text").alias("s")).select("doc_id", "s.*")
    ranked = rank_highest(scored.withColumn("takes_part", F.col("n_words") >= min_words), percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
