"""Words of landed text lines: one row per word, and counts per word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.words import split_words


def words_of_lines(lines: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per word of each line, with its 1-based position ``pos`` in the line."""
    return lines.select(*keys, F.posexplode(split_words(F.col("value"))).alias("pos0", "word")).select(
        *keys, (F.col("pos0") + 1).cast("int").alias("pos"), "word"
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines. Frequent words are combined map-side before the shuffle."""
    return (
        lines.select(F.explode(split_words(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
