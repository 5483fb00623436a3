"""Word jobs over the landed ``stream_drops`` text files, read as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import words
from tidewater.sources.landed import read_table


def words_per_line(spark: SparkSession, root: str) -> DataFrame:
    """One row per word of each dropped text line, with its position in the line."""
    return words.words_of_lines(read_table(spark, root, "stream_drops"))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over all dropped text lines."""
    return words.word_count(read_table(spark, root, "stream_drops"))


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for these jobs.
LINE_WORDS_SQL = """
WITH a AS (
    SELECT file_name, line_no, modified_at, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                                    ELSE string_split(rtrim(value, ' '), ' ') END AS ws
    FROM stream_drops
), w AS (
    SELECT file_name, line_no, modified_at, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word FROM a
), batches AS (
    SELECT file_name, row_number() OVER (ORDER BY modified_at, file_name) - 1 AS batch_id
    FROM (SELECT DISTINCT file_name, modified_at FROM stream_drops)
), batch_counts AS (
    SELECT b.batch_id, w.file_name, w.word, count(*) AS count FROM w JOIN batches b USING (file_name) GROUP BY ALL
)
"""
WORDS_PER_LINE_SQL = LINE_WORDS_SQL + "SELECT file_name, line_no, pos, word FROM w"
WORD_COUNTS_SQL = LINE_WORDS_SQL + "SELECT word, count(*) AS count FROM w GROUP BY word"
BATCH_WORD_COUNTS_SQL = LINE_WORDS_SQL + "SELECT batch_id, file_name, word, count FROM batch_counts"
BATCH_PREVIEW_SQL = LINE_WORDS_SQL + """
SELECT batch_id, CAST(rank AS INTEGER) AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, word) AS rank FROM batch_counts
) WHERE rank <= 10
"""
UNIQUE_FILES_SQL = """
WITH files AS (
    SELECT file_name, min(modified_at) AS modified_at, count(*) AS lines, list(value ORDER BY line_no) AS content
    FROM stream_drops GROUP BY file_name
), originals AS (
    SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY modified_at, file_name) AS original FROM files
)
SELECT file_name, lines, original, original = file_name AS loaded FROM originals
"""
