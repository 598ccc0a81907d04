"""Jobs over relayed log lines: tokens, counts, the log index and per-path counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill import workspace
from wordmill.functions.text import row_key
from wordmill.operators.index import inverted_index
from wordmill.operators.text import tokenize, tokenize_positions, word_count
from wordmill.sinks.snapshots import SnapshotTable
from wordmill.sinks.text import write_kv_text
from wordmill.sources.logs import distinct_lines
from wordmill.sources.tables import load

# The token pattern as written in SQL text (regex escapes for the separators).
TOKEN_SQL = r"[^ \t\n\r\f]+"

# SQL over table log_lines: token occurrences of every row, repeats included.
TOKENIZE_SQL = f"""
SELECT path, line_offset, unnest(regexp_extract_all(line, '{TOKEN_SQL}')) AS word
FROM log_lines
"""

# SQL over table log_lines: occurrences of each token over every row.
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '{TOKEN_SQL}')) AS word FROM log_lines)
GROUP BY word
"""

# SQL over table log_lines: one kept row per (path, line_offset).
DISTINCT_LINES_SQL = """
SELECT path, line_offset,
       arg_min_null(line, (received_at, line)) AS line,
       arg_min_null(written_at, (received_at, line)) AS written_at,
       min(received_at) AS received_at,
       count(*) AS n_copies
FROM log_lines GROUP BY path, line_offset
"""

# SQL over table log_lines: token counts over distinct lines.
LOG_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '{TOKEN_SQL}')) AS word FROM ({DISTINCT_LINES_SQL}))
GROUP BY word
"""

# SQL over table log_lines: token counts per path over distinct lines.
WORD_COUNT_BY_PATH_SQL = f"""
SELECT path, word, count(*) AS cnt
FROM (SELECT path, unnest(regexp_extract_all(line, '{TOKEN_SQL}')) AS word FROM ({DISTINCT_LINES_SQL}))
GROUP BY path, word
"""

# SQL over table log_lines: positional index of distinct lines per (word, path).
LOG_INDEX_SQL = f"""
SELECT word || '#2~v&8Z#' || path AS row_key, word, path,
       list_sort(list({{'line_offset': line_offset, 'token_pos': token_pos}})) AS postings, count(*) AS n_postings
FROM (SELECT path, line_offset, unnest(t) AS word, (generate_subscripts(t, 1) - 1)::BIGINT AS token_pos
      FROM (SELECT path, line_offset, regexp_extract_all(line, '{TOKEN_SQL}') AS t FROM ({DISTINCT_LINES_SQL})))
GROUP BY word, path
"""


def log_tokens(log_lines: DataFrame) -> DataFrame:
    return tokenize(log_lines, keep=("path", "line_offset"))


def tokenize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every log row, repeats included: path, line_offset, word."""
    return log_tokens(load(spark, data_dir, "log_lines"))


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over every log row (no deduplication)."""
    return word_count(tokenize(load(spark, data_dir, "log_lines")))


def distinct_log_words(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return tokenize(distinct_lines(load(spark, data_dir, "log_lines")), keep=keep)


def log_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts over distinct log lines, written as a sorted ``word<TAB>cnt`` folder and returned."""
    counts = word_count(distinct_log_words(spark, data_dir)).checkpoint()
    write_kv_text(counts, "word", "cnt", workspace.new_dir(spark, "log_word_count"), sort=True)
    return counts


def word_count_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per log path over distinct lines.

    Grouping by (path, word) pre-aggregates in every map task, so the large
    path is split by word and never lands whole in one task.
    """
    return word_count(distinct_log_words(spark, data_dir, keep=("path",)), by=("path", "word"))


def log_index(log_lines: DataFrame) -> DataFrame:
    """Positional index of distinct log lines: one posting list per (word, path)."""
    occ = tokenize_positions(distinct_lines(log_lines), keep=("path", "line_offset"))
    idx = inverted_index(occ, by=("word", "path"))
    return idx.select(row_key("word", "path").alias("row_key"), "word", "path", "postings", "n_postings")


def log_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the log index and writes it as a Parquet table; returns the table's rows."""
    table = SnapshotTable(spark, workspace.new_dir(spark, "log_index"))
    table.write(log_index(load(spark, data_dir, "log_lines")))
    return table.read()
