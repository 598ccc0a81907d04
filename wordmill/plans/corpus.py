"""Jobs over the file corpus: scans, word counts and the sorted count file.

The corpus is the current version of every path in ``text_files``, read as
described in :mod:`wordmill.sources.files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill import workspace
from wordmill.operators.ordering import numbered
from wordmill.operators.ordering import sort_by_key as by_key
from wordmill.operators.text import tokenize_positions, word_count
from wordmill.sinks.text import write_kv_text
from wordmill.sources import files
from wordmill.sources.tables import load


def corpus_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.corpus(load(spark, data_dir, "text_files"))


def corpus_word_counts(corpus: DataFrame) -> DataFrame:
    """word, cnt over all files of a decoded corpus."""
    return word_count(files.file_tokens(corpus))


def corpus_occurrences(corpus: DataFrame) -> DataFrame:
    """path, filename, word, line_offset, token_pos for every token of the corpus."""
    located = files.lines(corpus, with_offsets=True)
    return tokenize_positions(located, keep=("path", "filename", "line_offset"))


def run_word_count_job(corpus: DataFrame, output: str) -> None:
    """Writes ``word<TAB>cnt`` lines sorted by the unsigned bytes of word into a new folder."""
    write_kv_text(corpus_word_counts(corpus), "word", "cnt", output, sort=True)


# ---------------------------------------------------------------- (spark, data_dir)


def text_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the corpus files: path, line (terminator removed, nothing trimmed)."""
    return files.lines(corpus_of(spark, data_dir), with_offsets=False).select("path", "line")


def line_offset_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus line with its base name and the byte offset where it starts."""
    return files.lines(corpus_of(spark, data_dir)).select("path", "filename", "line_offset", "line")


def tokenize_positions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus token with its file, line offset and position in the line."""
    return corpus_occurrences(corpus_of(spark, data_dir)).select("path", "filename", "word", "line_offset", "token_pos")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts every corpus token, writes the counts as a sorted ``word<TAB>cnt`` folder and returns them."""
    counts = corpus_word_counts(corpus_of(spark, data_dir)).checkpoint()
    write_kv_text(counts, "word", "cnt", workspace.new_dir(spark, "word_count"), sort=True)
    return counts


def numbered_word_counts(corpus: DataFrame, output: str) -> DataFrame:
    """Writes the word counts as text in ascending byte order of word, and returns them with their place in that order.

    The counts are sorted once. Part files in name order, and lines in file order, hold the whole order.
    """
    counts = by_key(corpus_word_counts(corpus), "word").checkpoint()
    write_kv_text(counts, "word", "cnt", output)
    return numbered(counts).select("ordinal", "word", "cnt")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus word counts numbered in ascending byte order of word, as the written text folder lists them."""
    return numbered_word_counts(corpus_of(spark, data_dir), workspace.new_dir(spark, "sorted_word_count"))
