"""Lookups over the corpus: one word, a phrase, all of a set of words.

Single words are looked up in a stored index, phrases in the text itself. Each
takes its parameter as a plain argument. The ready-made queries pick a
parameter from the data itself (the most frequent word, bigram or words), so
their work grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import TOKEN_PATTERN, base_name, tokens
from wordmill.operators.index import inverted_index
from wordmill.plans.corpus import corpus_occurrences, corpus_of
from wordmill.sources import files
from wordmill.workspace import stored


def path_index(corpus: DataFrame) -> DataFrame:
    """A stored index of the corpus: path, word, postings, n_postings, min_offset.

    Rows are sorted by word within each file, so a lookup by word reads only
    the row groups that may hold it.
    """
    index = inverted_index(corpus_occurrences(corpus), by=("path", "word"))
    return stored(index.sortWithinPartitions("word", "path"), "path_index")


def word_lookup(index: DataFrame, word: str) -> DataFrame:
    """Paths containing ``word`` (exact bytes): filename, cnt, and the first (line_offset, token_pos)."""
    first = F.col("postings")[0]
    return index.where(F.col("word") == F.lit(word)).select(
        "path",
        base_name("path").alias("filename"),
        F.col("n_postings").alias("cnt"),
        first["line_offset"].alias("first_offset"),
        first["token_pos"].alias("first_pos"),
    )


def phrase_search(corpus: DataFrame, phrase: str) -> DataFrame:
    """Every (path, line_offset, token_pos) where the phrase's tokens occur consecutively in one line.

    Matching runs inside each line's row on its token array; lines are
    first narrowed to those containing the first token. No shuffle.
    """
    import re

    query = re.findall(TOKEN_PATTERN, phrase)
    if len(query) < 2:
        raise ValueError("a phrase needs at least two tokens")
    k = len(query)
    lines = files.lines(corpus).where(F.instr("line", query[0]) > 0)
    toks = lines.select("path", "line_offset", tokens("line").alias("_t")).where(F.size("_t") >= k)
    t = F.col("_t")
    want = F.array(*[F.lit(q) for q in query])
    starts = F.filter(F.sequence(F.lit(0), F.size(t) - k), lambda p: F.slice(t, p + 1, k) == want)
    hits = toks.select("path", "line_offset", F.explode(starts).alias("token_pos"))
    return hits.select("path", "line_offset", F.col("token_pos").cast("bigint").alias("token_pos"))


def boolean_and_search(index: DataFrame, words: list[str]) -> DataFrame:
    """Paths containing every word of ``words``: path, filename, hits (occurrences of the set's words)."""
    wanted = sorted(set(words))
    if not wanted:
        raise ValueError("the word set must not be empty")
    found = index.where(F.col("word").isin(wanted)).groupBy("path").agg(
        F.sum("n_postings").alias("hits"), F.count(F.lit(1)).alias("_distinct")
    )
    return found.where(F.col("_distinct") == len(wanted)).select("path", base_name("path").alias("filename"), "hits")


def _most_frequent_words(index: DataFrame, n: int) -> list[str]:
    counts = index.groupBy("word").agg(F.sum("n_postings").alias("cnt")).orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(n)
    return [r.word for r in counts.collect()]


def word_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looks up the corpus's most frequent word."""
    index = path_index(corpus_of(spark, data_dir))
    top = _most_frequent_words(index, 1)
    return word_lookup(index, top[0] if top else "")


def phrase_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches for the corpus's most frequent two-word phrase."""
    from wordmill.plans.corpus_reports import bigram_count

    c = corpus_of(spark, data_dir)
    top = bigram_count(spark, data_dir).orderBy(F.col("cnt").desc(), "first", "second").limit(1).collect()
    phrase = f"{top[0].first} {top[0].second}" if top else "- -"
    return phrase_search(c, phrase)


def boolean_and_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files containing all of the corpus's three most frequent words."""
    index = path_index(corpus_of(spark, data_dir))
    return boolean_and_search(index, _most_frequent_words(index, 3) or [""])
