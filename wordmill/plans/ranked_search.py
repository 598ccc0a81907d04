"""Ranked full-text search over a stored index of the corpus.

The index is three tables: ``postings`` (word, path, how often the word occurs
there, and the file's length in tokens), ``words`` (in how many files each word
occurs) and ``totals`` (number of files and of tokens). The first two are
sorted by word within each written file, so a search reads only the row groups
that may hold its words; a very common word is spread over all files.

Any number of queries is answered by one join. Files are ranked by Okapi BM25:
a word counts more the fewer files hold it, and its occurrences count less the
more there are and the longer the file is.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import TOKEN_PATTERN, base_name, tokens
from wordmill.plans.corpus import corpus_of
from wordmill.workspace import new_dir

#: How soon further occurrences of a word stop counting, and how much the length of a file matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def build_search_index(corpus: DataFrame, location: str) -> None:
    """Writes the search index of decoded files to the new folder ``location``. Files without tokens have no part in it."""
    spark = corpus.sparkSession
    split = corpus.select("path", tokens("text").alias("_tokens")).withColumn("n_tokens", F.size("_tokens").cast("long"))
    held = split.select("path", "n_tokens", F.explode("_tokens").alias("word"))
    postings = held.groupBy("word", "path", "n_tokens").agg(F.count(F.lit(1)).alias("cnt"))
    postings.sortWithinPartitions("word", "path").write.parquet(f"{location}/postings")
    written = spark.read.parquet(f"{location}/postings")
    words = written.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    words.sortWithinPartitions("word").write.parquet(f"{location}/words")
    totals = written.agg(F.count_distinct("path").alias("n_files"), F.sum("cnt").alias("n_tokens"))
    totals.write.parquet(f"{location}/totals")


def ranked_search(spark: SparkSession, location: str, queries: list[str]) -> DataFrame:
    """Every file that holds a word of a query: query, path, filename, n_matched (distinct words found) and score.

    Words match exactly. Repeated words and queries count once; the order of words doesn't matter.
    """
    asked = sorted({(query, word) for query in queries for word in re.findall(TOKEN_PATTERN, query)})
    wanted = F.col("word").isin(sorted({word for _, word in asked}))
    files = spark.read.parquet(f"{location}/totals").first()
    words = spark.read.parquet(f"{location}/words").where(wanted)
    rarity = F.log(1 + (files.n_files - F.col("n_files") + 0.5) / (F.col("n_files") + 0.5))
    weights = words.join(spark.createDataFrame(asked, "query string, word string"), "word").select("query", "word", rarity.alias("rarity"))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_tokens") * files.n_files / (files.n_tokens or 1)
    score = F.col("rarity") * (SATURATION + 1) * F.col("cnt") / (F.col("cnt") + SATURATION * length)
    # As many weights as the queries have words.
    found = spark.read.parquet(f"{location}/postings").where(wanted).join(F.broadcast(weights), "word")
    ranked = found.groupBy("query", "path").agg(F.count(F.lit(1)).alias("n_matched"), F.sum(score).alias("score"))
    return ranked.select("query", "path", base_name("path").alias("filename"), "n_matched", "score")


def ranked_search_job(spark: SparkSession, data_dir: str, n_queries: int = 20) -> DataFrame:
    """Builds the search index of the corpus and answers queries of two words each, made of its most frequent words."""
    location = new_dir(spark, "search-index")
    build_search_index(corpus_of(spark, data_dir), location)
    top = spark.read.parquet(f"{location}/words").orderBy(F.col("n_files").desc(), "word").limit(2 * n_queries).collect()
    frequent = [row.word for row in top]
    return ranked_search(spark, location, [f"{a} {b}" for a, b in zip(frequent, reversed(frequent), strict=True)][:n_queries])
