"""Tokenizing and counting.

Tokens are maximal runs of characters other than space, tab, LF, CR and form
feed, kept verbatim: no case folding, punctuation stripping or stemming.
Counting is a plain ``groupBy``, so Spark pre-aggregates in every map task
before the shuffle and a frequent word costs one row per task, not one per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import tokens


def tokenize(df: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return df.select(*keep, F.explode(tokens(text_col)).alias("word"))


def tokenize_positions(df: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token with ``token_pos``, its 0-based ordinal in the text (restarting per row)."""
    out = df.select(*keep, F.posexplode(tokens(text_col)).alias("token_pos", "word"))
    return out.select(*keep, "word", F.col("token_pos").cast("bigint").alias("token_pos"))


def word_count(words: DataFrame, by: tuple[str, ...] = ("word",)) -> DataFrame:
    """Occurrences of each distinct key as ``cnt`` (64-bit)."""
    return words.groupBy(*by).agg(F.count(F.lit(1)).alias("cnt"))
