"""Dictionary lines: ``headword item,item,...``.

The headword is the text before the first space (never trimmed; a leading
space gives the empty headword). The value is split at every comma with no
quoting; items are trimmed of U+0000..U+0020 and empty ones dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import (
    dictionary_target,
    first_space_key,
    first_space_value,
    list_items,
    merged_list,
    trim_c0,
)


def key_value_scan(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), sep: str = " ") -> DataFrame:
    """Splits each line at its first ``sep`` into ``key`` and ``value`` ('' when there is none)."""
    return df.select(*keep, first_space_key(line_col, sep).alias("key"), first_space_value(line_col, sep).alias("value"))


def explode_list(kv: DataFrame, keep: tuple[str, ...] = (), sep: str = ",") -> DataFrame:
    """One row per surviving item: the ``keep`` columns, item_no, headword, translation."""
    out = kv.select(*keep, F.col("key").alias("headword"), F.posexplode(list_items("value", sep)).alias("item_no", "translation"))
    return out.select(*keep, F.col("item_no").cast("int").alias("item_no"), "headword", "translation")


def dictionary_pairs(dict_lines: DataFrame) -> DataFrame:
    """Pairs of every dictionary line with source, line_offset, item_no and target language."""
    kv = key_value_scan(dict_lines, keep=("source", "line_offset"))
    pairs = explode_list(kv, keep=("source", "line_offset"))
    return pairs.withColumn("target", dictionary_target("source"))


def dropped_items(value: str = "value"):
    """Number of items of a value that are empty after trimming."""
    return F.size(F.filter(F.transform(F.split(F.col(value), ","), trim_c0), lambda x: x == F.lit("")))


def merge_translations(pairs: DataFrame, by: tuple[str, ...] = ("headword",)) -> DataFrame:
    """One row per group: merged (items each followed by ' | ', sorted), n_items, n_distinct.

    Duplicates are kept in ``merged``; sorting the items makes the output
    reproducible (any order is valid).
    """
    grouped = pairs.groupBy(*by).agg(F.sort_array(F.collect_list("translation")).alias("_items"))
    return grouped.select(
        *by,
        merged_list(F.col("_items")).alias("merged"),
        F.size("_items").cast("bigint").alias("n_items"),
        F.size(F.array_distinct("_items")).cast("bigint").alias("n_distinct"),
    )
