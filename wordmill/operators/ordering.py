"""Ordering results by a single or composite key.

Strings compare by their unsigned UTF-8 bytes (Spark's default collation),
so uppercase sorts before lowercase and ASCII before accented letters. The
sort is a range-partitioned shuffle: each task sorts one key range, and the
partitions in index order hold the global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` ordered by ``keys`` (ascending, in byte order for strings)."""
    return df.orderBy(*keys)


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``ordinal``: each row's place, from 1, in the order that they are stored in.

    They need a fixed order (sorted, then checkpointed or written). Each
    partition then needs only the number of rows before it.
    """
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    rows = rows.join(parts.select("_part", "_first", before.alias("_before")), "_part")
    return rows.withColumn("ordinal", F.col("_before") + F.col("_row") - F.col("_first") + 1).drop("_part", "_row", "_first", "_before")


def top_by_count(df: DataFrame, n: int, by: tuple[str, ...] = (), rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows by cnt descending then word ascending, per ``by`` group, numbered from 1.

    Without groups this is Spark's per-task top-k followed by one small
    merge; with groups, a row-number window that Spark limits per task
    before the shuffle.
    """
    order = [F.col("cnt").desc(), F.col("word").asc()]
    if not by:
        top = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
