"""Tab-separated text output.

Lines are written unquoted with ``write.text`` (CSV writers would quote and
strip). A sorted job range-partitions on its key; Spark names part files by
partition index, so reading the part files in name order and their lines in
file order gives the global key order, without funnelling the output through
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.operators.ordering import sort_by_key


def kv_line(key: Column | str, value: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k, F.lit("\t"), v.cast("string"))


def write_lines(df: DataFrame, line: Column, path: str, order_by: list[Column] | None = None) -> None:
    """Writes one UTF-8 text line per row into a new folder; fails if it exists.

    With ``order_by`` the rows are range-partitioned and sorted first, so part
    files in name order list the lines in that order.
    """
    out = sort_by_key(df, *order_by) if order_by else df
    out.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_kv_text(df: DataFrame, key: Column | str, value: Column | str, path: str, sort: bool = False) -> None:
    """Writes ``key<TAB>value`` lines into a new folder, sorted by key when asked."""
    k = F.col(key) if isinstance(key, str) else key
    write_lines(df, kv_line(key, value), path, order_by=[k] if sort else None)
