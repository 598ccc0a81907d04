"""Changes of the positional index from batch to batch, for copies of the index that follow it.

A delivered version of a file is current from its batch until the batch that
replaces it. Each posting takes over these two batches, so all states of the
index meet in one grouping by word and file name, and no state is built as a
whole. A row of the index changes only when one of its files does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators.text import tokenize_positions
from wordmill.sources import files
from wordmill.sources.tables import load
from wordmill.workspace import new_dir


def file_lifetimes(text_files: DataFrame) -> DataFrame:
    """The versions of every path that are current after some batch: from batch ``since`` until before ``until`` (null: to this day)."""
    versions = files.latest_per_path_within(text_files, "batch", ("delivered_at", "file_id"))
    following = F.lead("batch").over(Window.partitionBy("path").orderBy("batch"))
    return versions.select("path", "content", F.col("batch").alias("since"), following.alias("until"))


def _state(postings: Column, current: Callable[[Column, Column], Column]) -> Column:
    """The postings whose version is ``current``, in order."""
    return F.sort_array(F.transform(F.filter(postings, lambda p: current(p["since"], p["until"])), lambda p: F.struct(p["line_offset"], p["token_pos"])))


def index_changes(text_files: DataFrame, after: int | None = None) -> DataFrame:
    """Index rows that each batch inserts, replaces or deletes: batch, word, filename, change, postings, n_before, n_after.

    ``postings`` is the new list (null if deleted). Lists are compared with their
    repeated postings but without regard to order. With ``after``, only later
    batches are listed, and versions replaced by then aren't read.
    """
    versions = file_lifetimes(text_files)
    if after is not None:
        versions = versions.where(F.col("until").isNull() | (F.col("until") > after))
    lines = files.lines(files.decode(versions), keep=("since", "until"))
    found = tokenize_positions(lines, keep=("filename", "line_offset", "since", "until"))
    lives = found.groupBy("word", "filename").agg(F.collect_list(F.struct("since", "until", "line_offset", "token_pos")).alias("_lives"))
    batches = F.array_compact(F.array_union(F.col("_lives.since"), F.col("_lives.until")))
    if after is not None:
        batches = F.filter(batches, lambda b: b > after)
    each = lives.select("word", "filename", "_lives", F.explode(batches).alias("batch"))
    b = F.col("batch")
    now = _state(F.col("_lives"), lambda since, until: (since <= b) & (until.isNull() | (until > b)))
    before = _state(F.col("_lives"), lambda since, until: (since < b) & (until.isNull() | (until >= b)))
    changed = each.select("batch", "word", "filename", now.alias("postings"), before.alias("_before")).where("postings != _before")
    n_before, n_after = F.size("_before").cast("long"), F.size("postings").cast("long")
    change = F.when(n_before == 0, "insert").when(n_after == 0, "delete").otherwise("replace")
    postings = F.when(n_after > 0, F.col("postings"))
    return changed.select("batch", "word", "filename", change.alias("change"), postings.alias("postings"), n_before.alias("n_before"), n_after.alias("n_after"))


def index_change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the changes of all batches as a table with a folder for each batch, and returns its rows."""
    changes = index_changes(load(spark, data_dir, "text_files"))
    path = new_dir(spark, "index-changes")
    changes.write.partitionBy("batch").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)
