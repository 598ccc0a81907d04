"""Alerts for log lines that contain one of a list of phrases, maintained from the relay's stream.

A line may be sent again, earlier or later, even with another text; the row with
the earliest ``received_at`` counts (ties: the smallest line). Spark's keyed
state (on disk, see :mod:`wordmill.session`) holds that row for every line, so the
order of arrival doesn't matter. Each micro-batch adds the alerts of its lines to
a table kept by line: a line that comes again replaces its own alerts, and a batch
that runs again after a restart changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import TOKEN_PATTERN, tokens
from wordmill.streaming.logs import read_log_stream, run_update
from wordmill.streaming.maintained import maintained_table


def phrase_tokens(phrases: list[str]) -> dict[str, list[str]]:
    """The tokens of each phrase. Raises a ValueError if one has none."""
    split = {phrase: re.findall(TOKEN_PATTERN, phrase) for phrase in phrases}
    if not all(split.values()):
        raise ValueError("a phrase needs at least one token")
    return split


def phrase_matches(lines: DataFrame, phrases: list[str]) -> DataFrame:
    """Lines that contain a phrase's tokens in a row: phrase, path, line_offset, n_matches, received_at.

    Tokens match exactly, whatever white space is between them; overlapping matches count.
    """
    split = phrase_tokens(phrases)
    longest = max(map(len, split.values()), default=1)
    # As long as the list that the caller gave.
    sought = F.broadcast(lines.sparkSession.createDataFrame([(phrase, words[0], words) for phrase, words in split.items()], "phrase string, first string, words array<string>"))
    found = lines.select("path", "line_offset", "received_at", tokens("line").alias("found"))
    # Each token with those that a phrase starting there would need.
    runs = F.transform("found", lambda _, at: F.slice("found", at + 1, F.lit(longest)))
    each = found.select("path", "line_offset", "received_at", F.explode(runs).alias("run")).withColumn("first", F.get("run", F.lit(0)))
    matches = each.join(sought, "first").where(F.slice("run", F.lit(1), F.size("words")) == F.col("words"))
    return matches.groupBy("phrase", "path", "line_offset", "received_at").agg(F.count(F.lit(1)).alias("n_matches")).select("phrase", "path", "line_offset", "n_matches", "received_at")


def _alerts(batch: DataFrame, phrases: list[str]) -> DataFrame:
    """The alerts of a batch, and a row without a phrase for each line that has come with different texts: it takes back earlier alerts."""
    changed = batch.where("least_text != greatest_text").select(F.lit(None).cast("string").alias("phrase"), "path", "line_offset", F.lit(0).cast("long").alias("n_matches"), "received_at")
    return phrase_matches(batch, phrases).unionByName(changed)


def run_phrase_alerts(spark: SparkSession, source: str, alerts_dir: str, checkpoint: str, phrases: list[str], available_now: bool = True, files_per_trigger: int | None = 1):
    """Watches the Parquet files that arrive in ``source`` and maintains the alerts in the table ``alerts_dir``."""
    phrase_tokens(phrases)
    text = F.xxhash64("line")
    lines = read_log_stream(spark, source, files_per_trigger).groupBy("path", "line_offset").agg(
        F.min(F.struct("received_at", "line")).alias("kept"), F.min(text).alias("least_text"), F.max(text).alias("greatest_text")
    )
    lines = lines.select("path", "line_offset", "kept.*", "least_text", "greatest_text")
    return run_update(lines, alerts_dir, ("path", "line_offset"), checkpoint, available_now, lambda batch: _alerts(batch, phrases))


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """phrase, path, line_offset, n_matches and the line's earliest received_at."""
    return maintained_table(spark, alerts_dir).read().where("phrase IS NOT NULL")
