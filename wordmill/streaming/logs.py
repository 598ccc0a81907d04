"""Streaming jobs over the log relay.

The relay delivers rows roughly in ``received_at`` order, with repeats and
re-sent copies. Two stages keep each step exactly once:

1. ``run_dedup`` appends the first arrival of every ``(path, line_offset)``,
   once, to a Parquet table through the file sink (whose commit log makes the
   append exactly once). Spark's state store holds the identities seen so far.
   An identity can come back at any later time, so its state is kept for good;
   queries use the RocksDB state store, which keeps it on local disk and in
   the checkpoint rather than in executor memory. Besides, every arrival adds a
   slim row to the table, from which copies are counted.
2. Counting jobs read that table as a stream and maintain keyed result
   tables (:mod:`wordmill.streaming.maintained`).

Both stages resume from their checkpoints after a stop at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wordmill.functions.text import tokens
from wordmill.plans.log_reports import LATE_AFTER_SECONDS, delay_seconds
from wordmill.streaming.maintained import batch_sink, maintained_table
from wordmill.workspace import setting

LOG_SCHEMA = "path string, line_offset bigint, line string, written_at timestamp, received_at timestamp"
KEPT_SCHEMA = LOG_SCHEMA + ", kind string, copies bigint"

#: State partitions of a new query on a small cluster, or on one whose executors haven't all come up yet.
LEAST_STATE_PARTITIONS = 12
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A commit then writes the micro-batch's changes only, not whole files of the store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _first_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a micro-batch's rows of each line identity the one received first (ties: the smallest line). A task holds its share of the micro-batch."""
    held = list(batches)
    if held:
        rows = pa.Table.from_batches(held).sort_by([("received_at", "ascending"), ("line", "ascending")])
        numbered = rows.select(["path", "line_offset"]).append_column("at", pa.array(range(len(rows)), pa.int64()))
        first = numbered.group_by(["path", "line_offset"]).aggregate([("at", "min")])["at_min"]
        yield from rows.take(first).to_batches()


def read_log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Log rows arriving as Parquet files in ``source``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """First arrival per (path, line_offset), and a row of kind 'copy' for every arrival, as an append-only stream."""
    identity = ["path", "line_offset"]
    # Spark keeps any row of those that a micro-batch holds, so only the right one may reach it.
    first = stream.repartition(*identity).mapInArrow(_first_in_batch, LOG_SCHEMA).dropDuplicates(identity)
    first = first.withColumns({"kind": F.lit("first"), "copies": F.lit(0).cast("long")})
    arrived = stream.select(*identity, F.lit("copy").alias("kind"), F.lit(1).cast("long").alias("copies"))
    return first.unionByName(arrived, allowMissingColumns=True)


def _start(spark: SparkSession, writer: DataStreamWriter):
    """Starts a query with its state on disk, in about as many partitions as the cluster has cores.

    Every micro-batch commits each state partition, however few rows it brings, so many small ones
    take most of its time. A query that has a checkpoint goes on with the partitions and the store recorded there.
    """
    shuffle = "spark.sql.shuffle.partitions"
    partitions = min(int(spark.conf.get(shuffle)), max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))
    with ExitStack() as settings:
        for key, value in {**ROCKSDB, shuffle: str(partitions)}.items():
            settings.enter_context(setting(spark, key, value))
        return writer.start()


def _finish(query, trigger_once: bool):
    if trigger_once:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise err
    return query


def run_dedup(spark: SparkSession, source: str, kept_dir: str, checkpoint: str, available_now: bool = True, files_per_trigger: int | None = 1):
    """Stage 1: appends first arrivals (and a slim row per arrival) to the Parquet table ``kept_dir``."""
    writer = first_arrivals(read_log_stream(spark, source, files_per_trigger)).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", kept_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _finish(_start(spark, writer), available_now)


def read_kept_stream(spark: SparkSession, kept_dir: str) -> DataFrame:
    """First arrivals from the stage-1 table, as a stream."""
    return spark.readStream.schema(KEPT_SCHEMA).parquet(kept_dir).where(F.col("kind") == "first").drop("kind", "copies")


def kept_lines(spark: SparkSession, kept_dir: str) -> DataFrame:
    """The deduplicated table as a batch: kept row and n_copies per (path, line_offset)."""
    rows = spark.read.schema(KEPT_SCHEMA).parquet(kept_dir)
    copies = rows.groupBy("path", "line_offset").agg(F.sum("copies").alias("n_copies"))
    first = rows.where(F.col("kind") == "first").drop("kind", "copies")
    return first.join(copies, ["path", "line_offset"]).select(
        "path", "line_offset", "line", "written_at", "received_at", "n_copies"
    )


def run_update(
    query_df: DataFrame, location: str, keys: tuple[str, ...], checkpoint: str, available_now: bool, build: Callable[[DataFrame], DataFrame] = lambda batch: batch
):
    """Maintains the table at ``location`` from the changed rows of a streaming aggregation."""
    spark = query_df.sparkSession
    writer = query_df.writeStream.outputMode("update").foreachBatch(batch_sink(spark, location, checkpoint, keys, build=build))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _finish(_start(spark, writer), available_now)


def run_word_counts(spark: SparkSession, kept_dir: str, counts_dir: str, checkpoint: str, available_now: bool = True):
    """Stage 2: running token counts of distinct lines, maintained in the table ``counts_dir``."""
    words = read_kept_stream(spark, kept_dir).select(F.explode(tokens("line")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return run_update(counts, counts_dir, ("word",), checkpoint, available_now)


def run_windowed_counts(spark: SparkSession, kept_dir: str, counts_dir: str, checkpoint: str, available_now: bool = True):
    """Stage 2: token counts per writing hour. A line counts however late it is, so the counts of all hours stay in the state store."""
    lines = read_kept_stream(spark, kept_dir).where(F.col("written_at").isNotNull())
    words = lines.select(F.window("written_at", "1 hour").start.alias("window_start"), F.explode(tokens("line")).alias("word"))
    counts = words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return run_update(counts, counts_dir, ("window_start", "word"), checkpoint, available_now)


def run_path_activity(spark: SparkSession, kept_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Stage 2: lines, tokens and late lines per (path, writing hour), however late they are."""
    lines = read_kept_stream(spark, kept_dir).where(F.col("written_at").isNotNull())
    grouped = lines.groupBy("path", F.window("written_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size(tokens("line"))).cast("bigint").alias("n_tokens"),
        F.sum((delay_seconds() > LATE_AFTER_SECONDS).cast("int")).cast("bigint").alias("n_late"),
    )
    return run_update(grouped, out_dir, ("path", "window_start"), checkpoint, available_now)


def run_late_lines(spark: SparkSession, kept_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Stage 2: appends kept lines that arrived more than an hour after writing to ``out_dir``."""
    lines = read_kept_stream(spark, kept_dir).where(F.col("written_at").isNotNull())
    late = lines.withColumn("delay_seconds", delay_seconds()).where(F.col("delay_seconds") > LATE_AFTER_SECONDS)
    writer = late.select("path", "line_offset", "written_at", "received_at", "delay_seconds").writeStream.format("parquet")
    writer = writer.option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _finish(_start(spark, writer), available_now)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    return maintained_table(spark, location).read()
