"""Exact deduplication with streaming state that lives on disk and never expires.

Arriving documents become slim fingerprint rows: the digest of the normalised
text, the document's stable identifier, its length and a locator of its content
(file and row number). A streaming aggregation keyed by digest keeps, for every
text ever seen, how many documents have it and which one stands for them. Its
state is in RocksDB with a copy in the stream's checkpoint folder, so it is not
bounded by memory, survives lost executors, and the next arrivals are compared
with everything before. Equal fingerprints are aggregated before the shuffle: a
text copied a billion times sends one row per task.

A digest that is already known is only a hint. The whole normalised texts are
compared, and a document that differs from the one it hit is grouped by its
text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.workspace import new_dir, stored

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Fingerprint rows of one micro-batch, in bytes of their files.
BATCH_BYTES = 100_000_000_000


def normalised(text: Column) -> Column:
    """The text without space, tab, LF, VT, FF and CR; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _located(docs: DataFrame) -> DataFrame:
    """doc_id, text and where each row is stored; rows that aren't read straight from files are written first."""
    where = ["_metadata.file_path", "_metadata.row_index"]
    docs = docs.select("doc_id", "text")
    try:
        return docs.select("doc_id", "text", F.col(where[0]).alias("file"), F.col(where[1]).alias("position"))
    except AnalysisException:
        return stored(docs, "arrivals").select("doc_id", "text", F.col(where[0]).alias("file"), F.col(where[1]).alias("position"))


def fingerprints(located: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Slim rows for the stream: digest, original length in code points, identifier and locator."""
    return located.select(
        digest(normalised(F.col("text"))).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        "doc_id", "file", "position",
    )


def update_state(arrivals: DataFrame, checkpoint: str) -> None:
    """Takes all waiting rows of a stream of fingerprints into the state kept under ``checkpoint``."""
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "position"))
    state = arrivals.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("n"))
    query = state.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_state(arrivals: DataFrame, checkpoint: str) -> DataFrame:
    """The state after the last committed micro-batch: digest, keep_id, keep_file, keep_position, n."""
    state = arrivals.sparkSession.read.format("statestore").load(checkpoint)
    best = F.col("value").getField(state.schema["value"].dataType.fieldNames()[0])
    n = F.col("value").getField(state.schema["value"].dataType.fieldNames()[1])
    return state.select(
        F.col("key.digest").alias("digest"), best["doc_id"].alias("keep_id"), best["file"].alias("keep_file"),
        best["position"].alias("keep_position"), n.alias("n"),
    )


def _state_of(rows: DataFrame) -> DataFrame:
    """Streams stored fingerprint rows into a new state and reads it."""
    spark = rows.sparkSession
    landing = new_dir(spark, "fingerprints")
    rows.write.parquet(landing)
    session = spark.newSession()  # the state store is a setting of the session, and the caller's stays as it is
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # else each partition reserves megabytes
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arrivals = session.readStream.schema(rows.schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing)
    checkpoint = new_dir(spark, "dedup_state")
    update_state(arrivals, checkpoint)
    return read_state(rows, checkpoint)


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups documents whose texts are equal without white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of equal
    texts the row with the longest original text stays, then the one with the
    smallest ``doc_id`` (null last), then the first stored. Returns one row per
    input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``,
    and the row's ``file`` and ``position``. Null and blank texts are equal to
    the empty text. Of fully repeated rows exactly one is kept. An empty table
    gives an empty result.
    """
    located = _located(docs)
    state = _state_of(fingerprints(located, digest))
    kept = (F.col("file") == F.col("keep_file")) & (F.col("position") == F.col("keep_position"))
    body = normalised(F.col("text"))
    judged = located.select("doc_id", "file", "position", body.alias("body"), digest(body).alias("digest")).join(state, "digest")
    judged = stored(judged.withColumn("kept", kept).withColumn("body", F.when(F.col("n") > 1, F.col("body"))).drop("keep_file", "keep_position"), "judged")

    originals = judged.where("kept AND n > 1").select("digest", F.col("body").alias("original"))
    hits = judged.where("NOT kept").join(originals, "digest")
    hits = hits.withColumn("body", F.when(F.col("body") != F.col("original"), F.col("body"))).drop("original")
    hits = stored(hits, "checked_hits")

    other = hits.where("body IS NOT NULL")
    fewer = other.groupBy("digest").agg(F.count(F.lit(1)).alias("other"))
    same = judged.where("kept").drop("body").unionByName(hits.where("body IS NULL").drop("body"))
    same = same.join(fewer, "digest", "left").select(
        "doc_id", "keep_id", (F.col("n") - F.coalesce("other", F.lit(0))).alias("group_size"), "kept", "digest", "file", "position"
    )
    return same.unionByName(_by_text(other, located))


def _by_text(other: DataFrame, located: DataFrame) -> DataFrame:
    """Documents that share a digest with a different text, grouped by the text itself."""
    lengths = located.select("file", "position", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    other = other.join(lengths, ["file", "position"])
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "position"))
    groups = other.groupBy("digest", "body").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    return other.drop("kept", "keep_id").join(groups, ["digest", "body"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        ((F.col("file") == F.col("best.file")) & (F.col("position") == F.col("best.position"))).alias("kept"),
        "digest", "file", "position",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns. Rows that aren't read straight from files are written first."""
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    try:
        plain.select("_metadata.row_index")
    except AnalysisException:
        plain = stored(plain, "arrivals")
    texts = plain.withColumnsRenamed({f"c{i}": name for i, name in enumerate(docs.columns) if name in ("doc_id", "text")})
    dropped = exact_duplicates(texts).where("NOT kept").select("file", "position")
    at = (F.col("_metadata.file_path") == F.col("file")) & (F.col("_metadata.row_index") == F.col("position"))
    return plain.join(dropped, at, "left_anti").toDF(*docs.columns)
