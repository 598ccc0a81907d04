"""Token ids of documents as Parquet files that can be read in part.

The files hold one row per document in ascending order of ``doc_id``, so they
form one long stream of tokens. Ids are a list column with a dictionary: a
vocabulary of 50,000 takes two bytes a token. ``doc_id``, ``position`` and
``n_tokens`` are delta-encoded. Small row groups and pages with indexes let a
reader fetch a few documents, a stretch of the stream, or the columns without
ids, and skip the rest.

Every task writes one file and numbers its tokens from 0 (``position``). A small
table beside the files, with one row for each of them, tells where each file
begins in the stream; nothing is tokenized or sorted twice.

A null text counts as empty and has the end id alone. Documents with the same
id, or with none (they come first), all stay. An empty table gives files without
rows. Other columns of the input aren't stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import by_text_bytes
from wordmill.llm.packing import byte_level_bpe

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, position = byte_level_bpe(tokenizer_path), np.array([end_id], np.int32), 0
        part = TaskContext.get().partitionId()
        for batch in by_text_bytes(batches):
            ids = []
            for text in batch.column("text"):
                ids += tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all").astype(np.int32, copy=False), end
            ends = np.cumsum([0, *map(len, ids)])[::2]
            lengths = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(lengths), part, np.int32)),
                    pa.array(position + ends[:-1]),
                    pa.array(lengths),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(ids))),
                ],
                names=["doc_id", "part", "position", "n_tokens", "ids"],
            )
            position += int(ends[-1])

    return docs.mapInArrow(encode, f"doc_id {kind}, part int, position long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Tokenizes whole texts, ends each with ``end_id`` and writes them to the new folder ``path``."""
    spark, ties = docs.sparkSession, F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"), ties).sortWithinPartitions("doc_id", ties)
    files = _encoded(ordered, tokenizer_path, end_id).write.option("parquet.writer.version", "v2")
    for column in ("doc_id", "position", "n_tokens"):
        files = files.option(f"parquet.enable.dictionary#{column}", "false")
    files.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes).option("parquet.page.row.count.limit", PAGE_ROWS).parquet(f"{path}/tokens")
    # One row for each file, that is for each task of the job above.
    parts = sorted(spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = np.cumsum([0, *(n for _, n in parts)]).tolist()
    rows = [(part, start, n) for (part, n), start in zip(parts, starts[:-1], strict=True)]
    spark.createDataFrame(rows, "part int, part_start long, part_tokens long").coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    Only the columns used are read, and filters on ``doc_id`` skip row groups and pages.
    """
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    rows = spark.read.parquet(f"{path}/tokens").join(parts, "part")
    return rows.select("doc_id", (F.col("part_start") + F.col("position")).alias("start"), "n_tokens", "ids")


def read_stretch(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    """The tokens ``first`` to ``end`` (excluded) of the stream: ``start`` and ``ids``, one row per document that has some.

    Files outside the stretch aren't opened for their ids.
    """
    parts = spark.read.parquet(f"{path}/parts").where((F.col("part_start") < end) & (F.col("part_start") + F.col("part_tokens") > first))
    span = parts.agg(F.min("part"), F.max("part")).first()
    rows = spark.read.parquet(f"{path}/tokens").where(F.col("part").between(*span)).join(F.broadcast(parts), "part")
    rows = rows.withColumn("start", F.col("part_start") + F.col("position")).where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first))
    skipped = F.greatest(F.lit(first) - F.col("start"), F.lit(0))
    taken = F.least(F.lit(end) - F.col("start"), F.col("n_tokens")) - skipped
    return rows.select((F.col("start") + skipped).alias("start"), F.slice("ids", (skipped + 1).cast("int"), taken.cast("int")).alias("ids"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in tokens.schema.fields if f.name != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), sums], names=[*(f.name for f in kept), "ids_crc32"])

    return tokens.mapInArrow(check, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", ids_crc32 long")
