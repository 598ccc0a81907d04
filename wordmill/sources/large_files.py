"""Reading text files of any size in splits, with exact line byte offsets.

A file read as one row must fit in a task's memory. Here Spark's text source
reads files as streams of lines split on LF; it keeps each line's raw bytes (a
CR before the LF stays in the line) and skips a leading byte order mark. Plain
and bzip2 files are split among tasks, a gzip file is streamed by one. Offsets
count decompressed bytes, so compression doesn't change a row. A damaged archive
stops the job with Spark's error; with ``spark.sql.files.ignoreCorruptFiles`` its
lines before the damage are kept.

Offsets come from three parts, none of which shuffles the lines:

* per split: the bytes of its lines (each with its LF), one small row per
  split. A split's first line starts where the previous split's last line
  ended, so running totals over the splits of a file give each split's first
  offset. Whether a three-byte BOM began the first line, the size of a plain
  file minus its line bytes tells; of an archive the first bytes are looked at.
  Every later line then moves by three bytes.
* within a split: a running total of line lengths in read order, computed by
  an iterator Arrow UDF that keeps its sum across the batches of a task.
* within an LF line: lone CRs also end lines; those few pieces are measured
  on a one-byte-per-character view of the bytes. Text between two LFs has to
  fit in a row.

The result has the columns of :func:`wordmill.sources.files.lines`.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.functions import bytes as B
from wordmill.functions.text import base_name

#: Names of files whose bytes are compressed text.
COMPRESSED_ENDINGS = (".gz", ".bz2")


def running_offsets_in_runs(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Offset of each row within its run of equal (file, block) keys, over consecutive batches."""
    last_key, carry = None, 0
    for files_, blocks, lengths in batches:
        f = np.asarray(files_.to_pylist(), dtype=object)
        b = np.asarray(blocks, dtype=np.int64)
        n = np.asarray(lengths, dtype=np.int64)
        m = len(n)
        if m == 0:
            yield pa.array([], type=pa.int64())
            continue
        same = np.empty(m, dtype=bool)
        same[1:] = (f[1:] == f[:-1]) & (b[1:] == b[:-1])
        same[0] = last_key == (f[0], int(b[0]))
        starts = ~same
        exclusive = np.cumsum(n) - n
        run_start = np.maximum.accumulate(np.where(starts, np.arange(m), 0))
        out = exclusive - exclusive[run_start]
        if not starts[0]:
            first = int(np.argmax(starts)) if starts.any() else m
            out[:first] += carry
        carry = int(out[-1] + n[-1])
        last_key = (f[-1], int(b[-1]))
        yield pa.array(out, type=pa.int64())


@F.arrow_udf(T.LongType())
def _offsets_within_split(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    yield from running_offsets_in_runs(batches)


def _decoded_path(file_path: Column) -> Column:
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def is_compressed(path: Column) -> Column:
    gz, bz2 = (path.endswith(ending) for ending in COMPRESSED_ENDINGS)
    return gz | bz2


def _archives_with_bom(spark: SparkSession, uris: list[str]) -> list[str]:
    """The paths of those compressed files whose text begins with a BOM. Only their first bytes are read, many at a time."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def path_if_bom(uri: str) -> str | None:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = codecs.getCodec(path).createInputStream(path.getFileSystem(conf).open(path))
        try:
            return path.toString() if all(stream.read() == byte for byte in b"\xef\xbb\xbf") else None
        finally:
            stream.close()

    with ThreadPoolExecutor(16) as pool:
        return [path for path in pool.map(path_if_bom, uris) if path]


def _split_starts(raw: DataFrame, archives_with_bom: DataFrame) -> DataFrame:
    """For each split of each file, the offset of its first line without a BOM, and the BOM's length."""
    splits = raw.groupBy("path", "_block", "_size").agg(F.sum("_len").alias("_bytes")).join(archives_with_bom, "path", "left")
    in_file = Window.partitionBy("path")
    in_order = in_file.orderBy("_block")
    # The last line counts an LF that it may lack, so the sizes differ by 2 or 3 with a BOM.
    plain_bom = ~is_compressed(F.col("path")) & (F.col("_size") - F.sum("_bytes").over(in_file) >= 2)
    has_bom = plain_bom | F.col("_archive_bom").isNotNull()
    return splits.select(
        "path",
        "_block",
        (F.sum("_bytes").over(in_order) - F.col("_bytes")).alias("_base"),
        F.when(has_bom, 3).otherwise(0).alias("_bom"),
        (F.row_number().over(in_order) == 1).alias("_first"),
    )


def file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """path, filename, line_offset, line for every line of the plain, gzip and bzip2 files under ``paths``."""
    text = spark.read.option("lineSep", "\n").text(paths)
    with_bom = _archives_with_bom(spark, [uri for uri in text.inputFiles() if uri.endswith(COMPRESSED_ENDINGS)])
    with_bom = spark.createDataFrame([(path, True) for path in with_bom], "path string, _archive_bom boolean")
    raw = text.select(
        _decoded_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("value").alias("_v"),
        (F.octet_length("value") + 1).cast("bigint").alias("_len"),
    )
    # One short row per split: fewer bytes than the file listing that planning the scan takes anyway.
    starts = F.broadcast(_split_starts(raw, with_bom))
    located = raw.withColumn("_within", _offsets_within_split("path", "_block", "_len")).join(starts, ["path", "_block"], "left")
    # The two scans must be split alike; a line without its split stops the job instead of vanishing.
    base = F.coalesce("_base", F.raise_error(F.lit("the files were split differently in two scans")).cast("bigint"))
    view = F.decode(F.col("_v").cast("binary"), "ISO-8859-1")
    pieces = F.split(view, "\r", -1)
    kept = F.slice(pieces, 1, F.when(view.endswith("\r"), F.size(pieces) - 1).otherwise(F.size(pieces)))
    # The BOM is part of the file's first piece: everything after that moves by it.
    start = F.when(F.col("_first") & (F.col("_within") == 0), F.lit(0)).otherwise(base + F.col("_within") + F.col("_bom"))
    staged = located.select("path", start.alias("_start"), (base + F.col("_within") + F.col("_bom")).alias("_after_bom"), kept.alias("_pieces"))
    lengths = F.transform("_pieces", lambda p: F.length(p) + 1)
    inside = F.coalesce(B.line_starts(F.when(F.size("_pieces") > 1, lengths)), F.array(F.lit(0).cast("bigint")))
    exploded = staged.select(
        "path", "_start", "_after_bom", F.explode(F.arrays_zip(F.col("_pieces").alias("p"), inside.alias("o"))).alias("_l")
    )
    as_bytes = F.encode(F.col("_l.p"), "ISO-8859-1")
    as_string = as_bytes.cast("string")
    valid = F.is_valid_utf8(as_string)
    line = F.when(valid, as_string).otherwise(B.utf8_per_byte(F.when(~valid, as_bytes)))
    return exploded.select(
        "path", base_name("path").alias("filename"), F.when(F.col("_l.o") == 0, F.col("_start")).otherwise(F.col("_after_bom") + F.col("_l.o")).alias("line_offset"), line.alias("line")
    )
