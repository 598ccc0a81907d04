"""Files as rows: choosing versions, decoding bytes, splitting lines.

A file is one row holding its path and bytes, whether it comes from the
``text_files`` delivery table or from a directory read with Spark's
``binaryFile`` source. Everything after that is the same:

* ``current_versions`` keeps one delivery per path (highest batch, then latest
  delivery, then highest id) with a row-number window that Spark limits per
  partition before the shuffle, so at most one row per path and map task
  crosses the network.
* ``decode`` drops hidden names, unreadable content and broken gzip streams,
  gunzips ``.gz`` paths and decodes UTF-8 (one U+FFFD per invalid byte), with
  the leading byte order mark removed from the text.
* ``lines`` splits each file into lines and gives every line the byte offset
  of its first byte, counting terminators, blank lines and the BOM. Line byte
  lengths are the UTF-8 lengths of the decoded lines when the file is valid
  UTF-8, and come from a one-byte-per-character view of the bytes otherwise,
  so an invalid byte counts as one; the running total per file is a
  vectorised Arrow prefix sum, so no shuffle or sort is needed.

A file is processed in one task, like a record in any row-oriented source, so
a single file must fit in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions import bytes as B
from wordmill.functions.text import (
    BYTE_ORDER_MARK,
    base_name,
    is_hidden_name,
    raw_lines,
    strip_terminator,
    tokens,
)

VERSION_ORDER = ("batch", "delivered_at", "file_id")


def latest_per_path(files: DataFrame, order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per path: the row that is greatest by ``order`` (all descending)."""
    return latest_per_path_within(files, None, order)


def latest_per_path_within(files: DataFrame, group: str | None, order: tuple[str, ...]) -> DataFrame:
    """One row per path (and ``group`` value, when given): the greatest by ``order``, descending."""
    keys = ["path"] + ([group] if group else [])
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return files.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_versions(text_files: DataFrame) -> DataFrame:
    """The current delivery of every path: highest batch, then latest delivered_at, then highest file_id."""
    return latest_per_path(text_files)


def batch_versions(text_files: DataFrame, batch: int) -> DataFrame:
    """One delivery per path within one batch: latest delivered_at, then highest file_id."""
    return latest_per_path(text_files.where(F.col("batch") == F.lit(batch)), ("delivered_at", "file_id"))


def decode(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Keeps readable files and adds ``data`` (decompressed bytes) and ``text`` (decoded, BOM removed).

    Hidden names (base name starting with '_' or '.'), null content and
    '.gz' paths whose bytes are not a complete gzip stream are dropped.
    """
    path = F.col(path_col)
    content = F.col(content_col)
    is_gz = path.endswith(".gz")
    readable = files.where(content.isNotNull() & ~is_hidden_name(path))
    with_data = readable.withColumn(
        "data", F.when(is_gz, B.gunzip(F.when(is_gz, content))).otherwise(content)
    ).where(F.col("data").isNotNull())
    as_string = F.col("data").cast("string")
    flagged = with_data.withColumn("utf8_valid", F.is_valid_utf8(as_string))
    valid = F.col("utf8_valid")
    text = F.when(valid, as_string).otherwise(B.utf8_per_byte(F.when(~valid, F.col("data"))))
    return flagged.withColumn("text", F.regexp_replace(text, "^" + BYTE_ORDER_MARK, ""))


def corpus(text_files: DataFrame) -> DataFrame:
    """Readable current versions of all paths, decoded (the corpus most reports read)."""
    return decode(current_versions(text_files))


def file_raw_lines():
    """Lines of a decoded file, each with its terminator.

    A file holding only a byte order mark has one empty line: its bytes form
    a line even though its text is empty.
    """
    bom_only = (F.col("text") == F.lit("")) & (F.octet_length("data") > 0)
    return F.when(bom_only, F.array(F.lit(""))).otherwise(raw_lines("text"))


def lines(decoded: DataFrame, with_offsets: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line: path, filename, line_no, line (and line_offset), plus the ``keep`` columns.

    ``line_no`` is the 0-based line number within the file.
    """
    cols = [F.col("path"), base_name("path").alias("filename"), *[F.col(c) for c in keep]]
    if with_offsets:
        staged = decoded.select(*cols, file_raw_lines().alias("_raw"), "data", "utf8_valid")
        names = [c for c in staged.columns if c not in ("_raw", "data", "utf8_valid")]
        # Byte length of every line with its terminator. Valid UTF-8 measures
        # the decoded line (plus the three BOM bytes before the first line);
        # otherwise the bytes are viewed one character per byte.
        has_bom = F.substring("data", 1, 3) == F.lit(bytearray(b"\xef\xbb\xbf"))
        from_text = F.transform(
            "_raw", lambda x, i: F.octet_length(x) + F.when((i == 0) & has_bom, F.lit(3)).otherwise(F.lit(0))
        )
        from_bytes = F.transform(raw_lines(F.decode(F.col("data"), "ISO-8859-1")), lambda x: F.length(x))
        starts = B.line_starts(F.when(F.col("utf8_valid"), from_text).otherwise(from_bytes))
        exploded = staged.select(
            *names, F.posexplode(F.arrays_zip(F.col("_raw").alias("line"), starts.alias("line_offset"))).alias("line_no", "l")
        ).where(F.col("l.line").isNotNull())
        return exploded.select(
            *names,
            F.col("line_no"),
            F.col("l.line_offset").alias("line_offset"),
            strip_terminator("l.line").alias("line"),
        )
    exploded = decoded.select(*cols, F.posexplode(file_raw_lines()).alias("line_no", "raw"))
    return exploded.select(
        *[c for c in exploded.columns if c not in ("line_no", "raw")], F.col("line_no"), strip_terminator("raw").alias("line")
    )


def file_tokens(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: path, filename, word (no positions; no line split needed)."""
    return decoded.select(
        "path", base_name("path").alias("filename"), *keep, F.explode(tokens("text")).alias("word")
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads a file, directory or glob as file rows ``path, content`` with Spark's binaryFile source.

    The path column is the full URI; hidden names are skipped by the source
    and again by ``decode``. Subdirectories are not read recursively.
    """
    return spark.read.format("binaryFile").load(path).select(F.col("path"), F.col("content"))
