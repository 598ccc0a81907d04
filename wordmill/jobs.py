"""The three batch jobs over files, as a user runs them: an input path and an output path.

* ``word_count(input, output)``: text files to ``word<TAB>count`` lines sorted
  by word, in a new folder.
* ``translation(input, output)``: dictionary files (``headword item,item``)
  to ``headword<TAB>item | item | `` lines sorted by headword, in a new folder.
* ``inverted_index(input, table)``: text files to the positional index table
  at ``table``. Running it again upserts: keys it produces take the new
  posting lists, other rows (stale ones too) stay.

Inputs are a file, a folder or a glob. Hidden files (names starting with '_'
or '.') are skipped, folders are not read recursively. Files may have any
size, compressed ('.gz' or '.bz2') or not.

``token_positions(input, table)`` lists every token occurrence with its place in
a new table, for input whose posting lists would be too long for rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import bytes as B
from wordmill.functions.text import row_key
from wordmill.operators.dictionary import explode_list, key_value_scan, merge_translations
from wordmill.operators.index import inverted_index as build_index
from wordmill.operators.index import cluster_by_word
from wordmill.operators.text import tokenize, tokenize_positions, word_count as count_words
from wordmill.plans.index import index_table
from wordmill.sinks.keyed import KeyedTable
from wordmill.sinks.text import write_kv_text
from wordmill.sources.large_files import file_lines


def text_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Column ``line`` with every line of the files under ``input_path``; an invalid byte becomes one U+FFFD."""
    value = F.col("value")
    valid = F.is_valid_utf8(value)
    repaired = B.utf8_per_byte(F.when(~valid, value.cast("binary")))
    return spark.read.text(input_path).select(F.when(valid, value).otherwise(repaired).alias("line"))


def word_count(spark: SparkSession, input_path: str, output: str) -> None:
    write_kv_text(count_words(tokenize(text_lines(spark, input_path))), "word", "cnt", output, sort=True)


def translation(spark: SparkSession, input_path: str, output: str) -> None:
    merged = merge_translations(explode_list(key_value_scan(text_lines(spark, input_path))))
    write_kv_text(merged, "headword", "merged", output, sort=True)


def index_rows(lines: DataFrame) -> DataFrame:
    """Index rows (row_key, word, filename, postings, n_postings) of located lines."""
    occ = tokenize_positions(lines, keep=("filename", "line_offset"))
    idx = build_index(occ, by=("word", "filename"))
    return idx.select(row_key("word", "filename").alias("row_key"), "word", "filename", "postings", "n_postings")


def inverted_index(spark: SparkSession, input_path: str, table_location: str) -> KeyedTable:
    table = index_table(spark, table_location)
    table.write(cluster_by_word(index_rows(file_lines(spark, input_path))))
    table.compact_if_due()
    return table


def token_positions(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Writes filename, line_offset, token_pos and word of every token to the new table ``output``, and returns its rows.

    Rows are sorted by word within each task, so that a lookup by word skips most of the table.
    """
    found = tokenize_positions(file_lines(spark, input_path), keep=("filename", "line_offset"))
    found.select("filename", "line_offset", "token_pos", "word").sortWithinPartitions("word").write.parquet(output)
    return spark.read.parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordmill", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["word-count", "translation", "inverted-index"])
    parser.add_argument("input")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    from wordmill.session import build_session

    spark = build_session()
    {"word-count": word_count, "translation": translation, "inverted-index": inverted_index}[args.job](
        spark, args.input, args.output
    )
    spark.stop()


if __name__ == "__main__":
    main()
