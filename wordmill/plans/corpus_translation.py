"""Word-by-word translation of corpus files into every language of the dictionary.

The dictionary isn't sent to the files as a whole: each file meets the entries
of its own words only. Everything between words stays as it is.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import TOKEN_PATTERN, dictionary_target
from wordmill.operators.dictionary import dictionary_pairs
from wordmill.plans.corpus import corpus_of
from wordmill.sources import files
from wordmill.sources.tables import load
from wordmill.workspace import new_dir

SCHEMA = "path string, line_offset long, target string, text string, n_tokens long, n_translated long"


def best_translations(dict_lines: DataFrame) -> DataFrame:
    """headword, target, translation: the item listed most often for the headword in that language (ties: the first in byte order)."""
    counts = dictionary_pairs(dict_lines).groupBy("headword", "target", "translation").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("headword", "target").agg(F.min(F.struct(-F.col("n"), "translation")).alias("best")).select("headword", "target", F.col("best.translation").alias("translation"))


def translate_files(decoded: DataFrame, dict_lines: DataFrame) -> DataFrame:
    """Each line of ``decoded`` files in each target language: path, line_offset, target, text, n_tokens, n_translated.

    A token is replaced if it equals a headword exactly; inserted text isn't translated again.
    """
    # One entry for each language that has a dictionary.
    targets = sorted(row.target for row in dict_lines.select(dictionary_target("source").alias("target")).distinct().collect())
    words = files.file_tokens(decoded).select("path", F.col("word").alias("headword")).distinct()
    entries = words.join(best_translations(dict_lines), "headword").select(F.col("path").alias("of_path"), "headword", "target", "translation")
    token = re.compile(f"({TOKEN_PATTERN})")

    def translate(lines: pa.Table, entries: pa.Table) -> pa.Table:
        known = {target: {} for target in targets}
        for entry in entries.to_pylist():
            known[entry["target"]][entry["headword"]] = entry["translation"]
        rows = []
        for path, offset, line in zip(*(lines.column(name).to_pylist() for name in ("path", "line_offset", "line")), strict=True):
            parts = token.split(line)  # every other part is a token
            for target, translations in known.items():
                found = [translations.get(word) for word in parts[1::2]]
                new = list(parts)
                new[1::2] = [word if item is None else item for word, item in zip(parts[1::2], found, strict=True)]
                rows.append((path, offset, target, "".join(new), len(found), len(found) - found.count(None)))
        names = ("path", "line_offset", "target", "text", "n_tokens", "n_translated")
        kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.table({name: pa.array(list(column), kind) for name, kind, column in zip(names, kinds, columns, strict=True)})

    lines = files.lines(decoded).select("path", "line_offset", "line")
    return lines.groupBy("path").cogroup(entries.groupBy("of_path")).applyInArrow(translate, SCHEMA)


def corpus_translation_job(spark: SparkSession, data_dir: str, lang: str = "qaa") -> DataFrame:
    """Translates the corpus files labelled ``lang``. Writes a folder for each language, where the lines of a file lie together and in order."""
    sources = corpus_of(spark, data_dir).where(F.col("lang") == lang)
    translated = translate_files(sources, load(spark, data_dir, "dict_lines"))
    path = new_dir(spark, "translated-corpus")
    translated.sortWithinPartitions("target", "path", "line_offset").write.partitionBy("target").parquet(path)
    return spark.read.schema(translated.schema).parquet(path).select(*translated.columns)
