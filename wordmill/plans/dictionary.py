"""Jobs and reports over dictionary lines (``headword item,item,...``).

``target`` is the language code in the volume path ``dict/qaa-<target>/...``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill import workspace
from wordmill.operators.dictionary import dictionary_pairs, key_value_scan, merge_translations
from wordmill.sinks.text import kv_line, write_kv_text
from wordmill.sources.tables import load

# SQL over table dict_lines: key before the first space, value after it.
KEY_VALUE_SQL = """
SELECT source, line_offset,
       CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS key,
       CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) ELSE '' END AS value
FROM dict_lines
"""

# SQL over table dict_lines: trimmed, non-empty items with their 0-based number.
PAIRS_SQL = f"""
SELECT source, line_offset, (row_number() OVER (PARTITION BY source, line_offset ORDER BY i) - 1)::INTEGER AS item_no,
       key AS headword, item AS translation,
       regexp_extract(source, 'dict/qaa-([^/]*)/', 1) AS target
FROM (
  SELECT source, line_offset, key, i,
         regexp_replace(parts[i], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS item
  FROM (SELECT *, string_split(value, ',') AS parts FROM ({KEY_VALUE_SQL})),
       LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
)
WHERE item <> ''
"""

# SQL over table dict_lines: one row per surviving item.
EXPLODE_LIST_SQL = f"SELECT source, line_offset, item_no, headword, translation FROM ({PAIRS_SQL})"

# SQL over table dict_lines: the written key<TAB>value lines.
KV_LINES_SQL = f"SELECT key || chr(9) || value AS line FROM ({KEY_VALUE_SQL})"

# SQL over table dict_lines: items per (headword, target).
MERGE_TRANSLATIONS_SQL = f"""
SELECT headword, target,
       string_agg(translation, ' | ' ORDER BY translation) || ' | ' AS merged,
       count(*) AS n_items, count(DISTINCT translation) AS n_distinct
FROM ({PAIRS_SQL}) GROUP BY headword, target
"""

# SQL over table dict_lines: merged items per headword.
TRANSLATION_JOB_SQL = f"""
SELECT headword, string_agg(translation, ' | ' ORDER BY translation) || ' | ' AS merged, count(*) AS n_items
FROM ({PAIRS_SQL}) GROUP BY headword
"""


def key_value_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary line split at its first space: source, line_offset, key, value."""
    return key_value_scan(load(spark, data_dir, "dict_lines"), keep=("source", "line_offset"))


def explode_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per surviving item: source, line_offset, item_no, headword, translation."""
    return dictionary_pairs(load(spark, data_dir, "dict_lines")).select(
        "source", "line_offset", "item_no", "headword", "translation"
    )


def merge_translations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each headword's items per target language, merged."""
    return merge_translations(dictionary_pairs(load(spark, data_dir, "dict_lines")), by=("headword", "target"))


def translation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every headword's items and writes sorted ``headword<TAB>merged`` lines to a new folder.

    The merged rows are checkpointed once into the shared folder, then both
    written as text and returned.
    """
    output = workspace.new_dir(spark, "translation")
    merged = merge_translations(dictionary_pairs(load(spark, data_dir, "dict_lines"))).checkpoint()
    write_kv_text(merged, "headword", "merged", output, sort=True)
    return merged.select("headword", "merged", "n_items")


def write_kv_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every dictionary line as ``key<TAB>value`` into a new folder; returns the written lines."""
    kv = key_value_scan(load(spark, data_dir, "dict_lines"))
    write_kv_text(kv, "key", "value", workspace.new_dir(spark, "dictionary_kv"))
    return kv.select(kv_line("key", "value").alias("line"))
