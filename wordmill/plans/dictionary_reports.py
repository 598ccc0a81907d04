"""Reports over the dictionary, alone and against the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.text import dictionary_target, first_space_key, first_space_value, list_items, tokens, trim_c0
from wordmill.operators.dictionary import dictionary_pairs
from wordmill.plans.dictionary import KEY_VALUE_SQL, PAIRS_SQL
from wordmill.operators.graph import connected_components
from wordmill.plans.corpus import corpus_of, corpus_word_counts
from wordmill.operators.ordering import top_by_count
from wordmill.plans.corpus_reports import word_count_by_lang_df, word_count_per_file_df
from wordmill.sources import files
from wordmill.sources.tables import load
from wordmill.workspace import stored

# SQL over table dict_lines: per-headword profile.
HEADWORD_STATS_SQL = f"""
SELECT headword, count(DISTINCT (source, line_offset)) AS n_lines, count(*) AS n_items,
       count(DISTINCT translation) AS n_distinct, count(DISTINCT source) AS n_volumes,
       list_sort(list(DISTINCT target)) AS targets
FROM ({PAIRS_SQL}) GROUP BY headword
"""

# SQL over table dict_lines: pairs listed twice or more.
DUPLICATE_TRANSLATIONS_SQL = f"""
SELECT headword, translation, count(*) AS n FROM ({PAIRS_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""

# SQL over table dict_lines: the dictionary inverted per (target, translation).
REVERSE_DICTIONARY_SQL = f"""
SELECT target, translation, list_sort(list(DISTINCT headword)) AS headwords,
       count(DISTINCT headword) AS n_headwords, count(*) AS n_pairs
FROM ({PAIRS_SQL}) GROUP BY ALL
"""

# SQL over table dict_lines: per-target coverage and headwords present in every target.
TARGET_COVERAGE_SQL = f"""
WITH p AS ({PAIRS_SQL}),
shared AS (SELECT headword FROM p GROUP BY headword
           HAVING count(DISTINCT target) = (SELECT count(DISTINCT target) FROM p))
SELECT target, count(DISTINCT headword) AS n_headwords, count(*) AS n_pairs,
       count(DISTINCT translation) AS n_translations,
       count(DISTINCT CASE WHEN headword IN (SELECT headword FROM shared) THEN headword END) AS n_shared
FROM p GROUP BY target
"""

# SQL over table dict_lines: lines with a problem, first that applies.
BAD_LINES_SQL = f"""
WITH items AS (
  SELECT source, line_offset,
         list_transform(string_split(value, ','), lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS parts,
         key
  FROM ({KEY_VALUE_SQL}))
SELECT d.source, d.line_offset, d.line,
       CASE WHEN starts_with(d.line, ' ') THEN 'empty_headword'
            WHEN len(list_filter(parts, lambda x: x <> '')) = 0 THEN 'no_items'
            WHEN strpos(key, chr(9)) > 0 THEN 'tab_in_headword'
            WHEN len(list_filter(parts, lambda x: x = '')) > 0 THEN 'empty_items' END AS problem
FROM dict_lines d JOIN items USING (source, line_offset)
WHERE problem IS NOT NULL
"""

# SQL over table dict_lines: per-volume profile.
VOLUME_STATS_SQL = f"""
WITH items AS (
  SELECT source, line_offset, line, key,
         list_transform(string_split(value, ','), lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS parts
  FROM ({KEY_VALUE_SQL}) JOIN dict_lines USING (source, line_offset))
SELECT source, count(*) AS n_lines,
       sum(len(list_filter(parts, lambda x: x <> '')))::BIGINT AS n_pairs,
       count(DISTINCT CASE WHEN len(list_filter(parts, lambda x: x <> '')) > 0 THEN key END) AS n_headwords,
       sum(len(list_filter(parts, lambda x: x = '')))::BIGINT AS n_dropped,
       max(line_offset + octet_length(encode(line)) + 1) AS bytes
FROM items GROUP BY source
"""


def pairs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_pairs(load(spark, data_dir, "dict_lines"))


def line_items(dict_lines: DataFrame) -> DataFrame:
    """One row per dictionary line: source, line_offset, headword, target, items (surviving), n_dropped."""
    value = first_space_value("line")
    parts = F.transform(F.split(value, ","), trim_c0)
    return dict_lines.select(
        "source",
        "line_offset",
        "line",
        first_space_key("line").alias("headword"),
        dictionary_target("source").alias("target"),
        list_items(value).alias("items"),
        F.size(F.filter(parts, lambda x: x == F.lit(""))).cast("bigint").alias("n_dropped"),
    )


def dictionary_headword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per headword: lines, items, distinct items, volumes and sorted target codes.

    Distinct items are counted from (headword, item) pairs, which spread a
    frequent headword over all tasks. Only target codes are ever held as a list.
    """
    li = line_items(load(spark, data_dir, "dict_lines")).where(F.size("items") > 0)
    per_volume = li.groupBy("headword", "source").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.size("items")).alias("n_items"), F.first("target").alias("target")
    )
    grouped = per_volume.groupBy("headword").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_items").alias("n_items"),
        F.count(F.lit(1)).alias("n_volumes"),
        F.sort_array(F.collect_set("target")).alias("targets"),
    )
    distinct = li.select("headword", F.explode("items").alias("item")).distinct().groupBy("headword").agg(F.count(F.lit(1)).alias("n_distinct"))
    return grouped.join(distinct, "headword").select("headword", "n_lines", "n_items", "n_distinct", "n_volumes", "targets")


def duplicate_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(headword, translation) pairs listed two or more times, anywhere in the dictionary."""
    counts = pairs_of(spark, data_dir).groupBy("headword", "translation").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= 2)


def reverse_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (target, translation): its distinct headwords sorted, their number, and pairs with duplicates."""
    per_head = pairs_of(spark, data_dir).groupBy("target", "translation", "headword").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_head.groupBy("target", "translation").agg(
        F.sort_array(F.collect_list("headword")).alias("headwords"), F.sum("_n").alias("n_pairs")
    )
    return grouped.select(
        "target", "translation", "headwords", F.size("headwords").cast("bigint").alias("n_headwords"), F.col("n_pairs").cast("bigint").alias("n_pairs")
    )


def headword_target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: headwords, pairs, distinct translations, and headwords present in every target."""
    pairs = pairs_of(spark, data_dir)
    per_target = pairs.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("translation").alias("n_translations")
    )
    head_target = pairs.select("headword", "target").distinct()
    n_targets = pairs.select(F.count_distinct("target")).scalar()
    shared = head_target.groupBy("headword").agg(F.count(F.lit(1)).alias("_t")).where(F.col("_t") == n_targets)
    per_head = head_target.join(shared.select("headword", F.lit(1).alias("_shared")), "headword", "left")
    heads = per_head.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_headwords"), F.count("_shared").alias("n_shared")
    )
    out = per_target.join(heads, "target")
    return out.select(
        "target", "n_headwords", "n_pairs", F.col("n_translations").cast("bigint").alias("n_translations"), F.col("n_shared").cast("bigint").alias("n_shared")
    )


def _headwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headwords with at least one item and their item counts."""
    return pairs_of(spark, data_dir).groupBy("headword").agg(F.count(F.lit(1)).alias("n_items"))


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus word: cnt, whether a headword equals it exactly, and that headword's item count."""
    counts = corpus_word_counts(corpus_of(spark, data_dir))
    heads = _headwords(spark, data_dir).withColumnRenamed("headword", "word")
    j = counts.join(heads, "word", "left")
    return j.select(
        "word", "cnt", F.col("n_items").isNotNull().alias("has_entry"), F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items")
    )


def untranslated_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent words of qaa files that are no headword."""
    counts = word_count_by_lang_df(corpus_of(spark, data_dir)).where(F.col("lang") == "qaa").select("word", "cnt")
    heads = _headwords(spark, data_dir).select(F.col("headword").alias("word"))
    missing = counts.join(heads, "word", "left_anti")
    return top_by_count(missing, 100).select("rank", "word", "cnt")


def _one_character_less(words: DataFrame, column: str) -> DataFrame:
    """Each word with each of its characters left out: ``at`` (from 1) and ``rest``."""
    at = words.select("*", F.explode(F.sequence(F.lit(1), F.length(column))).alias("at")).where(F.length(column) > 0)
    left, right = F.substring(column, F.lit(1), F.col("at") - 1), F.substring(column, F.col("at") + 1, F.length(column))
    return at.withColumn("rest", F.concat(left, right))


def one_character_apart(words: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs of ``word`` and ``headword`` that differ by one character inserted, deleted or replaced.

    Such words are equal once that character is left out, so equal strings are
    joined and words aren't compared with each other. Equal words don't match.
    Words too long for every headword are left out first, as a word of n
    characters becomes n strings.
    """
    longest = heads.agg(F.max(F.length("headword"))).first()[0] or 0
    words = words.where(F.length("word") <= longest + 1)
    fewer, fewer_heads = _one_character_less(words, "word"), _one_character_less(heads, "headword")
    replaced = fewer.join(fewer_heads, ["at", "rest"]).where("word != headword")
    longer = fewer.join(heads, F.col("rest") == F.col("headword"))
    shorter = words.join(fewer_heads, F.col("word") == F.col("rest"))
    pairs = [found.select(*words.columns, "headword") for found in (replaced, longer, shorter)]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).distinct()


def fuzzy_headword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For corpus words without an entry, the headwords one character away: likely misspellings and inflected forms."""
    heads = stored(_headwords(spark, data_dir).select("headword"), "headwords")
    counts = corpus_word_counts(corpus_of(spark, data_dir))
    unknown = stored(counts.join(heads, F.col("word") == F.col("headword"), "left_anti"), "unknown_words")
    return one_character_apart(unknown, heads.where("headword != ''")).select("word", "headword", "cnt")


def concordance(lines: DataFrame, heads: DataFrame, width: int = 5) -> DataFrame:
    """Every occurrence of a headword in ``lines`` with up to ``width`` tokens before and after it in its line.

    The headwords' places are found first; only these get their context.
    ``lines`` has one row per path and line_offset.
    """
    split = lines.select("path", "line_offset", tokens("line").alias("_tokens"))
    words = split.select("path", "line_offset", F.posexplode("_tokens").alias("_at", "word"))
    found = words.join(heads.select(F.col("headword").alias("word")), "word", "left_semi")
    places = found.groupBy("path", "line_offset").agg(F.collect_list("_at").alias("_places"))
    each = split.join(places, ["path", "line_offset"]).select("path", "line_offset", "_tokens", F.explode("_places").alias("_at"))
    first = F.greatest(F.col("_at") - width, F.lit(0))
    before = F.array_join(F.slice("_tokens", first + 1, F.col("_at") - first), " ")
    after = F.array_join(F.slice("_tokens", F.col("_at") + 2, F.lit(width)), " ")
    word = F.element_at("_tokens", F.col("_at") + 1)
    return each.select(word.alias("word"), "path", "line_offset", F.col("_at").cast("bigint").alias("token_pos"), before.alias("before"), after.alias("after"))


def concordance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the concordance of the corpus as a table in the order of its words, and returns the table's rows."""
    lines = stored(files.lines(corpus_of(spark, data_dir)).select("path", "line_offset", "line"), "corpus_lines")
    found = concordance(lines, _headwords(spark, data_dir))
    return stored(found.orderBy("word", "path", "line_offset", "token_pos"), "concordance")


def bad_dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary lines with a problem: empty_headword, no_items, tab_in_headword or empty_items (first applies)."""
    li = line_items(load(spark, data_dir, "dict_lines"))
    problem = (
        F.when(F.col("line").startswith(" "), F.lit("empty_headword"))
        .when(F.size("items") == 0, F.lit("no_items"))
        .when(F.instr("headword", "\t") > 0, F.lit("tab_in_headword"))
        .when(F.col("n_dropped") > 0, F.lit("empty_items"))
    )
    return li.select("source", "line_offset", "line", problem.alias("problem")).where(F.col("problem").isNotNull())


def dictionary_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per volume: lines, surviving items, distinct headwords with items, dropped items, and its byte size."""
    li = line_items(load(spark, data_dir, "dict_lines"))
    grouped = li.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("items")).cast("bigint").alias("n_pairs"),
        F.count_distinct(F.when(F.size("items") > 0, F.col("headword"))).alias("n_headwords"),
        F.sum("n_dropped").cast("bigint").alias("n_dropped"),
        F.max(F.col("line_offset") + F.octet_length("line") + 1).alias("bytes"),
    )
    return grouped.select("source", "n_lines", "n_pairs", F.col("n_headwords").cast("bigint").alias("n_headwords"), "n_dropped", F.col("bytes").cast("bigint").alias("bytes"))


def translation_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of headwords and translations linked by dictionary pairs.

    Nodes are ('qaa', headword) and (target, translation). Every node is
    labelled with its component's least node by (lang, term) and the
    component's size.
    """
    pairs = pairs_of(spark, data_dir)
    edges = pairs.select(
        F.struct(F.lit("qaa").alias("lang"), F.col("headword").alias("term")).alias("a"),
        F.struct(F.col("target").alias("lang"), F.col("translation").alias("term")).alias("b"),
    ).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = comp.join(sizes, "component")
    return out.select(
        F.col("node.lang").alias("lang"),
        F.col("node.term").alias("term"),
        F.col("component.lang").alias("component_lang"),
        F.col("component.term").alias("component_term"),
        "size",
    )


SUGGESTIONS_PER_LANGUAGE = 3


def translation_suggestions(spark: SparkSession, data_dir: str, per_language: int = SUGGESTIONS_PER_LANGUAGE) -> DataFrame:
    """Candidate translations for the hundred most frequent qaa words that have no dictionary entry."""
    corpus = corpus_of(spark, data_dir)
    labelled = corpus.where(F.col("lang").isNotNull() & (F.col("lang") != "qaa"))
    per_file = word_count_per_file_df(labelled).select("path", "word").join(labelled.select("path", "lang"), "path")
    return words_in_the_same_files(per_file, untranslated_frequent_words(spark, data_dir).select("word"), per_language)


def words_in_the_same_files(per_file: DataFrame, wanted: DataFrame, per_language: int) -> DataFrame:
    """For each wanted word w and language X, the words t found in the same X files.

    ``per_file`` has one row per path, lang and word. The score of t is the
    Jaccard overlap of the sets of X files containing w and containing t. The
    best ``per_language`` candidates seen in at least two shared files are
    kept, ranked by score, then shared files, then t. ``wanted`` is broadcast:
    pass a short list.
    """
    wanted = wanted.select(F.col("word").alias("w"))
    holders = per_file.join(F.broadcast(wanted), per_file["word"] == wanted["w"]).select("path", "lang", "w")
    n_w = holders.groupBy("lang", "w").agg(F.count(F.lit(1)).alias("n_w"))
    df_t = per_file.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n_t"))
    shared = (
        holders.join(per_file, ["path", "lang"])
        .where(F.col("word") != F.col("w"))
        .groupBy("lang", "w", "word")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= 2)
    )
    scored = shared.join(n_w, ["lang", "w"]).join(df_t, ["lang", "word"])
    score = F.col("shared") / (F.col("n_w") + F.col("n_t") - F.col("shared"))
    ranked = scored.withColumn("score", score).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("w", "lang").orderBy(F.col("score").desc(), F.col("shared").desc(), F.col("word"))),
    )
    return ranked.where(F.col("rank") <= per_language).select(
        F.col("w").alias("word"), "lang", F.col("word").alias("suggestion"), "score", "shared", F.col("rank").cast("int").alias("rank")
    )
