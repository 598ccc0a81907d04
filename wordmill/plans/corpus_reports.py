"""Reports over the file corpus: deliveries, per-file profiles, frequencies and lookups.

The corpus (current version per path, decoded) is hash-partitioned by path
by the version choice, so every per-file aggregation after it runs without a
further shuffle; only corpus-wide groupings by word shuffle, after map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import bytes as B
from wordmill import workspace
from wordmill.functions.text import (
    TOKEN_PATTERN,
    is_hidden_name,
    base_name,
    directory,
    strip_terminator,
    tokens,
)
from wordmill.operators.ordering import top_by_count
from wordmill.operators.text import word_count
from wordmill.plans.corpus import corpus_occurrences, corpus_of, corpus_word_counts
from wordmill.sources import files
from wordmill.sources.tables import load


# SQL over table text_files: current delivery per path with delivery and content counts.
CURRENT_VERSIONS_SQL = """
SELECT path, arg_max(file_id, (batch, delivered_at, file_id)) AS file_id,
       max(batch) AS batch, arg_max(delivered_at, (batch, delivered_at, file_id)) AS delivered_at,
       count(*) AS n_deliveries,
       count(DISTINCT content) + max(CASE WHEN content IS NULL THEN 1 ELSE 0 END) AS n_versions
FROM text_files GROUP BY path
"""

# SQL over table text_files: repeated deliveries of the same bytes in one batch.
DUPLICATE_DELIVERIES_SQL = """
SELECT path, batch, count(*) AS n_copies, arg_min(file_id, (delivered_at, file_id)) AS first_file_id,
       list_sort(list(file_id)) AS file_ids
FROM text_files WHERE content IS NOT NULL
GROUP BY path, batch, content HAVING count(*) >= 2
"""


# ------------------------------------------------------------------ deliveries


def current_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: the current delivery's file_id, batch, delivered_at; deliveries and distinct contents.

    Contents are compared by SHA-256 digest, computed before any shuffle, so
    file bytes never move; a null content counts as one value. Counting is
    two plain aggregations (per path and digest, then per path), both
    pre-aggregated map-side, so a path delivered very many times is no
    hot spot.
    """
    tf = load(spark, data_dir, "text_files")
    digest = F.coalesce(F.sha2(F.col("content"), 256), F.lit("null"))
    per_digest = tf.groupBy("path", digest.alias("_digest")).agg(
        F.max(F.struct("batch", "delivered_at", "file_id")).alias("_cur"),
        F.count(F.lit(1)).alias("_n"),
    )
    agg = per_digest.groupBy("path").agg(
        F.max("_cur").alias("_cur"),
        F.sum("_n").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return agg.select(
        "path",
        F.col("_cur.file_id").alias("file_id"),
        F.col("_cur.batch").alias("batch"),
        F.col("_cur.delivered_at").alias("delivered_at"),
        F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
        "n_versions",
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more deliveries with the same path, batch and bytes (compared by SHA-256)."""
    tf = load(spark, data_dir, "text_files").where(F.col("content").isNotNull())
    groups = tf.groupBy("path", "batch", F.sha2("content", 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.struct("delivered_at", "file_id")).alias("_first"),
        F.sort_array(F.collect_list("file_id")).alias("file_ids"),
    )
    return groups.where(F.col("n_copies") >= 2).select(
        "path", "batch", "n_copies", F.col("_first.file_id").alias("first_file_id"), "file_ids"
    )


def base_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base names held by corpus files in two or more directories, with those paths."""
    paths = corpus_of(spark, data_dir).select("path")
    grouped = paths.groupBy(base_name("path").alias("filename")).agg(
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.count_distinct(directory("path")).alias("_dirs"),
    )
    return grouped.where(F.col("_dirs") >= 2).select(
        "filename", F.size("paths").cast("bigint").alias("n_paths"), "paths"
    )


def validate_deliveries(text_files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every delivery with status 'ok' or 'quarantined' and the first reason that applies.

    Reasons in order: unreadable (null content), hidden (base name starts
    with '_' or '.'), truncated (byte length differs from size_bytes),
    corrupt_gzip ('.gz' path that is not a complete gzip stream), duplicate
    (an earlier delivery of the same path, batch and bytes). Length, SHA-256
    digest and the gzip check are computed where the bytes are read (only
    '.gz' rows go to the gzip check), so no shuffle carries file bytes. The
    earliest copy per (path, batch, digest) is a map-side pre-aggregated
    minimum joined back, which stays balanced even when one group of copies
    is very large. The ``keep`` columns are returned as well.
    """
    content = F.col("content")
    is_gz = F.col("path").endswith(".gz")
    meta = text_files.select(
        "file_id",
        "path",
        "batch",
        "delivered_at",
        "size_bytes",
        *keep,
        content.isNull().alias("_null"),
        F.octet_length(content).alias("_len"),
        F.sha2(content, 256).alias("_digest"),
        B.gzip_complete(F.when(is_gz & content.isNotNull(), content)).alias("_gz_ok"),
    )
    meta = workspace.stored(meta, "delivery_digests")
    firsts = (
        meta.where(~F.col("_null"))
        .groupBy("path", "batch", "_digest")
        .agg(F.min(F.struct("delivered_at", "file_id")).alias("_first"))
    )
    checked = meta.join(firsts, ["path", "batch", "_digest"], "left")
    reason = (
        F.when(F.col("_null"), F.lit("unreadable"))
        .when(is_hidden_name("path"), F.lit("hidden"))
        .when(F.col("_len") != F.col("size_bytes"), F.lit("truncated"))
        .when(is_gz & ~F.col("_gz_ok"), F.lit("corrupt_gzip"))
        .when(F.struct("delivered_at", "file_id") != F.col("_first"), F.lit("duplicate"))
    )
    status = F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
    return checked.select("file_id", "path", status.alias("status"), reason.alias("reason"), *keep)


def write_deliveries(text_files: DataFrame, location: str) -> DataFrame:
    """Validates deliveries and writes them to ``location``: accepted ones to ``status=ok``, others to ``status=quarantined`` with their reason.

    The files' contents are read once for their digests and once to be
    written. Only the quarantined rows' keys are joined to them, which Spark
    broadcasts if they are few. Returns file_id, path, status and reason.
    """
    row = F.xxhash64("path", "batch", "delivered_at", "size_bytes", "content")
    marked = text_files.withColumn("_row", row)
    result = workspace.stored(validate_deliveries(marked, keep=("_row",)), "validated_deliveries")
    bad = result.where(F.col("status") == "quarantined").select(F.col("file_id").alias("_bad_file"), F.col("_row").alias("_bad_row"), "reason")
    # As a table of its own, its size is known before the join is planned.
    bad = workspace.stored(bad.distinct(), "quarantined_keys")
    same = F.col("file_id").eqNullSafe(F.col("_bad_file")) & (F.col("_row") == F.col("_bad_row"))
    status = F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
    full = marked.join(bad, same, "left").select(*text_files.columns, "reason", status.alias("status"))
    full.write.partitionBy("status").parquet(location)
    return result.drop("_row")


def file_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates every delivery and writes the accepted and the quarantined rows as two tables."""
    return write_deliveries(load(spark, data_dir, "text_files"), workspace.new_dir(spark, "deliveries"))


# ------------------------------------------------------------------ per file


def word_count_per_file_df(corpus: DataFrame) -> DataFrame:
    return word_count(files.file_tokens(corpus), by=("path", "word"))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token per corpus path."""
    return word_count_per_file_df(corpus_of(spark, data_dir))


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus path: bytes, lines, blank lines, tokens, distinct words, longest line in characters.

    Computed inside each file's row with array functions: no shuffle.
    """
    c = corpus_of(spark, data_dir)
    staged = c.select(
        "path",
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        F.transform(files.file_raw_lines(), strip_terminator).alias("_lines"),
        tokens("text").alias("_toks"),
    )
    lines, toks = F.col("_lines"), F.col("_toks")
    return staged.select(
        "path",
        "n_bytes",
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(F.filter(lines, lambda ln: ~ln.rlike(TOKEN_PATTERN))).cast("bigint").alias("n_blank"),
        F.size(toks).cast("bigint").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("bigint").alias("n_words"),
        F.coalesce(F.array_max(F.transform(lines, F.length)), F.lit(0)).cast("bigint").alias("max_line_chars"),
    )


def line_ending_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus path: LF, CRLF and lone-CR terminators, BOM, final terminator, mixed styles.

    Counted on a one-byte-per-character view of the decompressed bytes.
    """
    c = corpus_of(spark, data_dir)
    b = F.decode(F.col("data"), "ISO-8859-1")

    def occurrences(s: str):
        return ((F.length(b) - F.length(F.replace(b, F.lit(s), F.lit("")))) / len(s)).cast("bigint")

    crlf, cr_all, lf_all = occurrences("\r\n"), occurrences("\r"), occurrences("\n")
    out = c.select(
        "path",
        (lf_all - crlf).alias("n_lf"),
        crlf.alias("n_crlf"),
        (cr_all - crlf).alias("n_cr"),
        b.startswith("ï»¿").alias("has_bom"),
        (b.endswith("\n") | b.endswith("\r")).alias("final_terminator"),
    )
    kinds = (F.col("n_lf") > 0).cast("int") + (F.col("n_crlf") > 0).cast("int") + (F.col("n_cr") > 0).cast("int")
    return out.withColumn("mixed", kinds >= 2)


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tokens of each corpus path (cnt descending, word ascending)."""
    counts = word_count_per_file_df(corpus_of(spark, data_dir))
    return top_by_count(counts, 10, by=("path",)).select("path", "rank", "word", "cnt")


# ------------------------------------------------------------------ corpus-wide


def document_frequency_df(corpus: DataFrame) -> DataFrame:
    per_file = word_count_per_file_df(corpus)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("cnt").alias("cnt"))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: the number of corpus paths containing it and its total occurrences."""
    return document_frequency_df(corpus_of(spark, data_dir))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf = cnt / tokens of the path; idf = ln(N / df) with N the paths having a token; weight = tf * idf.

    The per-file counts are checkpointed once; path totals, document
    frequencies and N are then read from them instead of decoding the corpus
    again for every branch. Spark estimates them by the size of the compressed
    files, far too low, so the joins ask for a merge instead of a broadcast.
    """
    per_file = word_count_per_file_df(corpus_of(spark, data_dir)).checkpoint()
    totals = per_file.groupBy("path").agg(F.sum("cnt").alias("n_tokens"))
    dfreq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_paths = totals.count()
    joined = per_file.join(totals.hint("merge"), "path").join(dfreq.hint("merge"), "word")
    tf = F.col("cnt") / F.col("n_tokens")
    idf = F.ln(F.lit(float(n_paths)) / F.col("df"))
    scored = joined.select("path", "word", "cnt", tf.alias("tf"), F.col("df").cast("bigint").alias("df"), idf.alias("idf"))
    return scored.withColumn("weight", F.col("tf") * F.col("idf"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent corpus tokens, ranked by cnt descending then word ascending."""
    return top_by_count(corpus_word_counts(corpus_of(spark, data_dir)), 100).select("rank", "word", "cnt")


def hapax_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens occurring exactly once in the corpus, with path, line_offset and token_pos of that occurrence."""
    occ = corpus_occurrences(corpus_of(spark, data_dir))
    grouped = occ.groupBy("word").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("path", "line_offset", "token_pos")).alias("_at")
    )
    return grouped.where(F.col("_n") == 1).select("word", "_at.path", "_at.line_offset", "_at.token_pos")


def word_count_by_lang_df(corpus: DataFrame) -> DataFrame:
    toks = files.file_tokens(corpus.where(F.col("lang").isNotNull()), keep=("lang",))
    return word_count(toks, by=("lang", "word"))


def word_count_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per declared file language (files with a null lang left out)."""
    return word_count_by_lang_df(corpus_of(spark, data_dir))


def vocabulary_growth_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: files, tokens, distinct tokens and tokens new relative to all earlier batches."""
    tf = load(spark, data_dir, "text_files")
    per_batch = files.decode(files.latest_per_path_within(tf, "batch", ("delivered_at", "file_id")))
    word_batch = word_count(files.file_tokens(per_batch, keep=("batch",)), by=("batch", "word"))
    first_seen = word_batch.groupBy("word").agg(F.min("batch").alias("batch"))
    new_words = first_seen.groupBy("batch").agg(F.count(F.lit(1)).alias("n_new_words"))
    stats = word_batch.groupBy("batch").agg(F.sum("cnt").alias("n_tokens"), F.count(F.lit(1)).alias("n_words"))
    n_files = per_batch.groupBy("batch").agg(F.count(F.lit(1)).alias("n_files"))
    out = n_files.join(stats, "batch", "left").join(new_words, "batch", "left")
    return out.select(
        "batch",
        "n_files",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_new_words", F.lit(0)).cast("bigint").alias("n_new_words"),
    )


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens within a line."""
    lines = files.lines(corpus_of(spark, data_dir), with_offsets=False)
    toks = lines.select(tokens("line").alias("_t")).where(F.size("_t") >= 2)
    t, n = F.col("_t"), F.size("_t")
    pairs = F.arrays_zip(F.slice(t, 1, n - 1).alias("first"), F.slice(t, 2, n - 1).alias("second"))
    exploded = toks.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    return word_count(exploded, by=("first", "second"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts (with at least one token) occurring twice or more, with occurrences and distinct paths."""
    lines = files.lines(corpus_of(spark, data_dir), with_offsets=False).where(F.col("line").rlike(TOKEN_PATTERN))
    per_path = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_path.groupBy("line").agg(F.sum("_n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_files"))
    return grouped.where(F.col("n_occurrences") >= 2)


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case forms shared by two or more distinct corpus words, with the words and summed counts."""
    counts = corpus_word_counts(corpus_of(spark, data_dir))
    grouped = counts.groupBy(F.lower("word").alias("folded")).agg(
        F.sort_array(F.collect_list("word")).alias("forms"), F.sum("cnt").alias("cnt")
    )
    return grouped.where(F.size("forms") >= 2).select(
        "folded", F.size("forms").cast("bigint").alias("n_forms"), "forms", "cnt"
    )


def unicode_form_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFC forms shared by two or more distinct corpus words.

    ASCII words are already in NFC; only the others go through the Python
    normalizer.
    """
    counts = corpus_word_counts(corpus_of(spark, data_dir))
    ascii_only = F.col("word").rlike(r"^[\x00-\x7f]*$")
    nfc = F.when(ascii_only, F.col("word")).otherwise(B.nfc(F.when(~ascii_only, F.col("word"))))
    grouped = counts.groupBy(nfc.alias("nfc")).agg(F.sort_array(F.collect_list("word")).alias("forms"), F.sum("cnt").alias("cnt"))
    return grouped.where(F.size("forms") >= 2)


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token length in code points: distinct tokens and occurrences of that length."""
    counts = corpus_word_counts(corpus_of(spark, data_dir))
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("cnt").alias("n_tokens")
    )


def approx_file_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of tokens per corpus file (rank error at most 1e-4 N)."""
    per_file = corpus_of(spark, data_dir).select(F.size(tokens("text")).alias("n_tokens"))
    probs = [0.5, 0.9, 0.99]
    q = per_file.agg(F.percentile_approx("n_tokens", probs, 10000).alias("_q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))).alias("r")
    ).select(F.col("r.p").alias("p"), F.col("r.value").cast("bigint").alias("value"))
