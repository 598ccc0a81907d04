"""The training-data operators applied to whole tables: one function of (spark, data_dir) each.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding) as ``<name>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.chunk_dedup import remove_repeated_passages
from wordmill.llm.exact_dedup import exact_duplicates
from wordmill.llm.jaccard_join import near_duplicate_groups
from wordmill.llm.language_id import identify_languages
from wordmill.llm.nearest import nearest_neighbours
from wordmill.llm.packing import pack_documents
from wordmill.llm.pseudonyms import pseudonymised
from wordmill.llm.source_mix import mix_report
from wordmill.llm.token_alignment import align_tokenizers
from wordmill.llm.token_files import read_token_files, with_checksums, write_token_files
from wordmill.llm.toxicity import toxicity
from wordmill.llm.url_reputation import judge_urls, url_path
from wordmill.sources.tables import load
from wordmill.workspace import new_dir

#: The chain predicts poor quality first, then toxicity.
CATEGORIES = ("poor", "toxic")
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Sites of the page table are registered below example.com, example.net and example.org.
SUFFIX_LABELS = 2
SEQUENCE_TOKENS = 2048
KEY_SETTING = "spark.wordmill.pseudonymKey"


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    return mix_report(load(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page. The last number in a page's path is the id of its document, which may have labels."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    pages = pages.withColumn("doc_id", F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})[^/]*/?$", 1).try_cast("long"))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    outcomes = load(spark, data_dir, "labels").groupBy("doc_id").agg(F.min(good).alias("good"))
    labelled = pages.join(outcomes, "doc_id", "left").select("page_id", "url", "good")
    return judge_urls(labelled, URL_RULES, suffix_labels=SUFFIX_LABELS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, without regard to white space."""
    groups = exact_duplicates(load(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of poor quality and toxicity of every document, and whether it is toxic."""
    return toxicity(load(spark, data_dir, "documents"), category_labels(spark, data_dir), CATEGORIES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or through others."""
    return near_duplicate_groups(load(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with personal values replaced, under the secret key in ``KEY_SETTING``.

    Without a key, each run makes a random one that nobody keeps: values stay
    linked within its result only, and can't be turned back.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymised(load(spark, data_dir, "documents"), key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document holds."""
    return remove_repeated_passages(load(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    found = nearest_neighbours(load(spark, data_dir, "embeddings"), F.pmod("vec_id", F.lit(50)) == 0)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from three quarters of the documents; the others are ``held_out``."""
    docs = load(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in sequences of 2048 tokens."""
    return pack_documents(load(spark, data_dir, "documents"), tokenizer_path(), SEQUENCE_TOKENS)


def token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary align in every document."""
    return align_tokenizers(load(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))


def token_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as files and lists what each document has in them."""
    path = new_dir(spark, "token-files")
    write_token_files(load(spark, data_dir, "documents"), tokenizer_path(), path)
    return with_checksums(read_token_files(spark, path))
