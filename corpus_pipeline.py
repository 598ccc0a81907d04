"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on everything the stage
before kept. ``run`` writes every stage's result to the shared folder and reads
it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.llm.exact_dedup import drop_exact_duplicates
from wordmill.llm.jaccard_join import keep_one_per_group
from wordmill.llm.packing import pack_documents
from wordmill.llm.queries import CATEGORIES, SEQUENCE_TOKENS, category_labels, tokenizer_path
from wordmill.llm.source_mix import mixed
from wordmill.llm.toxicity import drop_toxic
from wordmill.sources.tables import load
from wordmill.workspace import stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    return drop_toxic(docs, category_labels(spark, data_dir), CATEGORIES)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the sources' weights; one that is taken several times is there as often."""
    return mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return pack_documents(docs, tokenizer_path(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_duplicates", without_near_copies),
    ("source_mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
