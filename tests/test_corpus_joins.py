"""Joins with the words of a corpus are never broadcast: its compressed files look small, its words are not."""

import datetime

import pytest

from wordmill.plans.corpus_reports import tf_idf
from wordmill.sources import files


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data_dir(spark, tmp_path):
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, "a/x", b"one two\none\n", 1, at), (2, "a/y", b"two\n", 1, at), (3, "a/x", b"two\n", 2, at)]
    schema = "file_id long, path string, content binary, batch int, delivered_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "text_files.parquet"))
    return str(tmp_path)


def test_term_weights_are_joined_without_a_broadcast(spark, data_dir):
    found = tf_idf(spark, data_dir)
    assert "Broadcast" not in plan_of(found)
    assert {(row.path, row.word, row.cnt, row.df) for row in found.collect()} == {("a/x", "two", 1, 2), ("a/y", "two", 1, 2)}
