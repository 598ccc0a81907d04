"""Corpus jobs against the plain-Python statement of the rules in tests/brute.py."""

from collections import Counter

import pytest

import brute
from wordmill.plans import corpus


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_word_count_job(spark, data_dir):
    got = {r.word: r.cnt for r in corpus.word_count_job(spark, data_dir).collect()}
    want = brute.word_counts(brute.corpus(data_dir))
    assert got == dict(want)


def test_line_offset_scan(spark, data_dir):
    got = Counter((r.path, r.line_offset, r.line) for r in corpus.line_offset_scan(spark, data_dir).collect())
    want = Counter()
    for r, data in brute.corpus(data_dir):
        for off, line in brute.split_lines(data):
            want[(r["path"], off, line)] += 1
    assert got == want


def test_text_line_scan(spark, data_dir):
    got = Counter((r.path, r.line) for r in corpus.text_line_scan(spark, data_dir).collect())
    want = Counter()
    for r, data in brute.corpus(data_dir):
        for _, line in brute.split_lines(data):
            want[(r["path"], line)] += 1
    assert got == want


def test_sort_by_key_numbers_in_byte_order(spark, data_dir):
    got = sorted(corpus.sort_by_key(spark, data_dir).collect(), key=lambda r: r.ordinal)
    words = [r.word for r in got]
    assert [r.ordinal for r in got] == list(range(1, len(got) + 1))
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
