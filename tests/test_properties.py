"""Properties of the index and the line reader."""

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from wordmill.plans import corpus
from wordmill.sources import files
from wordmill.sources.tables import load


pieces = st.sampled_from([b"a", b"b c", b" ", b"\t", b"\f", b"\x0b", b"\r", b"\n", b"\r\n", b"\xc3\xa9", b"\xff", b"\xe2\x82", b"\xef\xbb\xbf", b"\xc2\xa0"])
file_bytes = st.lists(pieces, max_size=12).map(b"".join)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(file_bytes, min_size=1, max_size=40))
def test_line_offsets_match_a_byte_scan(spark, contents):
    # made up for the test: random files of terminators, separators and invalid bytes
    df = spark.createDataFrame([(f"d/f{i}.txt", c) for i, c in enumerate(contents)], "path string, content binary")
    got = Counter((r.path, r.line_offset, r.line) for r in files.lines(files.decode(df)).collect())
    want = Counter()
    for i, c in enumerate(contents):
        for off, line in brute.split_lines(c):
            want[(f"d/f{i}.txt", off, line)] += 1
    assert got == want


def test_split_reading_matches_a_byte_scan(spark, tmp_path):
    import random

    from wordmill.sources.large_files import file_lines

    rnd = random.Random(3)
    parts = [b"a", b"b c", b" ", b"\t", b"\r", b"\n", b"\r\n", b"\xc3\xa9", b"\xff", b"\xe2\x82", b"word", b"longer text here"]
    want, paths = Counter(), []
    for i in range(12):
        # made up for the test: random files with every terminator, a BOM on some and invalid bytes
        c = (b"\xef\xbb\xbf" if i % 3 == 0 else b"") + b"".join(rnd.choice(parts) for _ in range(rnd.randint(0, 400)))
        p = tmp_path / f"f{i}.txt"
        p.write_bytes(c)
        paths.append(str(p))
        for off, line in brute.split_lines(c):
            want[(f"f{i}.txt", off, line)] += 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = Counter((r.filename, r.line_offset, r.line) for r in file_lines(spark, paths).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == want
