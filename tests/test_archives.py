import bz2
import gzip
import random

from pyspark.sql import functions as F

from tests import brute
from wordmill import jobs


def made_up_text(seed, n_lines):
    r = random.Random(seed)
    words = ["ka", "é", "Ka,", "x y", "漢字", "--"]
    endings = ["\n"] * 8 + ["\r\n", "\r"]
    return "".join(r.choice(["", " ", "\t"]) + " ".join(r.choices(words, k=r.randint(0, 12))) + r.choice(endings) for _ in range(n_lines)).encode()


def positions(name, data):
    return {(name, at, i, w) for at, line in brute.split_lines(data) for i, w in enumerate(brute.TOKEN.findall(line))}


def test_compression_and_splitting_change_no_row(spark, tmp_path):
    data = made_up_text(1, 60_000) + b"bad \xff\xfe bytes\nlast line without an end"
    source = tmp_path / "in"
    source.mkdir()
    (source / "a.log").write_bytes(data)
    (source / "a b+%.log.gz").write_bytes(gzip.compress(data[:1000]) + gzip.compress(data[1000:]))  # two members
    (source / "a.log.bz2").write_bytes(bz2.compress(data, 1))  # blocks of 100 kB
    (source / "bom.log.bz2").write_bytes(bz2.compress(b"\xef\xbb\xbf" + data, 1))
    (source / "empty.log.gz").write_bytes(gzip.compress(b""))
    assert len(data) > 1_500_000
    settings = {"spark.sql.files.maxPartitionBytes": "60000", "spark.sql.files.openCostInBytes": "0", "spark.sql.sources.binaryFile.maxLength": "1000"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = jobs.token_positions(spark, str(source), str(tmp_path / "table"))
        splits = spark.read.option("lineSep", "\n").text(str(source / "a.log.bz2")).select(F.col("_metadata.file_block_start")).distinct().count()
    finally:
        for key in settings:
            spark.conf.unset(key)
    rows = {}
    for name, *row in found.select("filename", "line_offset", "token_pos", "word").toPandas().itertuples(index=False):
        rows.setdefault(name, []).append(tuple(row))
    assert splits > 1
    expected = sorted(p[1:] for p in positions("", data))
    assert sorted(rows["a.log"]) == sorted(rows["a b+%.log.gz"]) == sorted(rows["a.log.bz2"]) == expected
    assert sorted(rows["bom.log.bz2"]) == sorted(p[1:] for p in positions("", b"\xef\xbb\xbf" + data))
    assert "empty.log.gz" not in rows
