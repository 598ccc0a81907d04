"""The file jobs on small hand-made folders, byte for byte."""

import bz2
import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from wordmill import jobs
from wordmill.sinks.snapshots import SnapshotTable
from wordmill.sources.files import decode, lines, read_files


def write_files(root, files):
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content if isinstance(content, bytes) else content.encode("utf-8"))
    return str(root)


def read_output(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), "rb") as f:
                lines += f.read().decode("utf-8").split("\n")[:-1]
    return lines


def test_word_count_delimiters_and_byte_order(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.txt": "the cat  the\tdog\r\n\n The cat, \n", "b.txt": "dog\fthe\rx\x0by p q é"})
    out = str(tmp_path / "out")
    jobs.word_count(spark, src, out)
    assert read_output(out) == ["The\t1", "cat\t1", "cat,\t1", "dog\t2", "p q\t1", "the\t3", "x\x0by\t1", "é\t1"]
    with pytest.raises(AnalysisException):
        jobs.word_count(spark, src, out)


def test_translation_merge(spark, tmp_path):
    src = write_files(
        tmp_path / "in",
        {
            "fr.txt": "cat chat, minou\nspud pomme de terre,,\tpatate ,\nsolo\nvoid , ,\n",
            "es.txt": 'cat gato,chat\n orphan\ntab\tkey v\nq "a,b"\n',
        },
    )
    out = str(tmp_path / "out")
    jobs.translation(spark, src, out)
    assert read_output(out) == [
        "\torphan | ",
        "cat\tchat | chat | gato | minou | ",
        'q\t"a | b" | ',
        "spud\tpatate | pomme de terre | ",
        "tab\tkey\tv | ",
    ]


def test_hidden_empty_gzip_and_invalid_bytes(spark, tmp_path):
    src = write_files(
        tmp_path / "in",
        {
            "n.txt": "k",
            "empty.txt": "",
            "_hidden": "h1",
            ".hidden": "h2",
            "sub/in.txt": "h3",
            "z.txt.gz": gzip.compress(b"g h\ni\n"),
            # made up for the test: invalid UTF-8 bytes 0xFF and 0xFE
            "bad.txt": bytes([0x61, 0xFF, 0x20, 0x61, 0xFE, 0x0A, 0x62, 0x0A]),
        },
    )
    rows = jobs.file_lines(spark, src).select("filename", "line_offset", "line").collect()
    got = sorted((r.filename, r.line_offset, r.line) for r in rows)
    assert got == [
        ("bad.txt", 0, "a� a�"),
        ("bad.txt", 6, "b"),
        ("n.txt", 0, "k"),
        ("z.txt.gz", 0, "g h"),
        ("z.txt.gz", 4, "i"),
    ]
    assert sorted(r.line for r in jobs.text_lines(spark, src).collect()) == sorted(line for _, _, line in got)


def test_reindex_replaces_keys_and_keeps_stale_rows(spark, tmp_path):
    first = write_files(tmp_path / "one", {"a.txt": "x y", "b.txt": "y"})
    second = write_files(tmp_path / "two", {"a.txt": "y z"})
    location = str(tmp_path / "idx")
    jobs.inverted_index(spark, first, location)
    table = jobs.inverted_index(spark, second, location)
    got = {r.row_key: [tuple(p) for p in r.postings] for r in table.read().collect()}
    assert got == {
        "x#2~v&8Z#a.txt": [(0, 0)],
        "y#2~v&8Z#a.txt": [(0, 0)],
        "y#2~v&8Z#b.txt": [(0, 0)],
        "z#2~v&8Z#a.txt": [(0, 1)],
    }
    assert [s.version for s in SnapshotTable(spark, location).committed()] == [1, 2]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    location = str(tmp_path / "t")
    table = SnapshotTable(spark, location)
    table.write(spark.range(3))
    # made up for the test: a stopped writer leaves a version folder with a
    # partial file and no commit marker
    os.makedirs(os.path.join(location, "v000000002-deadbeef"))
    with open(os.path.join(location, "v000000002-deadbeef", "part-00000.parquet"), "wb") as f:
        f.write(b"partial")
    assert table.latest().version == 1
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]
    table.write(spark.range(5))
    assert table.latest().version == 3
    assert table.read().count() == 5


def test_split_reading_gives_the_same_results(spark, tmp_path):
    files = {
        "d1/mixed.txt": "é a\r\n\r\nb a\rc\n  a",
        "d1/bom.txt": "﻿a b\nc\n",
        "d1/my f+%.txt": "x\n",
        "d1/same.txt": "w\n",
        "d2/same.txt": "w\n",
        "d2/z.txt.gz": gzip.compress(b"g h\ni\n"),
        # made up for the test: invalid UTF-8 bytes 0xFF and 0xFE
        "d2/bad.txt": bytes([0x61, 0xFF, 0x20, 0x61, 0xFE, 0x0A, 0x62, 0x0A]),
    }
    src = os.path.join(write_files(tmp_path / "in", files), "*", "*")
    columns = ["path", "filename", "line_offset", "line"]
    whole = sorted(map(tuple, lines(decode(read_files(spark, src))).select(*columns).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        split = sorted(map(tuple, jobs.file_lines(spark, src).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert split == whole
    assert len(whole) == 14


def test_files_above_the_row_limit_and_archives(spark, tmp_path):
    files = {"cr.txt": "a b\rc\r" * 40, "bom.txt": "\ufeffa\rb\nc\n", "long.txt": "w x\n" * 500}
    src = write_files(tmp_path / "in", files)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "100")
    try:
        rows = jobs.file_lines(spark, src).collect()
        jobs.word_count(spark, src, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted(r.line_offset for r in rows if r.filename == "cr.txt") == sorted(x for i in range(40) for x in (6 * i, 6 * i + 4))
    assert sorted((r.line_offset, r.line) for r in rows if r.filename == "bom.txt") == [(0, "a"), (5, "b"), (7, "c")]
    assert sorted(r.line_offset for r in rows if r.filename == "long.txt") == list(range(0, 2000, 4))
    assert read_output(tmp_path / "out") == ["a\t41", "b\t41", "c\t41", "w\t500", "x\t500"]

    packed = write_files(tmp_path / "packed", {"a.txt.bz2": bz2.compress(b"g h\ni\n"), "b.txt.gz": gzip.compress(b"\xef\xbb\xbfg\nj")})
    rows = jobs.file_lines(spark, packed).collect()
    assert sorted((r.filename, r.line_offset, r.line) for r in rows) == [("a.txt.bz2", 0, "g h"), ("a.txt.bz2", 4, "i"), ("b.txt.gz", 0, "g"), ("b.txt.gz", 5, "j")]
    jobs.word_count(spark, packed, str(tmp_path / "packed_out"))
    assert read_output(tmp_path / "packed_out") == ["g\t2", "h\t1", "i\t1", "j\t1"]
