import math
import os
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests import brute
from wordmill.plans.corpus import corpus_of, numbered_word_counts
from wordmill.plans.corpus_translation import corpus_translation_job, translate_files
from wordmill.plans.index_changes import index_change_feed_job, index_changes
from wordmill.plans.ranked_search import build_search_index, ranked_search
from wordmill.sources import files
from wordmill.workspace import new_dir


def index_states(deliveries):
    """batch -> index of the corpus as it was after that batch."""
    states = {}
    for b in sorted({r["batch"] for r in deliveries}):
        current = brute.current([r for r in deliveries if r["batch"] <= b])
        states[b] = brute.index([(r, data) for r in current if (data := brute.readable_bytes(r)) is not None])
    return states


def changes_between(states):
    rows, before = {}, {}
    for b, state in states.items():
        for key in before.keys() | state.keys():
            old, new = before.get(key, []), state.get(key, [])
            if old != new:
                rows[b, *key] = ("replace" if old and new else "insert" if new else "delete", new or None, len(old), len(new))
        before = state
    return rows


def found_changes(df):
    return {(r.batch, r.word, r.filename): (r.change, r.postings and sorted(map(tuple, r.postings)), r.n_before, r.n_after) for r in df.collect()}


def test_index_changes_against_whole_states(spark, odd):
    states = index_states(brute.rows(odd, "text_files"))
    found = found_changes(index_change_feed_job(spark, odd))
    assert found == changes_between(states)
    copy = {}
    for (_, *key), (_, postings, _, _) in sorted(found.items()):
        copy[tuple(key)] = postings
    assert {key: postings for key, postings in copy.items() if postings} == list(states.values())[-1]
    text_files = spark.read.parquet(f"{odd}/text_files.parquet")
    assert found_changes(index_changes(text_files, after=1)) == {key: row for key, row in found.items() if key[0] > 1}


def test_index_changes_of_files_with_one_name(spark):
    rows = [("a/x", "k m", 1), ("b/x", "k", 1), ("a/x", "m", 2), ("b/x", "k", 2), ("b/x", None, 4), ("a/x", "m  m", 4)]  # made-up deliveries
    df = spark.createDataFrame([(i, p, t, b) for i, (p, t, b) in enumerate(rows)], "file_id long, path string, text string, batch int")
    df = df.select("file_id", "path", F.col("text").cast("binary").alias("content"), "batch", F.lit(0).alias("delivered_at"))
    assert found_changes(index_changes(df)) == {
        (1, "k", "x"): ("insert", [(0, 0), (0, 0)], 0, 2),
        (1, "m", "x"): ("insert", [(0, 1)], 0, 1),
        (2, "k", "x"): ("replace", [(0, 0)], 2, 1),
        (2, "m", "x"): ("replace", [(0, 0)], 1, 1),
        (4, "k", "x"): ("delete", None, 1, 0),
        (4, "m", "x"): ("replace", [(0, 0), (0, 1)], 1, 2),
    }


def test_ranked_search_scores(spark, sf001):
    docs = brute.corpus(sf001)
    held = {r["path"]: Counter(brute.TOKEN.findall(brute.decode(data))) for r, data in docs}
    held = {path: words for path, words in held.items() if words}
    df = Counter(word for words in held.values() for word in words)
    frequent = [w for w, _ in df.most_common(3)]
    rare = min(df, key=lambda w: (df[w], w))
    queries = [f"{frequent[0]}\t{rare} {rare}", f"{frequent[1]} {frequent[2]}", "no-such-word", "", f"{frequent[1]} {frequent[2]}"]
    mean = sum(sum(words.values()) for words in held.values()) / len(held)
    expected = {}
    for query in queries:
        for path, words in held.items():
            parts = [
                math.log(1 + (len(held) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * words[w] / (words[w] + 1.2 * (0.25 + 0.75 * sum(words.values()) / mean))
                for w in set(brute.TOKEN.findall(query))
                if w in words
            ]
            if parts:
                expected[query, path] = (len(parts), sum(parts))
    location = new_dir(spark, "search")
    build_search_index(corpus_of(spark, sf001), location)
    answer = ranked_search(spark, location, queries)
    found = {(r["query"], r.path): (r.n_matched, r.score) for r in answer.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == n and math.isclose(found[k][1], score, rel_tol=1e-9) for k, (n, score) in expected.items())
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*In\(word", plan)


def test_translation_keeps_everything_between_words(spark):
    dictionary = [("dict/qaa-qab/vol-1.txt", i, line) for i, line in enumerate(["ka b,a", "ka a, b", "ka b", "mo ka", "x ,"])]
    dictionary += [("dict/qaa-qac/vol-1.txt", 0, "ka zwei worte")]
    files_ = [("d/a", "﻿ ka\t ka, mo\r\n\r\nKa  ka \n".encode()), ("d/b", b"nothing here\x0b"), ("d/empty", b"")]
    decoded = files.decode(spark.createDataFrame(files_, "path string, content binary"))
    found = {tuple(r) for r in translate_files(decoded, spark.createDataFrame(dictionary, "source string, line_offset long, line string")).collect()}
    assert found == {
        ("d/a", 0, "qab", " b\t ka, ka", 3, 2),
        ("d/a", 0, "qac", " zwei worte\t ka, mo", 3, 1),
        ("d/a", 16, "qab", "", 0, 0),
        ("d/a", 16, "qac", "", 0, 0),
        ("d/a", 18, "qab", "Ka  b ", 2, 1),
        ("d/a", 18, "qac", "Ka  zwei worte ", 2, 1),
        ("d/b", 0, "qab", "nothing here\x0b", 2, 0),
        ("d/b", 0, "qac", "nothing here\x0b", 2, 0),
    }


def test_translated_corpus(spark, sf001):
    listed = defaultdict(Counter)
    targets = set()
    for r in brute.rows(sf001, "dict_lines"):
        targets.add(re.search("dict/qaa-([^/]*)/", r["source"])[1])
    for _, _, _, head, item, target in brute.dictionary_pairs(sf001):
        listed[head, target][item] += 1
    best = {key: min(items, key=lambda t: (-items[t], t.encode())) for key, items in listed.items()}
    expected = {}
    for r, data in brute.corpus(sf001):
        for offset, line in brute.split_lines(data) if r["lang"] == "qaa" else ():
            words = brute.TOKEN.findall(line)
            for target in targets:
                text = brute.TOKEN.sub(lambda m, target=target: best.get((m[0], target), m[0]), line)
                expected[r["path"], offset, target] = (text, len(words), sum((w, target) in best for w in words))
    found = {(r.path, r.line_offset, r.target): (r.text, r.n_tokens, r.n_translated) for r in corpus_translation_job(spark, sf001).collect()}
    assert found == expected


def test_numbered_counts_follow_the_written_files(spark, sf001):
    output = new_dir(spark, "sorted")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several part files, however small the table is
    try:
        found = sorted(map(tuple, numbered_word_counts(corpus_of(spark, sf001), output).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = output.removeprefix("file:")
    parts = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    lines = [line.split("\t") for name in parts for line in open(f"{folder}/{name}", encoding="utf-8", newline="\n").read().split("\n")[:-1]]
    assert len(parts) > 1 and found == [(i + 1, word, int(n)) for i, (word, n) in enumerate(lines)]
    assert [w.encode() for w, _ in lines] == sorted(w.encode() for w in brute.word_counts(brute.corpus(sf001)))
