"""Headwords close to a word, and where headwords occur."""

import random

from wordmill.plans import corpus, dictionary_reports
from wordmill.plans.dictionary_reports import concordance, one_character_apart, words_in_the_same_files


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_words_one_character_apart(spark):
    r = random.Random(3)
    make = lambda n: {"".join(r.choices("abé\u0301😀,", k=r.randint(1, 5))) for _ in range(n)}
    heads, words = make(150), make(150) | {"aaaa", "ab", "a"}
    words -= heads
    found = one_character_apart(spark.createDataFrame([(w, len(w)) for w in words], "word string, cnt int"), spark.createDataFrame([(h,) for h in heads], "headword string"))
    assert sorted(map(tuple, found.select("word", "headword").collect())) == sorted((w, h) for w in words for h in heads if one_edit(w, h))
    assert found.columns == ["word", "cnt", "headword"]


def test_concordance(spark):
    lines = spark.createDataFrame([("p", 0, "a b  c\ta d e f g"), ("p", 20, ""), ("q", 0, "a"), ("q", 2, "b")], "path string, line_offset long, line string")
    found = concordance(lines, spark.createDataFrame([("a",), ("g",)], "headword string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "p", 0, 0, "", "b c a d e"), ("a", "p", 0, 3, "a b c", "d e f g"), ("a", "q", 0, 0, "", ""), ("g", "p", 0, 7, "c a d e f", ""),
    ]


def test_a_headword_has_as_many_places_as_occurrences(spark, odd):
    places = {row.word: row["count"] for row in dictionary_reports.concordance_job(spark, odd).groupBy("word").count().collect()}
    counts = {row.word: row.cnt for row in corpus.word_count_job(spark, odd).collect()}
    known = {row.word for row in dictionary_reports.dictionary_coverage(spark, odd).where("has_entry").collect()}
    assert places == {word: counts[word] for word in known}
    close = dictionary_reports.fuzzy_headword_match(spark, odd).collect()
    assert close and all(one_edit(row.word, row.headword) and row.word not in known and row.cnt == counts[row.word] for row in close)


def test_a_very_long_word_is_not_taken_apart(spark):
    words = spark.createDataFrame([("x" * 3_000_000, 1), ("kat", 2)], "word string, cnt int")
    found = one_character_apart(words, spark.createDataFrame([("ka",)], "headword string"))
    assert [tuple(row) for row in found.collect()] == [("kat", 2, "ka")]
    assert one_character_apart(words, spark.createDataFrame([], "headword string")).count() == 0


def test_words_in_the_same_files(spark):
    texts = {1: "w a b", 2: "w a b", 3: "w a", 4: "b c", 5: "w d"}  # w: 4 files, a: 3, b: 3, c and d: 1
    rows = [(str(path), "x", word) for path, text in texts.items() for word in text.split()] + [("6", "y", "w"), ("6", "y", "a")]
    per_file = spark.createDataFrame(rows, "path string, lang string, word string")
    wanted = spark.createDataFrame([("w",), ("unseen",)], "word string")
    found = words_in_the_same_files(per_file, wanted, 3).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [("w", "x", "a", 3 / 4, 3, 1), ("w", "x", "b", 2 / 5, 2, 2)]
    assert [row.suggestion for row in words_in_the_same_files(per_file, wanted, 1).collect()] == ["a"]
