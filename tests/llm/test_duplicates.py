import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm import brute
from wordmill.llm import jaccard_join
from wordmill.llm.chunk_dedup import LEAST_WORDS, PLACES, chunks_of, gear_hash, remove_repeated_passages
from wordmill.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256
from wordmill.llm.jaccard_join import _facts, keep_one_per_group, least_difference, near_duplicate_groups, set_marks


def prose(r, n):
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(n))


def edited(r, text, share):
    return " ".join(prose(r, 1) if r.random() < share else w for w in text.split(" "))


def family(seed=5):
    """Invented texts: near copies of two originals, a passage that many share, short and empty ones."""
    r = random.Random(seed)
    one, other, passage = prose(r, 120), prose(r, 60), prose(r, 40)
    texts = [one] + [edited(r, one, s) for s in (0.01, 0.02, 0.03, 0.05, 0.08) for _ in range(8)]
    texts += [other] + [edited(r, other, 0.02) for _ in range(5)]
    texts += [f"{prose(r, 50)} {passage} {prose(r, 60)}" for _ in range(12)]
    texts += ["", " \n", None, "a b", "A  B", "a b c d e", "a b c d e f", one.upper(), one, prose(r, 4000)]
    r.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicates_match_all_pairs(spark):
    docs = family()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, row string, n int")
    found = near_duplicate_groups(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.near_groups(docs)
    kept = keep_one_per_group(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in brute.near_groups(docs).values()}


def test_a_text_and_its_shortened_copy_are_near_duplicates(spark):
    r = random.Random(3)
    texts = [prose(r, r.randint(60, 160)).split(" ") for _ in range(150)]
    texts += [t[: round(len(t) * r.uniform(0.75, 0.85))] for t in texts]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.near_groups(docs)


def test_marks_never_overstate_a_difference():
    r = np.random.default_rng(2)
    for size in (1, 5, 31, 32, 33, 500, 5000):
        both = r.integers(0, 2**63, size).astype(np.uint64)
        for own in (0, 1, size // 8, size // 3, 3 * size):
            x, y = np.concatenate([both, r.integers(0, 2**63, own).astype(np.uint64)]), both
            assert own / 3 <= least_difference(set_marks(x), set_marks(y)) <= own or own > size


def test_whole_sets_are_compared_for_likely_pairs_only(spark, monkeypatch):
    r = random.Random(9)
    shared = [prose(r, 60) for _ in range(40)]
    # Each text shares half of its words with another one; one pair is similar.
    docs = [(2 * i + k, f"{s} {prose(r, 60)}") for i, s in enumerate(shared) for k in range(2)] + [(900, shared[0]), (901, f"{shared[0]} end")]
    compared = {}

    def stored(df, name):
        df = original(df, name)
        compared[name] = compared.get(name, 0) + (df.count() if name == "candidate_sets" else 0)
        return df

    original = jaccard_join.stored
    monkeypatch.setattr(jaccard_join, "stored", stored)
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute.near_groups(docs)
    assert compared["candidate_sets"] == 2


def test_near_duplicates_of_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (0, "x")], "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in near_duplicate_groups(df).collect()]
    assert sorted(found, key=str) == [(0, 0), (1, 1), (1, 1), (None, 1)]
    none = near_duplicate_groups(df.limit(0))
    assert none.count() == 0
    assert none.columns == ["doc_id", "n_shingles", "set_id", "component_id"]


def test_exact_duplicates_with_any_digest(spark):
    docs = family() + [(900, "a b "), (901, " a\tb"), (902, "ab")]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, digest string")
    for digest in (sha256, lambda c: F.substring(sha256(c), 1, 1)):  # the second one collides all the time
        found = exact_duplicates(df, digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == brute.exact_groups(docs)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, _ in brute.exact_groups(docs).values()}


def test_one_of_fully_repeated_rows_stays(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_duplicates(df).collect()) == [False, False, True]
    assert exact_duplicates(df.limit(0)).count() == 0


def test_repeated_passages_go_and_new_text_stays(spark):
    r = random.Random(8)
    passages = [prose(r, 70) for _ in range(20)]
    rows = [(3 * i + k, f"{prose(r, r.randint(0, 90))} {p} {prose(r, 40)}") for i, p in enumerate(passages) for k in range(3)]
    rows += [(1000 + i, prose(r, 200)) for i in range(20)] + [(2000, None), (2001, ""), (2002, "é" * 500)]
    texts = dict(rows)
    for row in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        if row.doc_id < 1000 and row.doc_id % 3:
            assert 35 <= row.removed_words <= 70
            given, cuts = texts[row.doc_id].encode(), row.removed
            assert len(row.text.encode()) == len(given) - sum(c.end - c.start for c in cuts)
        else:
            assert (row.text, row.removed_words) == (texts[row.doc_id], 0)


def test_every_passage_of_twenty_words_goes_to_the_word(spark):
    r = random.Random(4)
    passages = [prose(r, n) for n in range(15, 60) for _ in range(6)]
    # Made-up passages that repeat a word or a short phrase.
    passages += [" ".join([prose(r, n)] * (120 // n)) for n in (1, 1, 2, 3, 7, 30)]
    rows = [(2 * i + k, f"{prose(r, r.randint(0, 50))} {p.upper() if k else p}\n{prose(r, r.randint(0, 30))}") for i, p in enumerate(passages) for k in range(2)]
    rows += [(5000 + i, t) for i, t in enumerate([rows[0][1], rows[90][1], "", " ", prose(r, 19), prose(r, 20)])]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = brute.without_repeats(rows)
    assert {row.doc_id: brute.words(row.text) for row in found} == left
    assert {row.doc_id: row.removed_words for row in found} == {i: len(brute.words(t)) - len(left[i]) for i, t in rows}


def test_an_insertion_changes_only_the_chunks_around_it():
    words = prose(random.Random(6), 2000).split(" ")
    given, changed = (
        np.concatenate(list(chunks_of(np.array([1]), pa.array([" ".join(w)])))) for w in (words, [*words[:900], "inserted", *words[900:]])
    )
    assert len(given) > 200 and len(set(given["runs"])) > 5  # many chunks of many lengths
    new = changed[~np.isin(changed["digest"], given["digest"])]
    assert 1 <= len(new) <= 10
    assert all(900 - 2 * LEAST_WORDS - PLACES < place < 900 + 2 * LEAST_WORDS for place in new["place"])


def test_the_rolling_hash_forgets_older_words():
    values = np.random.default_rng(1).integers(0, 2**63, 50).astype(np.uint64)
    stepwise = 0
    for value, rolled in zip(values.tolist(), gear_hash(values).tolist(), strict=True):
        stepwise = ((stepwise << 8) + value) % 2**64
        assert rolled == stepwise


def test_sets_of_many_texts_take_little_memory():
    # made up for the test: 2,000 texts of 300 words each, all different
    texts = pa.array([" ".join(f"w{i}x{j}" for j in range(300)) for i in range(2000)])
    batch = pa.record_batch([pa.array(range(2000), pa.int64()), texts], names=["row", "text"])
    tracemalloc.start()
    found = sum(out.num_rows for out in _facts(5, 0.001)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2000 and peak < 50e6, peak
