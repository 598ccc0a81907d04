"""Corpus reports against plain-Python statements of their rules."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

import brute
from oracle import norm
from wordmill.plans import corpus_reports as R
from wordmill.plans import dictionary_reports as D
from wordmill.plans import search as S


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(data_dir):
    return brute.corpus(data_dir)


def bag(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def test_file_stats(spark, data_dir, docs):
    want = Counter()
    for r, data in docs:
        lines = brute.lines_of(data)
        toks = brute.TOKEN.findall(brute.decode(data))
        want[(r["path"], len(data), len(lines), sum(1 for ln in lines if not brute.TOKEN.search(ln)), len(toks), len(set(toks)), max((len(ln) for ln in lines), default=0))] += 1
    assert bag(R.file_stats(spark, data_dir)) == want


def test_line_ending_census(spark, data_dir, docs):
    want = Counter()
    for r, data in docs:
        crlf = data.count(b"\r\n")
        lf, cr = data.count(b"\n") - crlf, data.count(b"\r") - crlf
        want[(r["path"], lf, crlf, cr, data.startswith(b"\xef\xbb\xbf"), data[-1:] in (b"\n", b"\r"), sum(x > 0 for x in (lf, crlf, cr)) >= 2)] += 1
    assert bag(R.line_ending_census(spark, data_dir)) == want


def test_word_count_per_file_and_document_frequency(spark, data_dir, docs):
    per_file = brute.per_file_counts(docs)
    assert bag(R.word_count_per_file(spark, data_dir)) == Counter((p, w, c) for (p, w), c in per_file.items())
    nf, cnt = Counter(), Counter()
    for (p, w), c in per_file.items():
        nf[w] += 1
        cnt[w] += c
    assert bag(R.document_frequency(spark, data_dir)) == Counter((w, nf[w], cnt[w]) for w in nf)


def test_tf_idf(spark, data_dir, docs):
    per_file = brute.per_file_counts(docs)
    totals, dfreq = Counter(), Counter()
    for (p, w), c in per_file.items():
        totals[p] += c
        dfreq[w] += 1
    n = len(totals)
    got = {(r.path, r.word): r for r in R.tf_idf(spark, data_dir).collect()}
    assert set(got) == set(per_file)
    for (p, w), c in per_file.items():
        r = got[(p, w)]
        tf, idf = c / totals[p], math.log(n / dfreq[w])
        assert r.cnt == c and r.df == dfreq[w]
        assert r.tf == pytest.approx(tf, rel=1e-12) and r.idf == pytest.approx(idf, rel=1e-12, abs=1e-15)
        assert r.weight == pytest.approx(tf * idf, rel=1e-12, abs=1e-15)


def test_top_words(spark, data_dir, docs):
    counts = brute.word_counts(docs)
    assert sorted(map(tuple, R.top_words(spark, data_dir).collect())) == brute.ranked(counts.items(), 100)


def test_top_words_per_file(spark, data_dir, docs):
    by_path = defaultdict(list)
    for (p, w), c in brute.per_file_counts(docs).items():
        by_path[p].append((w, c))
    want = Counter((p, rank, w, c) for p, items in by_path.items() for rank, w, c in brute.ranked(items, 10))
    assert bag(R.top_words_per_file(spark, data_dir)) == want


def test_hapax_words(spark, data_dir, docs):
    counts = brute.word_counts(docs)
    want = Counter((w, p, off, pos) for p, _, w, off, pos in brute.occurrences(docs) if counts[w] == 1)
    assert bag(R.hapax_words(spark, data_dir)) == want


def test_word_count_by_lang(spark, data_dir, docs):
    want = Counter()
    for r, data in docs:
        if r["lang"] is not None:
            for w in brute.TOKEN.findall(brute.decode(data)):
                want[(r["lang"], w)] += 1
    assert bag(R.word_count_by_lang(spark, data_dir)) == Counter((l, w, c) for (l, w), c in want.items())


def test_vocabulary_growth_by_batch(spark, data_dir):
    files = brute.rows(data_dir, "text_files")
    seen, want = set(), Counter()
    for b in sorted({r["batch"] for r in files}):
        docs = [(r, d) for r in brute.per_batch(files, b) if (d := brute.readable_bytes(r)) is not None]
        if not docs:
            continue
        c = brute.word_counts(docs)
        want[(b, len(docs), sum(c.values()), len(c), len(set(c) - seen))] += 1
        seen |= set(c)
    assert bag(R.vocabulary_growth_by_batch(spark, data_dir)) == want


def test_bigram_count(spark, data_dir, docs):
    want = Counter()
    for _, data in docs:
        for line in brute.lines_of(data):
            t = brute.TOKEN.findall(line)
            want.update(zip(t, t[1:]))
    assert bag(R.bigram_count(spark, data_dir)) == Counter((a, b, c) for (a, b), c in want.items())


def test_repeated_lines(spark, data_dir, docs):
    occ, files = Counter(), defaultdict(set)
    for r, data in docs:
        for line in brute.lines_of(data):
            if brute.TOKEN.search(line):
                occ[line] += 1
                files[line].add(r["path"])
    want = Counter((ln, n, len(files[ln])) for ln, n in occ.items() if n >= 2)
    assert bag(R.repeated_lines(spark, data_dir)) == want


def test_case_and_unicode_variants(spark, data_dir, docs):
    counts = brute.word_counts(docs)
    groups = defaultdict(list)
    for w in counts:
        groups[w.lower()].append(w)
    want = Counter(
        (f, len(ws), tuple(sorted(ws, key=lambda s: s.encode())), sum(counts[w] for w in ws)) for f, ws in groups.items() if len(ws) >= 2
    )
    assert bag(R.case_variants(spark, data_dir)) == want
    groups = defaultdict(list)
    for w in counts:
        groups[unicodedata.normalize("NFC", w)].append(w)
    want = Counter((f, tuple(sorted(ws, key=lambda s: s.encode())), sum(counts[w] for w in ws)) for f, ws in groups.items() if len(ws) >= 2)
    assert bag(R.unicode_form_variants(spark, data_dir)) == want


def test_word_length_histogram(spark, data_dir, docs):
    counts = brute.word_counts(docs)
    nw, nt = Counter(), Counter()
    for w, c in counts.items():
        nw[len(w)] += 1
        nt[len(w)] += c
    assert bag(R.word_length_histogram(spark, data_dir)) == Counter((n, nw[n], nt[n]) for n in nw)


def test_base_name_collisions(spark, data_dir, docs):
    by_name = defaultdict(list)
    for r, _ in docs:
        by_name[brute.base_name(r["path"])].append(r["path"])
    want = Counter()
    for name, paths in by_name.items():
        dirs = {p.rsplit("/", 1)[0] if "/" in p else "" for p in paths}
        if len(dirs) >= 2:
            want[(name, len(paths), tuple(sorted(paths, key=lambda s: s.encode())))] += 1
    assert bag(R.base_name_collisions(spark, data_dir)) == want


def test_file_ingest_validation(spark, data_dir):
    files = brute.rows(data_dir, "text_files")
    want = Counter()
    for r in files:
        name = brute.base_name(r["path"])
        c = r["content"]
        reason = None
        if c is None:
            reason = "unreadable"
        elif name.startswith(("_", ".")):
            reason = "hidden"
        elif len(c) != r["size_bytes"]:
            reason = "truncated"
        elif r["path"].endswith(".gz") and brute.readable_bytes({**r, "path": "x.gz"}) is None:
            reason = "corrupt_gzip"
        elif any(
            o["path"] == r["path"] and o["batch"] == r["batch"] and o["content"] == c and (o["delivered_at"], o["file_id"]) < (r["delivered_at"], r["file_id"])
            for o in files
        ):
            reason = "duplicate"
        want[(r["file_id"], r["path"], "ok" if reason is None else "quarantined", reason)] += 1
    assert bag(R.file_ingest_validation(spark, data_dir)) == want


def test_deliveries_are_written_once_to_their_table(spark, data_dir, tmp_path):
    given = spark.read.parquet(f"{data_dir}/text_files.parquet")
    result = R.write_deliveries(given, f"{tmp_path}/deliveries")
    for status in ("ok", "quarantined"):
        written = spark.read.parquet(f"{tmp_path}/deliveries/status={status}")
        assert written.columns == [*given.columns, "reason"]
        assert bag(written.select("file_id", "path", "reason")) == bag(result.where(f"status = '{status}'").select("file_id", "path", "reason"))
    written = spark.read.parquet(f"{tmp_path}/deliveries").select(given.columns)
    assert written.exceptAll(given).count() == given.exceptAll(written).count() == 0


def test_searches(spark, data_dir, docs):
    from wordmill.plans.corpus import corpus_of

    corpus = corpus_of(spark, data_dir)
    counts = brute.word_counts(docs)
    w = brute.ranked(counts.items(), 1)[0][1]
    occ = [o for o in brute.occurrences(docs) if o[2] == w]
    by_path = defaultdict(list)
    for p, f, _, off, pos in occ:
        by_path[(p, f)].append((off, pos))
    want = Counter((p, f, len(v), *min(v)) for (p, f), v in by_path.items())
    index = S.path_index(corpus)
    assert bag(S.word_lookup(index, w)) == want
    assert S.word_lookup(index, "no such token anywhere").count() == 0

    a, b = w, brute.ranked(counts.items(), 2)[1][1]
    phrase = f"{a} \t {b}"
    want = Counter()
    for r, data in docs:
        for off, line in brute.split_lines(data):
            t = brute.TOKEN.findall(line)
            for i in range(len(t) - 1):
                if t[i] == a and t[i + 1] == b:
                    want[(r["path"], off, i)] += 1
    assert bag(S.phrase_search(corpus, phrase)) == want

    words = [a, b, a]
    want = Counter()
    for r, data in docs:
        t = Counter(brute.TOKEN.findall(brute.decode(data)))
        if all(t[x] for x in set(words)):
            want[(r["path"], brute.base_name(r["path"]), sum(t[x] for x in set(words)))] += 1
    assert bag(S.boolean_and_search(index, words)) == want


def test_dictionary_against_corpus(spark, data_dir, docs):
    heads = Counter()
    for _, _, _, h, _, _ in brute.dictionary_pairs(data_dir):
        heads[h] += 1
    counts = brute.word_counts(docs)
    want = Counter((w, c, w in heads, heads.get(w, 0)) for w, c in counts.items())
    assert bag(D.dictionary_coverage(spark, data_dir)) == want
    qaa = Counter()
    for r, data in docs:
        if r["lang"] == "qaa":
            qaa.update(brute.TOKEN.findall(brute.decode(data)))
    items = [(w, c) for w, c in qaa.items() if w not in heads]
    assert sorted(map(tuple, D.untranslated_frequent_words(spark, data_dir).collect())) == brute.ranked(items, 100)


def test_translation_closure(spark, data_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, _, _, h, t, target in brute.dictionary_pairs(data_dir):
        a, b = find(("qaa", h)), find((target, t))
        if a != b:
            parent[max(a, b, key=lambda n: (n[0].encode(), n[1].encode()))] = min(a, b, key=lambda n: (n[0].encode(), n[1].encode()))
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    want = Counter()
    for root, ns in members.items():
        least = min(ns, key=lambda n: (n[0].encode(), n[1].encode()))
        for n in ns:
            want[(n[0], n[1], least[0], least[1], len(ns))] += 1
    assert bag(D.translation_closure(spark, data_dir)) == want
