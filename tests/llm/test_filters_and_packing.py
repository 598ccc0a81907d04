import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import brute
from wordmill.llm.language_id import identify_languages
from wordmill.llm.nearest import nearest_neighbours
from wordmill.llm.packing import _reduce, pack_documents, packing_plan
from wordmill.llm.pseudonyms import pseudonymised
from wordmill.llm.source_mix import mix_report, mixed
from wordmill.llm.toxicity import toxicity
from wordmill.llm.url_reputation import host_reputation, judge_urls

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


def test_mix_reaches_its_targets(spark):
    r = random.Random(2)
    rows = [(i, " ".join("w" * r.randint(1, 60)), r.choices(["a", "b", "c", "d", None], [60, 20, 10, 2, 8])[0]) for i in range(3000)]
    rows += [(9000, None, "empty"), (9001, "", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts, sizes, taken = {i: t for i, t, _ in rows}, {}, {}
    found = mix_report(df).collect()
    for row in found:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
        taken[row.source] = taken.get(row.source, 0) + row.taken
        assert row.size == len(brute.words(texts[row.doc_id]))
        assert row.taken <= 3 * row.size
    target = brute.targets(sizes)
    for row in found:
        assert row.target == pytest.approx(target[row.source]) and row.source_size == sizes[row.source]
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    again = mixed(df.withColumn("_mix", F.lit(1)).withColumn("_source", F.lit(2)).withColumn("_plan", F.lit(3)).withColumn("_copy", F.lit(4)))
    assert again.columns[3:] == ["_mix", "_source", "_plan", "_copy"] and again.select("_mix", "_source", "_plan", "_copy").distinct().collect() == [(1, 2, 3, 4)]
    again = mixed(df)
    assert again.columns == df.columns
    assert sum(len(brute.words(row.text)) for row in again.collect()) == sum(taken.values())
    assert mix_report(df.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    rules = (("allow", "org/"), ("block", "example.org/es/"))
    rows = [(i, "http://bad.example.com/a", False) for i in range(30)] + [(100 + i, "https://Good.example.com/?q", True) for i in range(30)]
    rows += [(200, None, None), (201, "no url", None), (202, "x://A.EXAMPLE.ORG/es/1?q", None), (203, "x://example.org", None), (204, "x://b.org/#", None), (205, "x://one.example.net/", False)]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, good boolean"), rules).collect()}
    assert len(found) == len(rows)
    assert found[0] == ("bad.example.com", "/a", None, "block")
    assert found[100] == ("good.example.com", "/", None, "allow")
    assert found[200] == found[201] == ("", "", None, "allow")
    assert found[202] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[203] == ("example.org", "", None, "allow")
    assert found[204] == ("b.org", "/", "org/", "allow")
    assert found[205][3] == "allow"  # one label decides nothing


def brute_reputation(pages, suffix_labels=1):
    """host -> (share, deviation), level by level; a group's own labels stay out of its prior."""
    labels = {}
    for host, good in pages:
        n, g = labels.get(host, (0, 0))
        labels[host] = (n + (good is not None), g + bool(good))
    total = tuple(map(sum, zip(*labels.values())))
    up = {h: (*total, 0.5, 2.0) for h in labels}
    for level in (lambda h: ".".join(h.split(".")[-suffix_labels:]), lambda h: ".".join(h.split(".")[-suffix_labels - 1 :]), lambda h: h):
        groups = {}
        for h, (n, g) in labels.items():
            n0, g0, _ = groups.get(level(h), (0, 0, None))
            groups[level(h)] = (n0 + n, g0 + g, up[h])
        prior = {k: (un - n and ug - g or 0) / (un - n + w) + w * p / (un - n + w) for k, (n, g, (un, ug, p, w)) in groups.items()}
        some = [(n, g, prior[k]) for k, (n, g, _) in groups.items() if n]
        scale = sum(n * (n - 1) * p * (1 - p) for n, _, p in some)
        surplus = sum((g - n * p) ** 2 - n * p * (1 - p) for n, g, p in some)
        weight = max(1.0, 1 / min(1.0, max(1e-4, surplus / scale)) - 1) if scale else 1.0
        up = {h: (*groups[level(h)][:2], prior[level(h)], weight) for h in labels}
    shares = {h: ((g + w * p) / (n + w), n + w) for h, (n, g, p, w) in up.items()}
    return {h: (s, (s * (1 - s) / (known + 1)) ** 0.5) for h, (s, known) in shares.items()}


@pytest.mark.parametrize("labelled", [0, 1, 2, 40, 400])
def test_reputation_against_plain_rule(spark, labelled):
    r = random.Random(labelled)
    hosts = [f"{a}.{b}.{c}" for a in "xyz" for b in ("one", "two") for c in ("org", "net")] + [""]
    pages = [(r.choice(hosts), r.random() < 0.2 if i < labelled else None) for i in range(labelled + 30)]
    found = {x.host: (x.share, x.deviation) for x in host_reputation(spark.createDataFrame(pages, "host string, good boolean")).collect()}
    expected = brute_reputation(pages)
    assert found.keys() == expected.keys() and all(found[h] == pytest.approx(expected[h]) for h in expected)
    if labelled < 3:  # so few labels block nobody
        assert all(share + 2 * deviation >= 0.5 for share, deviation in found.values())


def test_toxicity_on_held_out_documents(spark):
    r = random.Random(4)
    bad = ["grumblor", "snarfik", "vexomir", "plodwug"]  # made up for the test

    def doc(toxic):
        words = ["".join(r.choices("aeioulmnrst", k=r.randint(2, 6))) for _ in range(80)]
        return " ".join(words[:40] + r.choices(bad, k=3) * toxic + words[40:])

    rows = [(i, doc(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)] + [(5000, None, None), (5001, "", None), (5002, "123 !!", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = df.where("doc_id < 1000").select("doc_id", F.lit(None).cast("int").alias("other"), F.col("truth").alias("toxic"))
    found = {x.doc_id: x.toxic for x in toxicity(df, labels, ["other", "toxic"]).collect()}
    assert len(found) == len(rows) and not any(found[i] for i in (5000, 5001, 5002))
    assert np.mean([found[i] == (i % 5 == 0) for i in range(1000, 1500)]) > 0.98
    assert not any(x.toxic for x in toxicity(df, labels.limit(0), ["toxic"]).collect())


def test_languages_on_held_out_documents(spark):
    r = random.Random(6)
    letters = {"qaa": "abcde", "qab": "defgh", "qac": "ghiab", "qad": "éöü"}
    rows = [(i, " ".join("".join(r.choices(letters[k], k=5)) for _ in range(30)), k) for i in range(800) for k in [r.choice(list(letters))]]
    df = spark.createDataFrame([*rows, (900, None, "qaa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = {x.doc_id: x for x in identify_languages(df, F.col("doc_id") % 2 == 0).collect()}
    assert np.mean([found[i].lang_pred == k for i, _, k in rows if i % 2]) > 0.97
    assert found[900].lang_pred == found[901].lang_pred == "und" and all(0 <= x.score <= 1 for x in found.values())
    assert {x.lang_pred for x in identify_languages(df, F.lit(False)).collect()} == {"und"}


def test_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 24))
    x[:600] = x[0] + 0.1 * rng.standard_normal((600, 24))
    x[700:800] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0]), (5200, [None] * 24)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        hits += len({g[1] for g in got} & set(best.tolist()))
    assert hits >= 0.95 * 300 and max(r.query_id for r in found) < 3000


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    text = "a.b9@mail.example.com +1 (988) 555-2485 4111 1111 1111 1111 42.144.35.254 2024-02-29"
    rows = [(1, text), (2, f"x {text}, 4111111111111111"), (3, None), (4, "999.1.1.1 1234567890123456 31.02.2024 plain"), (5, "")]
    found = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    one = found[1].text
    assert found[1].replaced == 5 and (set(one.split(" ")) & set(text.split(" "))) <= {"+1"}
    assert found[2].text.startswith(f"x {one}, ") and found[2].text.endswith("".join(one.split(" ")[4:8]))
    assert found[3].text is None and found[4].text == rows[3][1] and found[5].text == ""


def test_pseudonyms_of_every_notation(spark):
    # Made-up personal data.
    phones = ["+1 202 555 0143", "+12025550143", "+1 (202) 555-0143", "+1-202-555-0143"], ["+44 20 7946 0958", "+442079460958", "+44 2079 460958"], ["+33 1 42 68 53 00", "+33142685300"]
    cards = ["3782 822463 10005", "378282246310005"], ["4111 1111 1111 1111", "4111-1111-1111-1111"]
    rows = [(f"{i} {k}", v) for i, group in enumerate((*phones, *cards)) for k, v in enumerate(group)]
    rows += [("after", "+12025550143 4111 1111 1111 1111")]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    found = {r.doc_id: r.text for r in pseudonymised(df, "key").collect()}
    digits = {name: "".join(c for c in text if c.isdigit()) for name, text in found.items()}
    for name, text in rows[:-1]:
        assert digits[name] == digits[f"{name[0]} 0"] != "".join(c for c in text if c.isdigit())
        assert [c for c in found[name] if not c.isdigit()] == [c for c in text if not c.isdigit()]
    assert len(set(digits.values())) == len(phones) + len(cards) + 1
    assert digits["after"] == digits["0 0"] + digits["4 0"]
    many = spark.range(20_000).selectExpr("id AS doc_id", "concat('+49 30 ', lpad(id, 7, '0')) AS text")
    assert pseudonymised(many, "key").select("text").distinct().count() == 20_000


def fewest_sequences(lengths, capacity):
    """The true minimum, by trying every sequence that is open."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            k = rooms.index(room)
            place(i + 1, [*rooms[:k], room - lengths[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_lose_no_sequence():
    rng = np.random.default_rng(5)
    cases = [(13, [7, 5, 5, 3, 2, 2, 2])] + [(int(c), sorted(rng.integers(1, c + 1, rng.integers(1, 10)).tolist(), reverse=True)) for c in rng.integers(4, 30, 400)]
    sizes = set()
    for capacity, lengths in cases:
        counts = np.bincount(lengths, minlength=capacity + 1)
        fixed = _reduce(counts)
        left = np.repeat(np.arange(capacity + 1), counts)[::-1].tolist()
        assert sum(n for _, n in fixed) + fewest_sequences(left, capacity) == fewest_sequences(lengths, capacity), (capacity, lengths)
        sizes |= {len(content) for content, _ in fixed}
    assert sizes == {1, 2, 3}


def test_packing_plan_holds_every_piece():
    rng = np.random.default_rng(1)
    for _ in range(300):
        capacity = int(rng.integers(3, 40))
        counts = np.bincount(rng.integers(1, capacity + 1, rng.integers(0, 40)), minlength=capacity + 1)
        packed = np.zeros_like(counts)
        for lengths, n in packing_plan(counts):
            assert sum(lengths) <= capacity and n > 0
            np.add.at(packed, list(lengths), n)
        assert (packed == counts).all()


@needs_tokenizer
def test_packed_documents_round_trip(spark):
    r = random.Random(7)
    texts = [" ".join("".join(r.choices("abcdeé,!9", k=r.randint(1, 7))) for _ in range(r.randint(0, 400))) for _ in range(60)]
    texts += ["", None, "a  b\n\n c ", "a<|endoftext|> b", "  x", "x \0, y", "don't it's", "a\u3000 b", "\u2028\r\n \x85\x1c it'LL 1½٣", "漢字😀é" * 300, "x" * 5000]
    plain = Tokenizer.from_file(TOKENIZER)
    found = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER, 256).toPandas()
    for i, pieces in found.sort_values("piece").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == 256).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length, strict=True)] == pieces.ids_crc32.tolist()
    rows = found.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id").length
    assert found.doc_id.nunique() == len(texts) and filled.sum().max() <= 256 and (rows.offset == filled.cumsum() - rows.length).all()
    assert found.sequence_id.nunique() <= found.length.sum() / 256 * 1.05 + 1
