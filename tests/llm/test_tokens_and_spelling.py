import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordmill.llm.spelling import spelling_variants, word_runs
from wordmill.llm.token_alignment import align_tokenizers
from wordmill.llm.token_files import read_stretch, read_token_files, with_checksums, write_token_files
from wordmill.workspace import new_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
needs_tokenizers = pytest.mark.skipif(not (os.path.exists(BYTE_LEVEL) and os.path.exists(PIECES)), reason="TOKENIZER_DIR has no vocabularies")
ODD = ["", None, "a", " ", "a  b\n\n c ", "a<|endoftext|> b </s>", "▁x", "x \0, y", "don't it's", "　b", "漢字😀é" * 300, "x" * 5000, "é é", "<0x41>\r\n"]


def texts(seed, n=60):
    r = random.Random(seed)
    made = [" ".join("".join(r.choices("abcdeé,!9", k=r.randint(1, 7))) for _ in range(r.randint(0, 200))) for _ in range(n)]
    return made + ODD + made[:5]


def brute_alignment(found):
    """The rule in plain Python: common boundaries cut both token sequences into groups."""
    import sentencepiece

    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    letters = {chr(c): c for c in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
    letters |= {chr(0x100 + i): c for i, c in enumerate(sorted(set(range(256)) - set(letters.values())))}

    def spans(tokens):
        at, result = 0, []
        for i, raw in tokens:
            result.append((i, at, at + len(raw)))
            at += len(raw)
        return result

    rows, docs_of = {}, Counter()
    for doc, text in found:
        one = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        two = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in (one, two)):
            one = two = []
        one, two = spans(one), spans(two)
        groups = []
        for end in sorted({e for *_, e in one} & {e for *_, e in two}):
            start = groups[-1][0] if groups else 0
            groups.append((end, *(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (one, two))))
        links, first = [], 0
        for i, s, e in one:
            while first < len(two) and two[first][2] <= s:
                first += 1
            k = first
            while k < len(two) and two[k][1] < e:
                links.append((i, two[k][0]))
                k += 1
        docs_of.update(set(links))
        digest = hashlib.sha256(";".join(f"{x}|{y}" for _, x, y in groups).encode()).hexdigest() if groups else ""
        rows[doc] = len(one), len(two), len(groups), links, digest
    most = Counter()
    for (i, _), n in docs_of.items():
        most[i] = max(most[i], n)
    return {d: (x, y, g, len(ls), sum(docs_of[p] == most[p[0]] for p in ls), sum(docs_of[p] for p in ls), h) for d, (x, y, g, ls, h) in rows.items()}


@needs_tokenizers
def test_alignment_against_plain_rule(spark):
    rows = list(enumerate(texts(3)))
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit(1)).withColumn("pair", F.lit("x")).repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(df, BYTE_LEVEL, PIECES).collect()}
    assert found == brute_alignment(rows)
    assert align_tokenizers(df.limit(0), BYTE_LEVEL, PIECES).count() == 0


@needs_tokenizers
def test_token_files_round_trip(spark):
    rows = [(1000 - i, t) for i, t in enumerate(texts(4))] + [(None, "no id"), (7, "twice"), (7, "twice"), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(0)).repartition(7)
    path = new_dir(spark, "tokens")
    write_token_files(df, BYTE_LEVEL, path)
    plain = Tokenizer.from_file(BYTE_LEVEL)
    expected = {t: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows}
    stream = read_token_files(spark, path).orderBy("start").collect()
    assert sorted((r.doc_id or 0, r.ids) for r in stream) == sorted((i or 0, expected[t]) for i, t in rows)
    assert [r.doc_id or 0 for r in stream] == sorted(i or 0 for i, _ in rows)
    tokens = [i for r in stream for i in r.ids]
    assert [r.start for r in stream] == np.cumsum([0, *(r.n_tokens for r in stream)])[:-1].tolist()
    sums = {r.start: r.ids_crc32 for r in with_checksums(read_token_files(spark, path)).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in stream}
    for first, end in ((0, 1), (100, 2500), (len(tokens) - 3, len(tokens) + 9), (5, 5)):
        part = read_stretch(spark, path, first, end).orderBy("start").collect()
        assert [i for r in part for i in r.ids] == tokens[first:end]


@needs_tokenizers
def test_token_files_are_encoded_for_partial_reads(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("word"), "id").alias("text")).coalesce(1)
    path = new_dir(spark, "tokens")
    write_token_files(df, BYTE_LEVEL, path, row_group_bytes=20_000, page_bytes=4_000)
    files = [f for f in os.listdir(f"{path.removeprefix('file:')}/tokens") if f.endswith(".parquet")]
    meta = pq.ParquetFile(f"{path.removeprefix('file:')}/tokens/{files[0]}").metadata
    columns = {meta.row_group(0).column(i).path_in_schema.split(".")[0]: meta.row_group(0).column(i) for i in range(meta.num_columns)}
    assert meta.num_row_groups > 1 and all(c.has_offset_index and c.has_column_index for c in columns.values())
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" in columns["ids"].encodings
    plan = read_token_files(spark, path).where("doc_id = 7").select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan.split("ReadSchema")[1].split(">")[0]
    write_token_files(df.limit(0), BYTE_LEVEL, new_dir(spark, "tokens"))


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize(("letters", "stems"), [("ab", 60), ("abcdeéÿ", 150)])
def test_spelling_variants_against_all_pairs(spark, letters, stems):
    r = random.Random(len(letters))
    words = ["".join(r.choices(letters, k=r.randint(4, 9))) for _ in range(stems)]
    for w in list(words):
        at = r.randrange(len(w))
        words += [w[:at] + w[at + 1 :], w[:at] + r.choice(letters) + w[at:], w[:at] + r.choice(letters) + w[at + 1 :]]
    words += ["prefix" + "".join(r.choices("abc", k=3)) for _ in range(120)]  # grams that many words hold
    runs = [w for w in words for _ in range(r.choice([1, 2, 3, 4, 7, 15, 40]))]
    r.shuffle(runs)
    text = [" ".join(runs[i : i + 50]).replace("a", "A", 5) for i in range(0, len(runs), 50)]
    df = spark.createDataFrame([*enumerate(text), (900, None), (901, ""), (902, "12 !")], "doc_id long, text string").withColumn("n", F.lit("x"))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    assert {tuple(x) for x in spelling_variants(word_runs(df)).collect()} == brute_variants(counts)


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("abcde",)], "word string")).count() == 0
