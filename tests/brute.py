"""Plain-Python statements of the corpus rules, used to check the Spark jobs.

Everything here works on small lists of dicts read straight from Parquet with
pyarrow; it is deliberately simple and slow.
"""

from __future__ import annotations

import codecs
import gzip
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TOKEN = re.compile(r"[^ \t\n\r\f]+")


def _per_byte(err):
    return "�", err.start + 1


codecs.register_error("brute-per-byte", _per_byte)


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def current(files: list[dict]) -> list[dict]:
    best: dict[str, dict] = {}
    for r in files:
        k = (r["batch"], r["delivered_at"], r["file_id"])
        cur = best.get(r["path"])
        if cur is None or k > (cur["batch"], cur["delivered_at"], cur["file_id"]):
            best[r["path"]] = r
    return list(best.values())


def per_batch(files: list[dict], batch: int) -> list[dict]:
    best: dict[str, dict] = {}
    for r in files:
        if r["batch"] != batch:
            continue
        k = (r["delivered_at"], r["file_id"])
        cur = best.get(r["path"])
        if cur is None or k > (cur["delivered_at"], cur["file_id"]):
            best[r["path"]] = r
    return list(best.values())


def readable_bytes(r: dict) -> bytes | None:
    name = base_name(r["path"])
    if r["content"] is None or name.startswith("_") or name.startswith("."):
        return None
    data = bytes(r["content"])
    if r["path"].endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None
    return data


def decode(data: bytes) -> str:
    text = data.decode("utf-8", "brute-per-byte")
    return text[1:] if text.startswith("﻿") else text


def split_lines(data: bytes) -> list[tuple[int, str]]:
    """(byte offset, decoded text) of every line."""
    out, pos, start, n = [], 0, 0, len(data)
    while pos < n:
        b = data[pos]
        if b in (0x0A, 0x0D):
            end = pos
            pos += 2 if (b == 0x0D and pos + 1 < n and data[pos + 1] == 0x0A) else 1
            out.append((start, data[start:end]))
            start = pos
        else:
            pos += 1
    if start < n:
        out.append((start, data[start:n]))
    result = []
    for i, (off, raw) in enumerate(out):
        text = raw.decode("utf-8", "brute-per-byte")
        if i == 0 and text.startswith("﻿"):
            text = text[1:]
        result.append((off, text))
    return result


def corpus(data_dir: str) -> list[tuple[dict, bytes]]:
    out = []
    for r in current(rows(data_dir, "text_files")):
        data = readable_bytes(r)
        if data is not None:
            out.append((r, data))
    return out


def word_counts(docs) -> Counter:
    c = Counter()
    for _, data in docs:
        c.update(TOKEN.findall(decode(data)))
    return c


def occurrences(docs):
    for r, data in docs:
        for off, line in split_lines(data):
            for pos, w in enumerate(TOKEN.findall(line)):
                yield r["path"], base_name(r["path"]), w, off, pos


def index(docs) -> dict[tuple[str, str], list[tuple[int, int]]]:
    idx = defaultdict(list)
    for _, fname, w, off, pos in occurrences(docs):
        idx[(w, fname)].append((off, pos))
    return {k: sorted(v) for k, v in idx.items()}


def distinct_log_lines(data_dir: str) -> dict[tuple[str, int], dict]:
    kept: dict[tuple[str, int], dict] = {}
    for r in rows(data_dir, "log_lines"):
        k = (r["path"], r["line_offset"])
        cur = kept.get(k)
        if cur is None or (r["received_at"], r["line"].encode()) < (cur["received_at"], cur["line"].encode()):
            kept[k] = r
    return kept


def dictionary_pairs(data_dir: str):
    for r in rows(data_dir, "dict_lines"):
        line = r["line"]
        key, _, value = line.partition(" ")
        items = [it.strip("".join(chr(i) for i in range(0x21))) for it in value.split(",")]
        items = [it for it in items if it]
        m = re.search(r"dict/qaa-([^/]*)/", r["source"])
        target = m.group(1) if m else ""
        for i, it in enumerate(items):
            yield r["source"], r["line_offset"], i, key, it, target


def lines_of(data: bytes) -> list[str]:
    return [t for _, t in split_lines(data)]


def per_file_counts(docs) -> dict[tuple[str, str], int]:
    c = Counter()
    for r, data in docs:
        for w in TOKEN.findall(decode(data)):
            c[(r["path"], w)] += 1
    return dict(c)


def ranked(items, n):
    """(word, cnt) pairs ordered by cnt descending then word bytes, first n, numbered."""
    top = sorted(items, key=lambda x: (-x[1], x[0].encode("utf-8")))[:n]
    return [(i + 1, w, c) for i, (w, c) in enumerate(top)]


def batch_index(files: list[dict], batch: int) -> dict[tuple[str, str], list[tuple[int, int]]]:
    docs = [(r, d) for r in per_batch(files, batch) if (d := readable_bytes(r)) is not None]
    return index(docs)


def upserted_index(files: list[dict]) -> dict[tuple[str, str], tuple[list, int]]:
    table = {k: (v, 1) for k, v in batch_index(files, 1).items()}
    for b in (2, 3):
        for k, v in batch_index(files, b).items():
            table[k] = (v, b)
    return table


def imported_index(data_dir: str) -> dict[str, dict]:
    newest: dict[str, dict] = {}
    for r in rows(data_dir, "index_rows"):
        cur = newest.get(r["row_key"])
        if cur is None or r["written_at"] > cur["written_at"]:
            newest[r["row_key"]] = r
    out = {}
    for k, r in newest.items():
        fname = r["filename"] if r["filename"] is not None else k.split("#2~v&8Z#", 1)[1]
        posts = sorted((p["line_offset"], p["token_pos"]) for p in r["postings"])
        out[k] = {"word": r["word"], "filename": fname, "postings": posts}
    return out
