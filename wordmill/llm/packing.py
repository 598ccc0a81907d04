"""Packing tokenized documents into training sequences of fixed length.

Documents become pieces of at most ``capacity`` tokens, and pieces fill
sequences (bin packing). Pieces of one length are interchangeable, so the plan
is made on the number of pieces of each length: at most ``capacity`` numbers,
however many documents there are. First come the dominance reductions of
Martello and Toth: a set of up to three pieces that no other content of the same
sequence can beat is fixed, which shrinks the instance. Best fit, longest
pieces first, packs the rest. The plan repeats patterns of lengths; the k-th
piece of a length then finds its place by its number alone.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.workspace import stored

if TYPE_CHECKING:
    import tiktoken

#: Pieces that are numbered together, about.
NUMBERED_TOGETHER = 20_000
#: How byte-level BPE cuts a text into words, numbers, punctuation and white space before it merges bytes.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible letter: its own if it has one, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def byte_level_bpe(path: str) -> tiktoken.Encoding:
    """Loads a byte-level BPE tokenizer stored as JSON. Its ids have to be in the order of its merges."""
    import tiktoken  # only the tokenizing operators need it

    with open(path, encoding="utf-8") as file:
        stored_as = json.load(file)
    letters = _byte_of_letter()
    special = {token["content"]: token["id"] for token in stored_as["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in stored_as["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenizes whole texts, ends each with ``end_id`` and cuts those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (unsigned little-endian 32-bit). Of a cut document
    the first piece is the shorter one. A null text is an empty one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = byte_level_bpe(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, ids = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                tokens = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4", copy=False).tobytes() + end
                n = len(tokens) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    ids.append(tokens[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


Pattern = tuple[tuple[int, ...], int]


def _dominating(counts: np.ndarray, a: int) -> tuple[int, ...] | None:
    """The best content of a sequence with a piece of length ``a``, if one is sure to be.

    It is if every other content can be exchanged for it: each of its pieces
    takes the place of other pieces that together aren't longer.
    """
    room = len(counts) - 1 - a
    others = counts[: room + 1].copy()
    others[a : a + 1] -= 1
    pieces = np.repeat(np.arange(room + 1), np.minimum(others, 3))
    if not len(pieces):
        return (a,)
    b = int(pieces[-1])
    if b == room or pieces[:2].sum() > room or len(pieces) == 1:
        return a, b
    if len(pieces) > 2 and pieces[:3].sum() <= room:
        return None
    partner = np.searchsorted(pieces, room - pieces, "right") - 1
    partner -= partner == np.arange(len(pieces))
    if (pieces + pieces[partner])[partner >= 0].max(initial=0) <= b:
        return a, b
    third = pieces[:-1][pieces[:-1] <= room - b]
    if len(third) and ((longer := pieces[pieces > third[-1]])[:2].sum() > room or len(longer) < 2):
        return a, b, int(third[-1])
    return None


def _reduce(counts: np.ndarray) -> list[Pattern]:
    """Fixes dominating sets of up to three pieces, longest piece first, and takes them out of ``counts``."""
    fixed = []
    for a in range(len(counts) - 1, 0, -1):
        while counts[a] and (lengths := _dominating(counts, a)):
            n = min(int(counts[length]) // lengths.count(length) for length in lengths)
            fixed.append((lengths, n))
            for length in lengths:
                counts[length] -= n
    return fixed


def _best_fit(counts: np.ndarray) -> list[Pattern]:
    """Best fit, longest pieces first, for all pieces of a length at once."""
    capacity = len(counts) - 1
    open_bins: dict[int, list[Pattern]] = {}
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        for room in range(size, capacity + 1) if open_bins else ():
            while left and open_bins.get(room):
                content, bins = open_bins[room].pop()
                each = min(room // size, left)
                used = min(bins, left // each)
                if used < bins:
                    open_bins[room].append((content, bins - used))
                open_bins.setdefault(room - each * size, []).append((content + (size,) * each, used))
                left -= used * each
            if not left:
                break
        each = capacity // size
        if left >= each:
            open_bins.setdefault(capacity - each * size, []).append(((size,) * each, left // each))
        if left % each:
            open_bins.setdefault(capacity - left % each * size, []).append(((size,) * (left % each), 1))
    return [pattern for patterns in open_bins.values() for pattern in patterns]


def packing_plan(counts: np.ndarray) -> list[Pattern]:
    """Packs ``counts[n]`` pieces of each length n. Each pattern: the lengths in a sequence, and how many such sequences."""
    counts = counts.copy()
    return _reduce(counts) + _best_fit(counts)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Adds ``number``: pieces of one length count from 0. A frequent length is numbered in parts."""
    parts = max(1, pieces.count() // NUMBERED_TOGETHER)
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "_row"), F.lit(parts)))
    sizes = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part")
    sizes = sizes.select("length", "_part", (F.sum("_n").over(before) - F.col("_n")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "_row")) - 1
    return pieces.withColumn("_inside", inside).join(sizes, ["length", "_part"]).withColumn("number", F.col("_before") + F.col("_inside")).drop("_part", "_inside", "_before")


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Gives every piece a ``sequence_id`` and its ``offset`` in that sequence, without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and should be slim, as its rows are shuffled; its other columns stay.
    Repeated rows are packed as often as they occur. No pieces, no sequences.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    taken, slots, sequences = np.zeros(capacity + 1, np.int64), [], 0
    for lengths, n in packing_plan(counts):
        offset = 0
        for length in lengths:
            slots.append((length, int(taken[length]), int(taken[length]) + n, sequences, offset))
            taken[length] += n
            offset += length
        sequences += n
    slots = pieces.sparkSession.createDataFrame(slots, "length long, first long, end long, sequence long, offset long")
    rows = _numbered(pieces).join(slots, "length").where("number >= first AND number < end")
    return rows.withColumn("sequence_id", F.col("sequence") + F.col("number") - F.col("first")).drop("_row", "number", "first", "end", "sequence")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Packs whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(docs, tokenizer_path, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
