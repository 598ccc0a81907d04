"""Aligns the tokens of two tokenizers over the same text, and counts which ids go together.

Both tokenizers cut the same bytes, so their tokens are intervals. All
intervals of many texts are sorted by start; where a start reaches the running
maximum of the ends, both tokenizers have a boundary and a new group begins.
Within a group, each pair of overlapping tokens is a link.

How many documents hold a pair of ids linked is counted over the whole corpus.
Documents are handled in blocks of a few megabytes: a block lists each of its
pairs once, so what is shuffled is a small part of the links. The counts then
return to each block, where the links look them up.

Texts that are null or empty, or that a tokenizer changes (so that its tokens
don't give the text's bytes again), have no tokens: zeros, and an empty digest.
Repeated rows count as documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import by_text_bytes
from wordmill.llm.packing import byte_level_bpe
from wordmill.workspace import stored

#: Bytes of text whose tokens are aligned together, about; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000


class Vocabulary(NamedTuple):
    """What each id of a tokenizer stands for, by id."""

    token_bytes: list[bytes]
    lengths: np.ndarray
    #: The id in decimal, followed by each of the characters ``,`` ``|`` ``;`` and by nothing.
    printed: np.ndarray


def _vocabulary(token_bytes: list[bytes]) -> Vocabulary:
    printed = np.array([[f"{i}{mark}" for i in range(len(token_bytes))] for mark in (",", "|", ";", "")], object)
    return Vocabulary(token_bytes, np.array([len(t) for t in token_bytes], np.int64), printed)


@lru_cache(maxsize=1)
def _byte_level(path: str) -> tuple[object, Vocabulary]:
    tokenizer = byte_level_bpe(path)
    return tokenizer, _vocabulary([tokenizer.decode_single_token_bytes(i) for i in range(tokenizer.n_vocab)])


@lru_cache(maxsize=1)
def _pieces(path: str) -> tuple[object, Vocabulary]:
    import sentencepiece

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    as_bytes = [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return tokenizer, _vocabulary(as_bytes)


def interval_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, from 0 in order of place: intervals that overlap, directly or through others, share one."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.zeros(len(starts), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return group


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of overlapping intervals; those of each side are ascending and disjoint."""
    first = np.searchsorted(ends_b, starts_a, "right")
    n = np.searchsorted(starts_b, ends_a, "left") - first
    a = np.repeat(np.arange(len(starts_a)), n)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(n) + n, n)


def _digests(ids: tuple[np.ndarray, np.ndarray], group: tuple[np.ndarray, np.ndarray], vocabularies: tuple[Vocabulary, Vocabulary], group_ends: np.ndarray) -> list[str]:
    """The SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``. ``group_ends``: its groups and all before."""
    n_groups = int(group_ends[-1])
    before = [np.concatenate([[0], np.cumsum(np.bincount(g, minlength=n_groups))]) for g in group]
    written = np.empty(len(ids[0]) + len(ids[1]), object)
    closing = np.full(n_groups, 2)
    closing[group_ends[group_ends > 0] - 1] = 3
    for side in (0, 1):
        mark = np.zeros(len(ids[side]), np.int64)
        mark[before[side][1:] - 1] = closing if side else 1
        written[np.arange(len(ids[side])) + before[1 - side][group[side] + side]] = vocabularies[side].printed[mark, ids[side]]
    ends = (before[0] + before[1])[group_ends].tolist()
    return [hashlib.sha256("".join(written[a:b]).encode()).hexdigest() if b > a else "" for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then all the next ones: the zeros of small numbers then compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _linked(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """One row per document; ``links`` are numbers into the ``pairs`` of its block, which the block's first row lists."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder_a, a), (encoder_b, b) = _byte_level(byte_level_path), _pieces(pieces_path)
        block, no_ids = TaskContext.get().partitionId() << 32, np.empty(0, np.uint32)
        for batch in by_text_bytes(batches, limit=BLOCK_BYTES):
            found = []
            for text in (t.as_py() for t in batch.column("text")):
                found.append((no_ids, no_ids))
                if text:
                    whole = b" " + text.encode()
                    ids_a, ids_b = encoder_a.encode_to_numpy(" " + text, disallowed_special=()), encoder_b.encode(text)
                    if all(b"".join(map(v.token_bytes.__getitem__, ids)) == whole for v, ids in ((a, ids_a), (b, ids_b))):
                        found[-1] = ids_a, np.array(ids_b, np.uint32)
            counts = np.array([[len(x), len(y)] for x, y in found])
            ids = tuple(np.concatenate([f[side] for f in found]).astype(np.int64) for side in (0, 1))
            ends = tuple(np.cumsum(v.lengths[i]) for v, i in zip((a, b), ids, strict=True))
            starts = tuple(e - v.lengths[i] for e, v, i in zip(ends, (a, b), ids, strict=True))
            group = interval_groups(np.concatenate(starts), np.concatenate(ends))
            group = group[: len(ids[0])], group[len(ids[0]) :]
            last = np.cumsum(counts[:, 0])
            group_ends = np.concatenate([[0], group[0] + 1])[last]
            at_a, at_b = overlaps(starts[0], ends[0], starts[1], ends[1])
            pairs, links, times = np.unique(ids[0][at_a] << 32 | ids[1][at_b], return_inverse=True, return_counts=True)
            often = np.argsort(-times)  # frequent pairs get small numbers, which take little space
            pairs, links = pairs[often], np.argsort(often)[links]
            link_ends = np.searchsorted(at_a, last, "left")
            doc = np.repeat(np.arange(len(found)), np.diff(link_ends, prepend=0))
            in_docs = np.bincount(np.unique(doc * max(1, len(pairs)) + links) % max(1, len(pairs)), minlength=len(pairs))
            others = len(found) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(found), block)),
                    batch.column("doc_id"),
                    pa.array(counts[:, 0]),
                    pa.array(counts[:, 1]),
                    pa.array(np.diff(group_ends, prepend=0)),
                    pa.array(_digests(ids, group, (a, b), group_ends)),
                    pa.array([_packed(links[x:y]) for x, y in zip([0, *link_ends[:-1]], link_ends, strict=True)], pa.binary()),
                    pa.array([pairs, *[None] * others], pa.list_(pa.int64())),
                    pa.array([in_docs, *[None] * others], pa.list_(pa.int64())),
                ],
                names=["block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "pairs", "pair_docs"],
            )
            block += 1

    schema = f"block long, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, pairs array<long>, pair_docs array<long>"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair`` (both ids), ``n`` (documents that hold it linked) and ``best``: no other pair of its first id has more."""
    listed = linked.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p"))
    counts = stored(listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("n")), "pair-counts")
    first_id = F.shiftright("pair", 32).alias("first_id")
    most = counts.groupBy(first_id).agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    return counts.withColumn("first_id", first_id).join(F.broadcast(most), "first_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Aligns a byte-level tokenizer (a) with a sentencepiece one (b), which puts a space before each text.

    Returns per document ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to the id that goes with their first id in most documents),
    ``count_sum`` (documents that hold the link's pair, summed over links) and
    ``groups_sha256``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    linked = stored(_linked(docs, byte_level_path, pieces_path), "linked-tokens")
    numbered = linked.where("pairs IS NOT NULL").select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("number", "pair"))
    looked_up = numbered.join(pair_counts(linked), "pair").select("in_block", "number", "n", "best")

    def look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("number").to_numpy())
        n, best = counts.column("n").to_numpy()[order], counts.column("best").to_numpy()[order].astype(np.int64)
        links = [_unpacked(x.as_py()) for x in rows.column("links")]
        found = {"n_links": [len(x) for x in links], "n_best": [int(best[x].sum()) for x in links], "count_sum": [int(n[x].sum()) for x in links]}
        for name, values in found.items():
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        return rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    rows = linked.drop("pairs", "pair_docs")
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("block").cogroup(looked_up.groupBy("in_block")).applyInArrow(look_up, schema)
