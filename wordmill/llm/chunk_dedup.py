"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the words of a text and depends on the last few only. A
text is cut wherever this hash is the least of its surroundings. Equal passages
are therefore cut alike wherever they stand: an insertion moves the cuts after it
along and changes only the chunks around it. Every run of ``LEAST_WORDS`` words
contains a cut, and belongs to the chunk of the least one. So chunks vary in
length and overlap, and no run is torn apart between two of them.

* Chunks are deduplicated by the digest of their words: of equal ones the first
  stands for all, and the runs of the others are known to repeat.
* Where a passage begins, ends or was edited, its chunk differs from the first
  holder's but has the same cut. Only there single runs are compared.

The first document that holds a run keeps it; the words of all later ones are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.shingles import mix, text_chunks, word_hashes
from wordmill.workspace import stored

#: Consecutive words that must stand elsewhere to be removed.
LEAST_WORDS = 20
#: Words that the rolling hash depends on: a power of two.
REACH = 8
#: Places inside a run where it can be cut, and the most runs of a chunk.
PLACES = LEAST_WORDS - REACH + 1
#: Chunks gathered in a task before they are packed.
PACK_CHUNKS = 1_000_000
#: Bytes of text whose chunks are aimed at in a block.
BLOCK_TEXT = 50_000_000

Batches = Iterator[pa.RecordBatch]

_CHUNK = np.dtype([("cut", np.int64), ("digest", np.int64), ("row", np.int64), ("place", np.int32), ("runs", np.int32), ("known", np.uint8)])


def gear_hash(words: np.ndarray) -> np.ndarray:
    """The rolling hash after each word: the hash before it, shifted, plus the word's value. A word is shifted out after ``REACH`` steps."""
    h, width = words.copy(), 1
    while width < REACH:
        h[width:] += h[:-width] << np.uint64(64 // REACH * width)
        width *= 2
    return h


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words."""
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for j, factor in enumerate(mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)):
        runs += words[j : j + len(runs)] * factor
    return mix(runs)


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For all runs of many texts at once: text, place (number of the first word) and cut; then all words and the runs' starts among them."""
    at = 0
    for data, offsets in text_chunks(texts):
        if len(data):
            words, _, first = word_hashes(data, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            rolling = mix(gear_hash(words)[REACH - 1 :])
            n = max(0, len(words) - LEAST_WORDS + 1)
            cuts = rolling[:n].copy()
            for j in range(1, PLACES):
                np.minimum(cuts, rolling[j : j + n], out=cuts)
            starts = np.flatnonzero(text[:n] == text[LEAST_WORDS - 1 :])
            text = text[starts]
            yield at + text, starts - first[text], cuts[starts].view(np.int64), words, starts
        at += len(offsets) - 1


def chunks_of(rows: np.ndarray, texts: pa.Array) -> Iterator[np.ndarray]:
    """Neighbouring runs of a text with the same cut, at most ``PLACES`` together."""
    for text, place, cuts, words, starts in _runs(texts):
        if not len(cuts):
            continue
        new = np.flatnonzero(np.append(True, (cuts[1:] != cuts[:-1]) | (text[1:] != text[:-1])))
        sizes = np.diff(new, append=len(cuts))
        parts = -(-sizes // PLACES)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(new, parts) + part * PLACES
        found = np.zeros(len(at), _CHUNK)
        found["runs"] = np.diff(at, append=len(cuts))
        digests = _run_hashes(words, LEAST_WORDS)[starts]
        # The first and the last run hold all words of a chunk.
        ends = mix(digests[at + found["runs"] - 1] + found["runs"].astype(np.uint64))
        found["digest"] = mix(digests[at] + ends).view(np.int64)
        found["cut"], found["row"], found["place"] = cuts[at], rows[text[at]], place[at]
        yield found


def _pack(blocks: int) -> Callable[[Batches], Batches]:
    """Chunks in blocks by their cut. One whose cut repeats inside a task is known to be needed and is dealt out evenly."""

    def packed(held: list[np.ndarray]) -> Batches:
        chunks = np.concatenate(held)
        chunks = chunks[np.argsort(chunks["cut"], kind="stable")]
        same = chunks["cut"][1:] == chunks["cut"][:-1]
        repeats = np.append(False, same)
        # 0: must meet another one in its block; 1: repeats, and tells its block so; 2: repeats, may go anywhere
        chunks["known"] = np.where(repeats, 2, np.append(same, False))
        block = np.where(repeats, np.arange(len(chunks)), chunks["cut"] >> 7) % blocks
        order = np.argsort(block, kind="stable")
        bounds = np.searchsorted(block[order], np.arange(blocks + 1))
        for b in np.flatnonzero(np.diff(bounds)):
            yield pa.record_batch({"block": pa.array([b], pa.int32()), "chunks": pa.array([chunks[order[bounds[b] : bounds[b + 1]]].tobytes()], pa.binary())})

    def run(batches: Batches) -> Batches:
        held, size = [], 0
        for batch in batches:
            for found in chunks_of(batch.column("row").to_numpy(), batch.column("text")):
                held.append(found)
                size += len(found)
                if size >= PACK_CHUNKS:
                    yield from packed(held)
                    held, size = [], 0
        if held:
            yield from packed(held)

    return run


def _with_equal_cuts(block: pa.Table) -> pa.Table:
    """The chunks of one block whose cut occurs again."""
    chunks = np.concatenate([np.frombuffer(x.as_py(), _CHUNK) for x in block.column("chunks")])
    home = chunks["known"] < 2
    _, inverse, counts = np.unique(chunks["cut"][home], return_inverse=True, return_counts=True)
    again = counts > 1
    again[inverse[chunks["known"][home] == 1]] = True
    keep = ~home
    keep[home] = again[inverse]
    return pa.table({name: np.ascontiguousarray(chunks[name][keep]) for name in ("cut", "digest", "row", "place", "runs")})


def _runs_at_cuts(batches: Batches) -> Batches:
    """doc_id, row, place and digest of the runs that have one of the given cuts."""
    for batch in batches:
        # A cut that one text was given is given to every text that has it.
        wanted = np.unique(batch.column("cuts").flatten().to_numpy())
        rows = batch.column("row").to_numpy()
        for text, place, cuts, words, starts in _runs(batch.column("text")):
            found = np.isin(cuts, wanted)
            text = text[found]
            digests = _run_hashes(words, LEAST_WORDS)[starts[found]].view(np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(text)), "row": rows[text],
                "place": place[found].astype(np.int32), "digest": digests,
            })


def _removed_bytes(data: bytes, places: np.ndarray, runs: np.ndarray) -> tuple[list[int], int]:
    """Where the removed bytes begin and end, in turn, and how many words they hold. White space goes with the word after it."""
    values = np.frombuffer(data, np.uint8)
    gap = (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))
    ends = np.flatnonzero(~gap & np.append(gap[1:], True)) + 1
    change = np.zeros(len(ends) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + runs + LEAST_WORDS - 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    bounds = np.concatenate([[0], ends])
    bounds[-1] = len(data)
    return bounds[edges].tolist(), int((edges[1::2] - edges[::2]).sum())


def _without(batches: Batches) -> Batches:
    """Cuts the repeated runs out of each text."""
    for batch in batches:
        texts, removed, spans = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places"), strict=True):
            cuts, words = [], 0
            if places.is_valid:
                data = text.encode()
                cuts, words = _removed_bytes(data, *(places.values.field(k).to_numpy() for k in ("place", "runs")))
                edges = [0, *cuts, len(data)]
                text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            texts.append(text)
            removed.append(words)
            spans.append([{"start": a, "end": b} for a, b in zip(cuts[::2], cuts[1::2], strict=True)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), pa.array(spans, kind)],
            names=["doc_id", "text", "removed_words", "removed"],
        )


def _compared(found: DataFrame, name: str) -> DataFrame:
    """Adds ``repeats``: whether the same digest stands earlier.

    Within a text the first one stays, so one that overlaps it is no repetition.
    """
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored, as only a join of two plain tables can split the rows of a very common digest.
    first = stored(first.where("n > 1").select("digest", "first"), name)
    repeats = F.expr(f"first IS NOT NULL AND (row <> first.row OR place >= first.place + {LEAST_WORDS})")
    return found.join(first, "digest", "left").withColumn("repeats", repeats)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes from each text the passages that an earlier document holds, or the same one further up.

    "Earlier" means a smaller ``doc_id``, null first. Returns one row per input row:
    ``doc_id``, the remaining ``text``, ``removed_words`` and ``removed`` (the
    removed byte ranges of the given text). Every passage of at least
    ``LEAST_WORDS`` words is removed, to the word; shorter ones are common turns of
    phrase. Words are compared without regard to A-Z case and white space.
    Of exact copies with so many words the first document keeps its text and the
    others are left empty; fully repeated rows are one document. Null texts stay null.
    """
    docs = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_TEXT + 1)
    packs = docs.select("row", "text").mapInArrow(_pack(blocks), "block int, chunks binary")
    chunks = packs.groupBy("block").applyInArrow(_with_equal_cuts, "cut long, digest long, row long, place int, runs int")
    chunks = stored(stored(chunks, "chunks").join(docs.select("row", "doc_id").distinct(), "row"), "placed_chunks")

    chunks = stored(_compared(chunks, "first_chunks").select("row", "place", "runs", "cut", "repeats"), "compared_chunks")

    others = chunks.where("NOT repeats")
    again = stored(others.groupBy("cut").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cut"), "cuts")
    wanted = others.join(again, "cut").groupBy("row").agg(F.collect_set("cut").alias("cuts"))
    runs = docs.join(wanted, "row").select("doc_id", "row", "text", "cuts")
    runs = stored(runs.mapInArrow(_runs_at_cuts, f"doc_id {kind}, row long, place int, digest long"), "runs_at_cuts")
    runs = _compared(runs, "first_runs").where("repeats")

    later = chunks.where("repeats").select("row", "place", "runs").unionByName(runs.select("row", "place", F.lit(1).alias("runs")))
    later = later.groupBy("row").agg(F.collect_set(F.struct("place", "runs")).alias("places"))
    result = f"doc_id {kind}, text string, removed_words long, removed array<struct<start: long, end: long>>"
    return docs.join(later, "row", "left").select("doc_id", "text", "places").mapInArrow(_without, result)
