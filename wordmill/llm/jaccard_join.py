"""Near-duplicate documents: an exact Jaccard join on word shingles, and the groups its links form.

The join is a sparse matrix product. Rows of the incidence matrix are distinct
shingle sets, columns are shingles; the product of the matrix with its
transpose counts the shingles that two sets share. Three size-derived bounds
keep it sparse without losing a pair:

* Two sets of sizes a and b with similarity t share at least
  ``t / (1 + t) * (a + b)`` shingles, so their sizes are within a factor t.
* With any fixed order of all shingles, such sets already meet among each
  one's first ``n - ceil(t * n) + 1`` shingles. Only these columns are
  multiplied. Shingles of very many documents come last in the order.
* A pair whose count over these columns cannot reach the required overlap,
  even if all remaining shingles agree, is discarded before verification. Those
  of a set's first shingles that are not among any other set's first ones don't
  agree either, except for as many as a larger set can hold further back.

The incidence entries travel in blocks of the hash range, as packed arrays.
An entry whose shingle repeats inside one task is known to be shared and is
dealt out evenly, so a block never gathers the entries of a frequent shingle.

A large group of near copies would link every pair of its members. The product
is therefore taken twice: first only against each column's most ordinary set, the
one with the fewest shingles of its own, which joins such a group around its
original, then between sets that are still in different components. Similar sets
of nearly the same size meet in many columns, so the second product leaves out
those where too few others follow: with columns in order of their number of sets,
a similar pair already meets in an earlier, rarer one. Every link between components is found, so components are exact.

Most pairs that meet are not similar. Each set has a short row of marks, from which follows
a number of shingles in which two sets differ at least. Only the pairs that it leaves have their whole sets compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.shingles import shingle_sets
from wordmill.operators.graph import connected_components
from wordmill.workspace import stored

#: Entries gathered in a task before they are packed, and aimed at in a block. Packing takes about 100 bytes for each.
PACK_ENTRIES = 500_000
#: Up to so many keys go to every task instead of moving all texts to the keys.
SENT_KEYS = 1_000_000
#: A shingle that this share of all documents has is moved to the end of the order.
FREQUENT_SHARE = 0.001

Batches = Iterator[pa.RecordBatch]


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit digest of a whole set."""
    import xxhash

    return xxhash.xxh64_intdigest(shingles.tobytes()) - 2**63


def set_marks(shingles: np.ndarray) -> bytes:
    """One bit for each of two to four times as many places as the set has shingles: whether an odd number of them falls there."""
    places = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    at = (shingles & np.uint64(places - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=places) & 1 != 0).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """How many shingles at least are in one of two sets only, by their marks: each changes one bit."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(y) > len(x):
        # With half as many places, a place and the one half the row further on become one.
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.count_nonzero(np.unpackbits(x ^ y)))


_FACTS = pa.schema([("row", pa.int64()), ("set_id", pa.int64()), ("n", pa.int64()), ("marks", pa.binary()), ("shingle", pa.int64())])


def _facts(width: int, share: float) -> Callable[[Batches], Batches]:
    """Per document its set's digest, size and marks; besides, shingles that many documents of this task have."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= max(3, share * len(sets))
        none = pa.nulls(int(often.sum()), pa.int64())
        return pa.record_batch([none, none, pa.array(counts[often], pa.int64()), pa.nulls(len(none), pa.binary()), pa.array(values[often].view(np.int64))], schema=_FACTS)

    def run(batches: Batches) -> Batches:
        held, size = [], 0
        for batch in batches:
            sizes, ids, marks = [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                ids.append(_set_id(s) if len(s) else None)
                marks.append(set_marks(s) if len(s) else None)
                if len(s):
                    held.append(s)
                    size += len(s)
                if size >= 2 * PACK_ENTRIES:
                    yield counted(held)
                    held, size = [], 0
            columns = [batch.column("row"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.nulls(len(ids), pa.int64())]
            yield pa.record_batch(columns, schema=_FACTS)
        if held:
            yield counted(held)

    return run


def _prefix(shingles: np.ndarray, frequent: np.ndarray, rank: np.ndarray, t: Fraction) -> np.ndarray:
    """The first shingles of a set: rare ones by hash, then frequent ones by ``rank``."""
    length = len(shingles) + 1 - -(-t.numerator * len(shingles) // t.denominator)
    if not len(frequent):
        return shingles[:length]
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    order = np.where(frequent[at] == shingles, rank[at], 0)
    return shingles[np.argsort(order, kind="stable")[:length]]


_PACK = pa.schema([("block", pa.int32()), ("shingles", pa.binary()), ("sets", pa.binary()), ("sizes", pa.binary()), ("known", pa.binary())])


def _pack(width: int, t: Fraction, frequent: np.ndarray, rank: np.ndarray, blocks: int) -> Callable[[Batches], Batches]:
    """Entries of the incidence matrix as packed arrays, one row per block and about ``PACK_ENTRIES`` entries."""

    def packed(held: list[tuple[np.ndarray, int, int]]) -> Batches:
        h = np.concatenate([p for p, _, _ in held])
        lengths = [len(p) for p, _, _ in held]
        sets = np.repeat(np.array([s for _, s, _ in held], np.int64), lengths)
        sizes = np.repeat(np.array([n for _, _, n in held], np.int32), lengths)
        order = np.argsort(h, kind="stable")
        h, sets, sizes = h[order], sets[order], sizes[order]
        repeats = np.concatenate([[False], h[1:] == h[:-1]])
        # 0: must meet another one in its block; 1: shared, and marks its shingle there; 2: shared, may go anywhere
        known = np.where(repeats, 2, np.concatenate([repeats[1:], [False]]).astype(int)).astype(np.uint8)
        block = np.where(known == 2, np.arange(len(h), dtype=np.uint64), h >> np.uint64(7)) % np.uint64(blocks)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[b] : cuts[b + 1]]
            arrays = [pa.array([x[rows].tobytes()], pa.binary()) for x in (h, sets, sizes, known)]
            yield pa.record_batch([pa.array([b], pa.int32()), *arrays], schema=_PACK)

    def run(batches: Batches) -> Batches:
        held, size, seen = [], 0, set()
        for batch in batches:
            for s in shingle_sets(batch.column("text"), width):
                if not len(s) or (key := _set_id(s)) in seen:
                    continue
                seen.add(key)
                held.append((_prefix(s, frequent, rank, t), key, len(s)))
                size += len(held[-1][0])
                if size >= PACK_ENTRIES:
                    yield from packed(held)
                    held, size = [], 0
        if held:
            yield from packed(held)

    return run


def _shared_entries(block: pa.Table) -> pa.Table:
    """The entries of one block whose shingle more than one set has."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in block.column(name)])
    h, sets, sizes, known = read("shingles", np.uint64), read("sets", np.int64), read("sizes", np.int32), read("known", np.uint8)
    home = known < 2
    values, inverse, counts = np.unique(h[home], return_inverse=True, return_counts=True)
    shared = counts > 1
    shared[inverse[known[home] == 1]] = True
    keep = ~home
    keep[home] = shared[inverse]
    return pa.table({"shingle": h[keep].view(np.int64), "set_id": sets[keep], "n": sizes[keep].astype(np.int64)})


def _sets_of(width: int) -> Callable[[Batches], Batches]:
    schema = pa.schema([("set_id", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Batches) -> Batches:
        for batch in batches:
            found = [(_set_id(s), s.tobytes()) for s in shingle_sets(batch.column("text"), width) if len(s)]
            yield pa.record_batch([pa.array([k for k, _ in found], pa.int64()), pa.array([b for _, b in found], pa.binary())], schema=schema)

    return run


def _may_be_similar(batches: Batches) -> Batches:
    """The pairs whose sets may differ in so few shingles as they must."""
    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in ("x", "y", "most_apart")), strict=True)
        keep = [least_difference(x, y) <= most_apart for x, y, most_apart in rows]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(t: Fraction) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(t.denominator * common >= t.numerator * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _needed(t: Fraction, na: Column, nb: Column) -> Column:
    """How many shingles sets of these sizes must share: t / (1 + t) of both sizes, rounded up."""
    whole = t.numerator + t.denominator
    total = (na + nb) * t.numerator + whole - 1
    return ((total - total % whole) / whole).cast("long")


def _can_share_enough(t: Fraction) -> Column:
    """Whether the sets x and y may share as many shingles as they must, going by each one's ``most``.

    What ``most`` leaves out of a set may still stand behind the first shingles of
    its partner. Behind them a larger partner has room for more than the set
    itself has there, and by no more than that the two can share over ``most``.
    """
    behind = lambda s: F.expr(f"({t.numerator} * {s}.n + {t.denominator - 1}) div {t.denominator}")
    x = F.col("x.most") + F.greatest(F.lit(0), behind("y") - behind("x"))
    y = F.col("y.most") + F.greatest(F.lit(0), behind("x") - behind("y"))
    return F.least(x, y) >= _needed(t, F.col("x.n"), F.col("y.n"))


def _least_columns(t: Fraction) -> Column:
    """In how many columns the sets x and y meet at least if they are similar, as all shingles behind the first ones may agree."""
    behind = F.expr(f"({t.numerator} * greatest(x.n, y.n) + {t.denominator - 1}) div {t.denominator} - 1")
    return F.greatest(F.lit(1), _needed(t, F.col("x.n"), F.col("y.n")) - behind)


def _sizes_fit(t: Fraction) -> Column:
    return F.least("x.n", "y.n") * t.denominator >= F.greatest("x.n", "y.n") * t.numerator


def _possible(met: DataFrame, t: Fraction) -> DataFrame:
    """Pairs that may still be similar, with the number of columns they met in, from one row per pair and column.

    The sets x and y are structs: set_id, n (size), and most (its shingles without those of
    its first ones that are not among any other set's first ones).
    """
    met = met.where(_sizes_fit(t) & _can_share_enough(t))
    return met.groupBy("x", "y").agg(F.count(F.lit(1)).alias("met")).where(F.col("met") >= _least_columns(t))


def _ids() -> list[Column]:
    """The pair's ids a and b, the smaller first."""
    return [F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")]


def _verified(pairs: DataFrame, docs: DataFrame, rows: DataFrame, width: int, t: Fraction) -> DataFrame:
    """The pairs of set ids whose whole sets reach the similarity. ``rows`` has a row, the size and the marks of each set."""
    for end, marks in (("a", "x"), ("b", "y")):
        pairs = pairs.join(rows.select(F.col("set_id").alias(end), F.col("n").alias(f"n{end}"), F.col("marks").alias(marks)), end)
    most_apart = F.col("na") + F.col("nb") - 2 * _needed(t, F.col("na"), F.col("nb"))
    pairs = pairs.select("a", "b", "x", "y", most_apart.alias("most_apart")).mapInArrow(_may_be_similar, "a long, b long")
    pairs = stored(pairs, "candidate_pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    wanted = stored(rows.join(wanted, "set_id").select("row"), "candidate_rows")
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_KEYS else wanted
    texts = docs.join(wanted, "row").select("text")
    sets = texts.mapInArrow(_sets_of(width), "set_id long, shingles binary")
    sets = stored(sets.groupBy("set_id").agg(F.first("shingles").alias("shingles")), "candidate_sets")
    full = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
    full = full.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    return stored(full.select("a", "b", "x", "y").mapInArrow(_similar(t), "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: str = "0.75", frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Groups the documents that chains of similar documents connect.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents link when the Jaccard similarity of their sets of distinct
    ``width``-word shingles is at least ``similarity``. Returns one row per
    input row: ``doc_id``, ``n_shingles`` (the size of its set), ``set_id``
    (equal for equal sets; null without words) and ``component_id`` (the least
    ``doc_id`` that links reach, itself included). A null or blank text links
    with nothing. Repeated rows are returned as often as they occur. An empty
    table gives an empty result.
    """
    t = Fraction(similarity)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", _row_key())
    ids = docs.select("doc_id", "row")
    facts = stored(docs.select("row", "text").mapInArrow(_facts(width, frequent_share), "row long, set_id long, n long, marks binary, shingle long"), "shingle_facts")
    doc_facts = facts.where("row IS NOT NULL").select("row", "set_id", "n", "marks")
    totals = doc_facts.agg(F.count("set_id").alias("docs"), F.sum("n").alias("entries")).first()
    # At most (mean set size / frequent_share) shingles, whatever the number of documents.
    often = (
        facts.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= max(10, frequent_share * totals["docs"])).toPandas().sort_values(["n", "shingle"])
    )
    frequent = often["shingle"].to_numpy(np.int64).view(np.uint64)
    by_hash = np.argsort(frequent)
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int((totals["entries"] or 0) * (1 - t) / PACK_ENTRIES) + 1)
    packs = docs.select("text").mapInArrow(_pack(width, t, frequent[by_hash], by_hash + 1, blocks), "block int, shingles binary, sets binary, sizes binary, known binary")
    entries = packs.groupBy("block").applyInArrow(_shared_entries, "shingle long, set_id long, n long")
    of_set, one_row = Window.partitionBy("set_id"), F.lit(1)
    behind = F.expr(f"({t.numerator} * n + {t.denominator - 1}) div {t.denominator} - 1")
    # A set's entries come together once, for the removal of repeated ones and for their number.
    entries = stored(entries.repartition("set_id").distinct().withColumn("most", behind + F.count(one_row).over(of_set)), "entries")

    rows = doc_facts.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("row").alias("row"), F.first("n").alias("n"), F.first("marks").alias("marks"))
    rows = stored(rows, "sets")
    own = (-F.col("most") / F.col("n")).alias("own")
    first = entries.groupBy("shingle").agg(F.min(F.struct(own, "set_id", "n", "most")).alias("y"))
    one = F.struct("set_id", "n", "most")
    met = _possible(entries.select("shingle", one.alias("x")).join(first, "shingle").where("x.set_id <> y.set_id"), t)
    # The most ordinary and the most similar partner are enough here.
    met = met.groupBy("x").agg(F.array(F.min("y"), F.max_by("y", "met")).alias("y")).select("x", F.explode("y").alias("y"))
    links = _verified(met.select(*_ids()).distinct(), docs, rows, width, t)
    joined = connected_components(links)

    entries = entries.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = entries.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("m")).groupBy("shingle")
    mixed = mixed.agg(F.max(F.struct("m", "component")).alias("main"), F.count(one_row).alias("parts"), F.sum("m").alias("held")).where("parts > 1")
    entries = entries.join(mixed.select("shingle", F.col("main.component").alias("main"), "held"), "shingle")
    following = F.count(one_row).over(of_set) - F.row_number().over(of_set.orderBy("held", "shingle"))
    entries = stored(entries.withColumn("following", following).drop("held"), "mixed_entries")
    one = F.struct("set_id", "n", "most", "following")
    # Of a column's main component, no two members meet again.
    x = entries.where("component <> main").select("shingle", one.alias("x"), F.col("component").alias("cx"))
    y = entries.select("shingle", one.alias("y"), F.col("component").alias("cy"), (F.col("component") == F.col("main")).alias("in_main"))
    apart = (F.col("cx") != F.col("cy")) & (F.col("in_main") | (F.col("x.set_id") < F.col("y.set_id")))
    enough_follow = F.least("x.following", "y.following") + 1 >= _least_columns(t)
    met = x.join(y, (x["shingle"] == y["shingle"]) & apart & _sizes_fit(t) & enough_follow & _can_share_enough(t))
    met = met.select(*_ids()).distinct()
    links = stored(links.unionByName(_verified(met, docs, rows, width, t)), "all_links")

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    placed = ids.join(doc_facts.groupBy("row").agg(F.first("set_id").alias("set_id"), F.first("n").alias("n_shingles")), "row")
    placed = stored(placed.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "placed")
    least = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("_least"))
    return placed.join(least, "component", "left").select("doc_id", "n_shingles", "set_id", F.coalesce("_least", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, width: int = 5, similarity: str = "0.75") -> DataFrame:
    """The documents whose id is the least of their group of near duplicates, all columns as given.

    Repeated rows of one document stay repeated; rows with a null ``doc_id``
    stay, as nothing can stand for them.
    """
    groups = near_duplicate_groups(docs, width, similarity)
    dropped = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
