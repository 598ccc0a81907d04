"""Mixing document sources to target weights by hash thresholds.

Every source gets a target size from its weight. A source that is larger than
its target gives a part of its documents, a smaller one repeats them: all
documents as many whole times as fit, and a part of them once more. The part
is the set of documents whose hash lies below a threshold, so it is nested (a
larger budget only adds documents), the same in every run, and found without
sorting: sizes are summed by source and hash range, the range in which the
budget runs out is summed again in finer ranges, and so on until it holds one
hash. What leaves the tasks is a few hundred sums per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.workspace import stored

HASH_BITS = 60
#: Bits that one histogram resolves.
STEP_BITS = 10


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than space, tab, LF, VT, FF and CR; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _hash() -> Column:
    """A place in the order in which documents are taken: 60 bits, never negative."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, cycle: Sequence[int], max_repeats: int) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size).

    Sources in code-point order, null last, have the weights of ``cycle``,
    repeated. Together they share the size of all sources. No target exceeds
    ``max_repeats`` times its source's size; what is cut off is shared by
    weight among the others until none is above. That makes every uncapped
    target the same multiple of its weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    whole = Window.partitionBy()
    rows = sizes.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)))
    rows = rows.withColumn("cap", F.col("source_size") * max_repeats).withColumn("budget", F.sum("source_size").over(whole))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("capped", F.col("cap") * weights <= F.col("weight") * left)
    spare = F.col("budget") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(whole), F.lit(0))
    share = F.col("weight") / F.sum(F.when(~F.col("capped"), F.col("weight"))).over(whole)
    return rows.withColumn("target", F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(spare * share)).select("source", "source_size", "target")


def _finer(rows: DataFrame, state: DataFrame, bits: int) -> DataFrame:
    """Sums the open hash range of each source in finer ranges and moves to the one in which its budget runs out."""
    state = state.withColumnRenamed("source", "_source")
    inside = rows.join(state, rows["source"].eqNullSafe(state["_source"])).where(F.shiftright("hash", HASH_BITS - bits + STEP_BITS) == F.col("range"))
    sums = inside.groupBy("source", "source_size", "target", "repeats", "rest", F.shiftright("hash", HASH_BITS - bits).alias("range")).agg(
        F.sum("size").alias("held"), F.min("hash").alias("lowest"), F.max("hash").alias("highest")
    )
    by_range = Window.partitionBy("source").orderBy("range")
    sums = sums.withColumn("below", F.sum("held").over(by_range) - F.col("held"))
    # The last range that begins within the budget.
    return (
        sums.where("below <= rest").groupBy("source", "source_size", "target", "repeats")
        .agg(F.max_by(F.struct((F.col("rest") - F.col("below")).alias("rest"), "range", "held", "lowest", "highest"), "range").alias("at"))
        .select("source", "source_size", "target", "repeats", "at.*")
    )


def plan_mix(docs: DataFrame, cycle: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How the sources of ``docs`` mix: one row per source with its size, target, whole ``repeats`` and hash ``cut``.

    A document is taken ``repeats`` times, and once more if its hash is below
    ``cut``. The sizes taken differ from the target by at most half of one
    document. Sources without words have target 0. Fully repeated rows are
    taken alike. An empty table has no sources.
    """
    rows = stored(docs.select("source", word_count(F.col("text")).alias("size"), _hash().alias("hash")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    state = source_targets(sizes, cycle, max_repeats)
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    state = state.withColumn("repeats", repeats).withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
    state = state.withColumn("range", F.lit(0).cast("long"))
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        state = stored(_finer(rows, state, bits), "mix_thresholds")
        if state.where("lowest < highest").isEmpty():
            break
        state = state.drop("held", "lowest", "highest")
    else:
        raise AssertionError("unreachable: the last ranges hold one hash each")
    last = F.when(F.col("rest") * 2 > F.col("held"), F.col("highest") + 1).otherwise(F.col("lowest"))
    return state.select("source", "source_size", "target", "repeats", last.alias("cut"))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds a struct ``_mix`` to each document: source_size, target, and how many ``copies`` the mix takes."""
    plan = plan.select(F.col("source").alias("_source"), F.struct("source_size", "target", "repeats", "cut").alias("_plan"))
    copies = F.col("_plan.repeats") + (_hash() < F.col("_plan.cut")).cast("long")
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["_source"]))
    return joined.withColumn("_mix", F.struct("_plan.source_size", "_plan.target", copies.alias("copies"))).drop("_source", "_plan")


def mixed(docs: DataFrame, cycle: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The documents of the mix with their columns; one that is taken several times is there as often."""
    # Other columns get names that can't clash with the plan's.
    used = ("doc_id", "text", "source")
    plain = docs.toDF(*(name if name in used else f"c{i}" for i, name in enumerate(docs.columns)))
    taken = with_copies(plain, plan_mix(plain, cycle, max_repeats)).where("_mix.copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int")))).select(*plain.columns).toDF(*docs.columns)


def mix_report(docs: DataFrame, cycle: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    size = word_count(F.col("text"))
    rows = with_copies(docs.select("doc_id", "text", "source"), plan_mix(docs, cycle, max_repeats))
    return rows.select("doc_id", size.alias("size"), "_mix.source_size", "_mix.target", (size * F.col("_mix.copies")).alias("taken"), "source")
