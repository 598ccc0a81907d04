"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Near words are found through an index of grams of variable length. A gram that
many words hold is extended by the next character, one that few words hold is
not; so the dictionary is small, and the list of words of almost every gram is
short. A word, marked at its start and end, has one gram at each place: the
shortest that isn't among the frequent ones. No such gram is the beginning of
another, so a gram changes only if an edit falls into its own characters.

Hence one edit can't affect two grams without a common character. Each word
looks itself up by just two such grams, the pair with the shortest lists: the
earlier one, which keeps its distance from the start if the edit comes after it,
and the later one, which keeps its distance from the end otherwise. The two
lists are merged and every candidate is verified. No near word is lost, however
frequent a gram is.

A word's form is its most frequent near word (ties: the first in code-point
order), if that occurs at least ``FREQUENT`` times as often; its root is the end
of the chain of forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.workspace import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
#: A form occurs at least this many times as often as its variant.
FREQUENT = 2
#: Grams have at most this many characters, marks included. Words of as many characters always have two grams apart.
LONGEST_GRAM = 5
#: A gram that more words than this hold is extended, unless there would be more than MOST_FREQUENT_GRAMS such grams.
SHORT_LIST = 32
MOST_FREQUENT_GRAMS = 50_000
START, END = "\x02", "\x03"


def word_runs(docs: DataFrame, least_length: int = LONGEST_GRAM) -> DataFrame:
    """``doc_id`` and ``word`` of each maximal run of letters that is long enough, with A to Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower.alias("word"))


def _frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams on more than SHORT_LIST lists, and how many. At most MOST_FREQUENT_GRAMS, at any number of words."""
    marked = F.concat(F.lit(START), "word", F.lit(END))
    starts = words.select(marked.alias("marked")).select("marked", F.explode(F.sequence(F.lit(1), F.length("marked") - 1)).alias("at"))
    lengths = F.sequence(F.lit(2), F.least(F.lit(LONGEST_GRAM), F.length("marked") - F.col("at") + 1))
    grams = starts.select("marked", "at", F.explode(lengths).alias("n")).select(F.expr("substring(marked, at, n)").alias("gram"))
    counts = stored(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "gram-counts")
    least = max(SHORT_LIST, ceil((counts.agg(F.sum("n")).first()[0] or 0) / MOST_FREQUENT_GRAMS))
    return {gram: n for gram, n in counts.where(F.col("n") > least).collect()}


def _grams(marked: str, frequent: dict[str, int]) -> list[str]:
    """The gram at each place but the last: the shortest that isn't frequent, or the longest possible."""
    found = []
    for at in range(len(marked) - 1):
        end, last = at + 2, min(at + LONGEST_GRAM, len(marked))
        while end < last and marked[at:end] in frequent:
            end += 1
        found.append(marked[at:end])
    return found


def _looked_up(grams: list[str], frequent: dict[str, int]) -> tuple[int, int]:
    """Places of two grams without a common character whose lists are shortest together."""
    best, pair = None, (0, 0)
    earlier, shortest = {}, None
    for at, gram in enumerate(grams):
        for first in earlier.pop(at, ()):
            if shortest is None or first < shortest:
                shortest = first
        cost = frequent.get(gram, 0)
        if shortest is not None and (best is None or cost + shortest[0] < best):
            best, pair = cost + shortest[0], (shortest[1], at)
        earlier.setdefault(at + len(gram), []).append((cost, at))
    return pair


def _gram_index(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """``gram`` and ``place`` (from the start, or below 0 from the end) of each word; ``sought`` if the word looks itself up there."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, places, sought = [], [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                grams = _grams(START + word + END, frequent)
                first, second = _looked_up(grams, frequent)
                n = len(grams)
                rows += [i] * (2 * n)
                found += grams + grams
                places += range(n)
                places += range(-n, 0)
                sought += [at == first for at in range(n)]
                sought += [at == second for at in range(n)]
            yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(rows, pa.int64())), pa.array(found, pa.string()), pa.array(places, pa.int32()), pa.array(sought, pa.bool_())], names=["word", "gram", "place", "sought"])

    return words.select("word").mapInArrow(index, "word string, gram string, place int, sought boolean")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of different words one edit apart. Words are distinct and have LONGEST_GRAM characters or more."""
    index = stored(_gram_index(words, _frequent_grams(words)), "gram-index")
    asking = index.where("sought").select("gram", "place", "word")
    listed = index.select("gram", "place", F.col("word").alias("near"))
    close = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    return asking.join(listed, ["gram", "place"]).where(close).select("word", "near").distinct()


def spelling_variants(runs: DataFrame, least_length: int = LONGEST_GRAM, least_count: int = 3) -> DataFrame:
    """Groups the words of ``runs`` (column ``word``, one row per occurrence).

    Words that are shorter than ``least_length`` or rarer than ``least_count``
    take no part, nor do nulls. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``; an empty table gives no rows.
    """
    if least_length < LONGEST_GRAM:
        raise ValueError(f"words need at least {LONGEST_GRAM} characters to have two grams apart")
    counted = runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    words = stored(counted, "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words).join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("top"))
    top_n = -F.col("top.col1")
    has_form = top_n >= FREQUENT * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, top_n).alias("form_n")
    )
    formed = stored(formed, "forms")
    return formed.join(_roots(formed), "word").select("word", "form", "root", "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """The end of each word's chain of forms. Counts at least double along a chain, so it has under 64 links; each round doubles the steps taken."""
    roots = formed.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        roots = stored(roots, "roots")
        further = roots.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
