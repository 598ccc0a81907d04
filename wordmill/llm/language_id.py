"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one binary classifier over hashed
letter n-grams predicts each bit. A text's language is the one whose codeword
costs least, where a wrong bit costs more the surer its classifier is and the
better it was in training. Codewords differ in many bits, so a few wrong ones
don't change the answer; where the second-best codeword costs almost as little,
the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.sample import among_lowest
from wordmill.llm.shingles import mix, text_chunks
from wordmill.workspace import stored

#: Documents that each language is learned from, at most.
DOCUMENTS_PER_LANGUAGE = 600
BUCKET_BITS = 12
GRAM_BYTES = (1, 2, 3, 4)
#: A text is ambiguous if the best language is less likely than this.
CLEAR = 0.7
UNKNOWN = "und"

_FOLD = np.array([0x20 if b < 128 and not chr(b).isalpha() else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def codewords(n: int) -> np.ndarray:
    """One row of -1/+1 per language. Up to 6 languages have every useful bit, more have random ones, well apart."""
    if n <= 6:
        bits = np.array([[(k >> i) & 1 for k in range(1, 2 ** (n - 1))] for i in range(n)]).reshape(n, -1)
        return bits * 2 - 1
    width = 15 * int(np.ceil(np.log2(n)))
    trials = (np.random.default_rng(seed).integers(0, 2, (n, width)) * 2 - 1 for seed in range(50))
    return max(trials, key=lambda code: -np.abs(code @ code.T - width * np.eye(n)).max())


def _profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's share of n-grams by bucket, scaled to length 1; zeros for a text without letters."""
    for data, offsets in text_chunks(texts):
        letters = _FOLD[data]
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        codes, owners = [], []
        for n in GRAM_BYTES:
            size = max(0, len(letters) - n + 1)
            gram = np.full(size, n, np.uint64)
            for j in range(n):
                gram = gram * np.uint64(256) + letters[j : j + size]
            # Inside one text, and not just white space.
            keep = (text[:size] == text[n - 1 :]) & ((letters[:size] != 0x20) | (letters[n - 1 :] != 0x20))
            codes.append(mix(gram[keep]) >> np.uint64(64 - BUCKET_BITS))
            owners.append(text[:size][keep])
        codes, owners = np.concatenate(codes).astype(np.int64), np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(len(offsets)))
        codes = codes[order]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            counts = np.sqrt(np.bincount(codes[a:b], minlength=2**BUCKET_BITS)).astype(np.float32)
            yield counts / max(1.0, float(np.linalg.norm(counts)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the likelihood of each profile's best language."""
        margins = profiles @ self.weights + self.bias
        cost = np.stack([(np.logaddexp(0, -code * margins) * self.trust).sum(axis=1) for code in self.codes], axis=1)
        likely = np.exp(cost.min(axis=1, keepdims=True) - cost)
        return cost.argmin(axis=1), 1 / likely.sum(axis=1)


def learn(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fits the bits' classifiers on at most ``per_language`` documents of each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a language or
    letters teach nothing.
    """
    docs = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    slim = stored(docs.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")), "labelled")
    # One row per language, each of which has its own codeword in the model.
    sizes = F.broadcast(slim.groupBy("lang").agg(F.count(F.lit(1)).alias("size")))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    low = slim.join(sizes, "lang").where(among_lowest(F.col("hash"), per_language, F.col("size")))
    chosen = low.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language).select("doc_id").distinct()

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"lang": batch.column("lang"), "profile": pa.array([p.tobytes() for p in _profiles(batch.column("text"))], pa.binary())})

    # per_language rows for each language: few enough for every task, and for one place.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", "lang").mapInArrow(profiled, "lang string, profile binary").toArrow()
    names = np.array(rows.column("lang").to_pylist(), object)
    languages = sorted(set(names))
    codes = codewords(len(languages)) if languages else np.empty((0, 0))
    x = np.frombuffer(b"".join(rows.column("profile").to_pylist()), np.float32).reshape(len(names), 2**BUCKET_BITS)
    if codes.shape[1] == 0:
        return LanguageModel(languages, codes, np.zeros((2**BUCKET_BITS, 0), np.float32), np.zeros(0), np.zeros(0))
    y = codes[np.searchsorted(languages, names)].astype(np.float32)
    weights, bias = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(150):
        slope = -y / (1 + np.exp(np.clip(y * (x @ weights + bias), -60, 60))) / len(y)
        speed = 0.9 * speed - 4 * (x.T @ slope + 1e-5 * weights)
        bias_speed = 0.9 * bias_speed - 4 * slope.sum(axis=0)
        weights, bias = weights + speed, bias + bias_speed
    right = ((x @ weights + bias) * y > 0).mean(axis=0)
    return LanguageModel(languages, codes, weights, bias, np.maximum(0.0, 2 * right - 1))


def identify_languages(docs: DataFrame, learn_from: Column, per_language: int = DOCUMENTS_PER_LANGUAGE) -> DataFrame:
    """Predicts the language of every whole text: doc_id, lang_pred, score, ambiguous.

    Learns from the rows for which ``learn_from`` holds. A null text, or one
    without letters, is ``und`` with score 0, as is every text if nothing could
    be learned. ``score`` is the likelihood of the chosen language.
    """
    model = learn(docs.where(learn_from), per_language)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(lettered), int), np.zeros(len(lettered))
            if model.languages:
                for i, profile in enumerate(_profiles(batch.column("text"))):
                    (best[i],), (score[i],) = model.decode(profile[None])
            known = lettered & bool(model.languages)
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            score = np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(known & (score < CLEAR))],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
