"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another. Each model sees the words of a
document and the probabilities of all earlier categories. While training, those
probabilities come from models that did not see the document (out-of-fold), so
a later model learns how far to trust an earlier one on new text.

Features are the distinct lower-cased words of the whole text and their first
bytes, which inflected forms share. Models are fitted on a bounded sample of
labelled documents and keep the features that tell the classes apart best;
every document is scored, in the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.sample import among_lowest
from wordmill.llm.shingles import text_chunks, word_hashes

#: Labelled documents that the models are fitted on, at most.
TRAINING_DOCUMENTS = 4_000
#: Features that a model keeps, at most, and the z-score from which one counts.
KEPT_FEATURES = 1_024
LEAST_Z = 5.0
FOLDS = 3
HEAD_BYTES = 4
FEATURE_BITS = 22

_GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of some texts' words and word heads, and the text that each belongs to."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words, heads, first = word_hashes(data, offsets, _GAPS, HEAD_BYTES)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    both = np.concatenate([words, heads ^ np.uint64(2**64 - 1)]) >> np.uint64(64 - FEATURE_BITS)
    return both.astype(np.int64), np.concatenate([text, text])


@dataclass
class LinearModel:
    """Weights of kept features and of the earlier categories' probabilities."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def score(self, n: int, features: np.ndarray, text: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probabilities of ``n`` texts. ``earlier`` has a row per text and a column per earlier category."""
        sums = self.bias + earlier @ self.earlier
        if len(self.features):
            place = np.full(2**FEATURE_BITS, -1, np.int16)
            place[self.features] = np.arange(len(self.features))
            at = place[features]
            seen = np.unique(text[at >= 0] * len(self.features) + at[at >= 0])
            sums = sums + np.bincount(seen // len(self.features), self.weights[seen % len(self.features)], minlength=n)
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def _fit(y: np.ndarray, features: np.ndarray, text: np.ndarray, earlier: np.ndarray) -> LinearModel:
    """Logistic regression on the texts with a label (others: NaN). With one class only, a constant."""
    known = ~np.isnan(y)
    n1, n0 = int((y == 1).sum()), int((y == 0).sum())
    none = np.empty(0, np.int64)
    if not n1 or not n0:
        return LinearModel(none, none, np.zeros(earlier.shape[1]), 500.0 if n1 else -500.0)
    use = known[text]
    pairs = np.unique(features[use] * len(y) + text[use])
    feature, row = pairs // len(y), pairs % len(y)
    kinds, column = np.unique(feature, return_inverse=True)
    with_1 = np.bincount(column, y[row])
    with_any = np.bincount(column)
    share = with_any / (n0 + n1)
    z = (with_1 / n1 - (with_any - with_1) / n0) / np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n1 + 1 / n0))
    best = np.argsort(-np.abs(z), kind="stable")[:KEPT_FEATURES]
    best = np.sort(best[np.abs(z[best]) >= LEAST_Z])
    place = np.full(len(kinds), -1)
    place[best] = np.arange(len(best))
    keep = place[column] >= 0
    row, column = row[keep], place[column][keep]
    w, v, bias = np.zeros(len(best)), np.zeros(earlier.shape[1]), np.log(n1 / n0)
    steps = [[np.zeros_like(x), np.zeros_like(x)] for x in (w, v, np.zeros(1))]
    for i in range(1, 201):
        margin = bias + earlier @ v + np.bincount(row, w[column], minlength=len(y))
        error = np.where(known, 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - np.nan_to_num(y), 0) / (n0 + n1)
        slopes = (np.bincount(column, error[row], minlength=len(w)) + 1e-5 * w, earlier.T @ error + 1e-5 * v, np.array([error.sum()]))
        moves = []
        for (mean, square), g in zip(steps, slopes, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            moves.append(0.05 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-9))
        w, v, bias = w - moves[0], v - moves[1], bias - moves[2][0]
    return LinearModel(kinds[best], w, v, float(bias))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], training_documents: int = TRAINING_DOCUMENTS) -> list[LinearModel]:
    """Fits one model per category, in order.

    ``labels`` has ``doc_id`` and a 0/1 column per category; a null label is
    left out of that category's model. Where a category's sample has one value
    only, its probability is that value; without labels it is 0.
    """
    labels, order = labels.where("doc_id IS NOT NULL"), F.xxhash64("doc_id")
    low = labels.where(among_lowest(order, training_documents, F.lit(labels.count())))
    sample = low.orderBy(order, "doc_id").limit(training_documents)
    sample = sample.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories))

    def with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, offsets in text_chunks(batch.column("text")):
                features, text = _features(data, offsets)
                found += [np.unique(features[text == i]).astype(np.int32).tobytes() for i in range(len(offsets) - 1)]
            yield batch.drop_columns(["text"]).append_column("features", pa.array(found, pa.binary()))

    # The sample has at most training_documents short rows, so it may go to every task, and its features to one place.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", *categories)
    rows = rows.mapInArrow(with_features, ", ".join(f"`{c}` double" for c in categories) + ", features binary").toArrow()
    each = [np.frombuffer(x.as_py(), np.int32) for x in rows.column("features")]
    features = np.concatenate([np.empty(0, np.int32), *each])
    # A feature of one or two documents can't reach LEAST_Z by itself, and most are.
    often = np.bincount(features, minlength=2**FEATURE_BITS) > 2
    each = [x[often[x]] for x in each]
    features = np.concatenate([np.empty(0, np.int64), *each]).astype(np.int64)
    text = np.repeat(np.arange(len(each)), [len(x) for x in each])
    fold = np.arange(len(each)) % FOLDS
    earlier, models = np.empty((len(each), 0)), []
    for category in categories:
        y = rows.column(category).to_numpy().astype(float)
        models.append(_fit(y, features, text, earlier))
        if category != categories[-1]:
            unseen = np.zeros(len(y))
            for k in range(FOLDS):
                part = _fit(np.where(fold == k, np.nan, y), features, text, earlier)
                unseen[fold == k] = part.score(len(y), features, text, earlier)[fold == k]
            earlier = np.column_stack([earlier, unseen])
    return models


def _judge(texts: pa.Array, models: Sequence[LinearModel], threshold: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Each category's probability of each text, and whether the text is toxic."""
    found = []
    for data, offsets in text_chunks(texts):
        n = len(offsets) - 1
        features, text = _features(data, offsets)
        scores = np.empty((n, 0))
        for model in models:
            scores = np.column_stack([scores, model.score(n, features, text, scores)])
        found.append(np.column_stack([scores, np.bincount(text, minlength=n) > 0]))
    found = np.concatenate([np.empty((0, len(models) + 1)), *found])
    return [found[:, i] for i in range(len(models))], (found[:, -2] >= threshold) & (found[:, -1] > 0)


def toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Scores every document: ``doc_id``, each category's probability ``p_<category>``, and ``toxic``.

    ``toxic`` says whether the last category's probability reaches
    ``threshold``. A text without letters, empty or null has no features and
    is never toxic. Repeated rows are scored alike. Other columns of ``docs``
    are ignored.
    """
    models = fit_chain(docs, labels, categories)
    names = [f"p_{c}" for c in categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, toxic = _judge(batch.column("text"), models, threshold)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores), pa.array(toxic)], names=["doc_id", *names, "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, " + ", ".join(f"`{c}` double" for c in names) + ", toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """The documents that aren't toxic, all columns as given."""
    models = fit_chain(docs, labels, categories)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_judge(batch.column("text"), models, threshold)[1]))

    return docs.mapInArrow(clean, docs.schema)
