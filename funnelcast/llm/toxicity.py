"""Scoring texts for toxicity after undoing the disguise of words.

Disguised words are read by the language model of ``noisy_text``, which is
counted over the whole corpus. The classifier sees the restored text as the set
of its words and of their beginnings, so that inflected forms of an abusive word
count like the word itself. A few abusive words decide, however long the text is:
only words and beginnings that occur much more often in toxic texts have weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.noisy_text import SPREAD, Reader, character_costs, count_characters
from funnelcast.llm.ordering import stored

#: Labelled documents that the classifier learns from, at most; chosen by a hash of their ids.
MAX_LABELLED = 20_000
#: Words and beginnings with a weight, at most.
MAX_FEATURES = 2_000
#: Least likelihood ratio (chi-squared with one degree of freedom) of a feature between toxic and other texts.
LEAST_RATIO = 8.0
#: Lengths of the beginnings that count as features.
STEMS = (4, 5, 6)
#: Tokens whose features a worker remembers before it starts over.
MAX_TOKENS = 300_000


def word_features(word: str) -> list[str]:
    """The whole word, marked by a full stop, and its beginnings."""
    return [word + ".", *(word[:n] for n in STEMS if len(word) >= n)]


class _Features(dict):
    """The features of each token, all of them or those with an index in ``chosen``."""

    def __init__(self, costs: np.ndarray, chosen: dict[str, int] | None = None):
        self.reader, self.chosen = Reader(costs), chosen

    def __missing__(self, token: str) -> tuple:
        if len(self) >= MAX_TOKENS:
            self.clear()
        found = tuple(f for word in self.reader.words_of(token) for f in word_features(word))
        if self.chosen is not None:
            found = tuple(self.chosen[f] for f in found if f in self.chosen)
        self[token] = found
        return found

    def of(self, text: str | None) -> set:
        text = SPREAD.sub(lambda match: self.reader.read(match[0]), (text or "").lower())
        return set().union(*map(self.__getitem__, set(text.split())))


@dataclass
class ToxicWords:
    """Costs of the language model, and a weight for each word or beginning of a word."""

    costs: np.ndarray
    features: dict[str, int]
    weights: np.ndarray
    bias: float


def fit_weights(bags: list[list[int]], labels: np.ndarray, n: int, rounds: int = 400, rate: float = 0.05,
                decay: float = 2e-3) -> tuple[np.ndarray, float]:
    """Non-negative weights and bias of a logistic regression over sets of ``n`` features."""
    sizes = np.array([len(bag) for bag in bags])
    doc = np.repeat(np.arange(len(bags)), sizes)
    at = np.fromiter((f for bag in bags for f in bag), np.int64, int(sizes.sum()))
    share = labels.mean()
    p = np.append(np.zeros(n), np.log((share + 1e-3) / (1 - share + 1e-3)))
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, rounds + 1):
        z = np.bincount(doc, weights=p[at], minlength=len(bags)) + p[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(bags)
        grad = np.append(np.bincount(at, weights=error[doc], minlength=n) + decay * p[:-1] / n**0.5, error.sum())
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad * grad
        p -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        np.maximum(p[:-1], 0, out=p[:-1])
    return p[:-1], float(p[-1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicWords | None:
    """A classifier for ``labels`` (``doc_id``, ``label`` 0 or 1) from the texts of ``docs``.

    The language model counts all of ``docs``. Weights come from at most
    ``max_labelled`` labelled rows. Rows with a null id or label are left out;
    without any other there is no classifier.
    """
    given = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = given.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)
    costs = character_costs(count_characters(docs))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(costs)
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200)
                found = [list(features.of(text)) for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["label"], pa.array(found, pa.list_(pa.string()))], ["label", "features"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    bags = stored(joined.mapInArrow(featured, "label int, features array<string>"), "labelled-features")
    total = bags.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not total.n:
        return None
    toxic, others = float(total.toxic), float(total.n - total.toxic)
    counts = bags.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("label").cast("double").alias("x"), F.count("*").cast("double").alias("n"))

    def part(x: Column, expected: Column) -> Column:
        return F.when(x > 0, 2 * x * F.log(x / expected)).otherwise(0.0)

    x, n = F.col("x"), F.col("n")
    rate = (toxic + 0.5) / (toxic + others + 1)
    ratio = part(x, n * rate) + part(n - x, n * (1 - rate))
    best = counts.where(x > n * rate).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO).orderBy(
        F.desc("ratio"), "feature").limit(MAX_FEATURES).collect()
    features = {row.feature: i for i, row in enumerate(best)}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[features[f] for f in bag if f in features] for bag in batch["features"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.int32()))], ["label", "features"])

    rows = sorted((row.label, sorted(row.features)) for row in bags.mapInArrow(indexed, "label int, features array<int>").collect())
    weights, bias = fit_weights([bag for _, bag in rows], np.array([label for label, _ in rows], dtype=float), len(features))
    return ToxicWords(costs, features, weights, bias)


def score_documents(docs: DataFrame, model: ToxicWords | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; 0.5 without a classifier.

    Null and empty texts have no words and get the score of a text without
    abusive ones. Whole texts are read; time grows with their length. Repeated
    rows are scored each, an empty table gives no rows, other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Features(model.costs, model.features) if model else None
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200)
                z = np.array([model.weights[list(known.of(text))].sum() + model.bias if model else 0.0
                              for text in rows["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")
