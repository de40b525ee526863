"""A quality classifier that learns from document labels which passages matter.

A document is a bag of passages. Every passage is described by what its
characters are and by how much of it the document repeats, and encoded by a
small network. Gated attention weighs the passages, and the score is that of
their weighted mean, so that junk in one part of a long text can decide.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a passage.
PASSAGE = 64
#: Labelled documents that the classifier learns from, at most; chosen by a hash of their ids.
MAX_LABELLED = 4000
HIDDEN, GATES = 16, 8

_GROUPS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,;:?'\"()-", "!", "#", "*", "$", "%", "&",
           "|", "<>", "=+/\\~^_@[]{}`")
#: The group of each byte: one more for bytes of other letters and one for the rest.
_GROUP_OF = np.full(256, len(_GROUPS) + 1, dtype=np.int64)
_GROUP_OF[128:] = len(_GROUPS)
for _i, _group in enumerate(_GROUPS):
    _GROUP_OF[[ord(c) for c in _group]] = _i
N_GROUPS = len(_GROUPS) + 2
N_FEATURES = N_GROUPS + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage of all texts, and where each text's passages begin and end.

    An absent text or one without words is one passage of zeros.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    offsets, words = lists.offsets.to_numpy(), lists.flatten()
    n = np.diff(offsets)  # at least 1: splitting an empty text gives one empty word
    bounds = np.concatenate([[0], np.cumsum(-(-n // PASSAGE))])
    doc = np.repeat(np.arange(len(n)), n)
    passage = bounds[doc] + (np.arange(len(doc)) - offsets[doc]) // PASSAGE
    count = int(bounds[-1])

    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    # The words lie one after another in the column's own buffer.
    begins = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[begins[0] : begins[-1]] if begins[-1] else np.zeros(0, np.uint8)
    groups = np.bincount(np.repeat(passage, lengths) * N_GROUPS + _GROUP_OF[data], minlength=count * N_GROUPS)
    groups = groups.reshape(count, N_GROUPS).astype(np.float64)
    size = np.maximum(1, groups.sum(axis=1))

    # Runs of three words that the document has more than once.
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    runs = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ codes[2:]
    runs = (runs ^ runs >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + doc[2:].astype(np.uint64)
    runs = runs[doc[:-2] == doc[2:]] if len(codes) > 2 else runs[:0]
    at = np.flatnonzero(doc[:-2] == doc[2:]) if len(codes) > 2 else np.zeros(0, dtype=np.int64)
    _, inverse, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = np.bincount(passage[at], weights=times[inverse] > 1, minlength=count)
    held = np.bincount(passage, weights=lengths > 0, minlength=count)
    return np.column_stack([groups / size[:, None], repeated / PASSAGE, size / np.maximum(1, held) / 10,
                            np.log1p(held) / 4]).astype(np.float32), bounds


class GatedAttention:
    """Encoder, gated attention and classifier; ``scores`` gives each bag's chance of label 1."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"W": (N_FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, GATES), "U": (HIDDEN, GATES), "a": (GATES,),
                  "c": (HIDDEN,), "d": (1,)}
        self.p = {k: rng.normal(0, 0.3, s) if len(s) > 1 or k in "ac" else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple:
        p = self.p
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (t * g) @ p["a"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        weight = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(weight[:, None] * h, starts)
        return h, t, g, weight, z, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))

    def fit(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.02) -> GatedAttention:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x, starts = (x - self.mean) / self.scale, bounds[:-1]
        bag = np.repeat(np.arange(len(starts)), np.diff(bounds))
        p, first, second = self.p, {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}
        for step in range(1, rounds + 1):
            h, t, g, weight, z, y = self._forward(x, starts, bag)
            error = (y - labels) / len(labels)
            dz = error[:, None] * p["c"]
            dh = weight[:, None] * dz[bag]
            # Attention: each passage gains by how far its encoding is from the bag's mean, along the gradient.
            de = weight * ((h - z[bag]) * dz[bag]).sum(axis=1)
            dt, dg = de[:, None] * p["a"] * g * (1 - t * t), de[:, None] * p["a"] * t * g * (1 - g)
            dh = (dh + dt @ p["V"].T + dg @ p["U"].T) * (1 - h * h)
            grads = {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ dg, "a": (t * g).T @ de,
                     "c": z.T @ error, "d": error.sum(keepdims=True)}
            for k, grad in grads.items():
                grad = grad + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad * grad
                p[k] = p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def scores(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        bag = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        return self._forward((x - self.mean) / self.scale, bounds[:-1], bag)[-1]


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> GatedAttention | None:
    """A classifier for ``labels`` (``doc_id``, ``label`` 0 or 1) from the texts of ``docs``.

    At most ``max_labelled`` labelled rows are used, so that their passages fit
    in the driver. Rows with a null id or label are left out; without any other
    there is no classifier.
    """
    given = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = given.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                x, bounds = passage_features(rows["text"])
                bodies = [x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["label"], pa.array(bodies, pa.binary())],
                                                 ["doc_id", "label", "passages"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sorted(joined.select("doc_id", "label", "text").mapInArrow(
        bags, "doc_id long, label int, passages binary").collect())
    if not rows:
        return None
    each = [np.frombuffer(row.passages, dtype=np.float32).reshape(-1, N_FEATURES) for row in rows]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in each])])
    return GatedAttention().fit(np.concatenate(each).astype(np.float64), bounds, np.array([row.label for row in rows]))


def score_documents(docs: DataFrame, model: GatedAttention | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; 0.5 without a classifier. Null texts count as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                scores = model.scores(*passage_features(rows["text"])) if model else np.full(len(rows), 0.5)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")
