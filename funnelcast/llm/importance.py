"""Drawing documents that resemble a target text collection, by importance weights.

The runs of words of corpus and target are counted in hashed buckets. A bucket
that is more frequent in the target has a positive gain, and a document's weight
is the sum of its gains. Random noise of a fixed seed turns the highest weights
into a weighted sample without replacement.

The k-th highest score is found without sorting all documents: random rows serve
as pivots, one pass counts the rows before, at and after each of them, and the
search goes on between the two pivots next to the k-th row. Only the documents
up to that row are sorted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.ordering import numbered, stored

BUCKETS = 10_000
#: Pivots counted in one pass.
PIVOTS = 32
#: Words whose bucket a worker remembers before it starts over.
MAX_WORDS = 500_000
#: Lower-cases A-Z; everything else but digits, letters and non-ASCII bytes separates words.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class _Buckets(dict):
    def __missing__(self, feature: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        bucket = self[feature] = crc32(feature) % BUCKETS
        return bucket


def _features(text: bytes | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and its runs of 1 to ``longest`` words."""
    words = (text or b"").translate(_TABLE).split()
    runs = words
    for n in range(2, longest + 1):
        runs = runs + [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len(words), runs


def _text_bytes(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    for at in range(0, len(batch), 1000):
        rows = batch.slice(at, 1000)
        yield rows, rows["text"].cast(pa.large_binary()).to_pylist()


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = _Buckets(), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, each in _text_bytes(batch):
                for text in each:
                    runs = _features(text, longest)[1]
                    counts += np.bincount(np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs)), minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    # At most one row per bucket reaches the driver.
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (sum of its features' gains) of every row."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            for rows, each in _text_bytes(batch):
                found = []
                for text in each:
                    n_words, runs = _features(text, longest)
                    at = np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs))
                    found.append((n_words, len(runs), int(gains[at].sum())))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*found))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long")


def kth_key(rows: DataFrame, k: int, seed: int = 0) -> tuple | None:
    """The ``k``-th smallest value (from 1) of the struct column ``key`` of ``rows``; none if there are fewer rows.

    Each round takes random rows between the present bounds as pivots and
    counts exactly how many rows lie before and at each. The rows in between
    shrink to about a thirtieth, and a round of few rows has them all as pivots.
    """
    fields = rows.schema["key"].dataType.fieldNames()

    def literal(key: tuple):
        return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(fields, key)])

    within, before = F.lit(True), 0
    while True:
        inside = rows.where(within)
        pivots = sorted({tuple(row.key) for row in inside.orderBy(F.rand(seed)).select("key").limit(PIVOTS).collect()})
        if not pivots:
            return None
        counts = inside.agg(*[F.count_if(F.col("key") < literal(p)) for p in pivots],
                            *[F.count_if(F.col("key") == literal(p)) for p in pivots]).first()
        less, equal = counts[: len(pivots)], counts[len(pivots) :]
        below = above = None
        for pivot, n_less, n_equal in zip(pivots, less, equal):
            if before + n_less >= k:
                above = pivot
                break
            if before + n_less + n_equal >= k:
                return pivot
            below = pivot, n_less + n_equal
        if below:
            within &= F.col("key") > literal(below[0])
            before += below[1]
        if above:
            within &= F.col("key") < literal(above)
        seed += 1


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             seed: int = 2024) -> DataFrame:
    """Every row of ``docs`` with its ``weight`` and ``score``, and ``rank`` (from 1) where it is drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn (rounded down): those with the highest scores, and of equal scores
    those with the smaller ``doc_id``. Null and empty texts have no words and
    weigh 0. Repeated rows count as often as they occur and can be drawn each. A
    null ``doc_id`` comes before all others. Whole texts are read, however long.
    An empty table gives no rows. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise), "importance-scores")

    key = F.struct((-F.col("score")).alias("score"), F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"),
                   "n_features")
    keyed = scored.withColumn("key", key)
    eligible = keyed.where(F.col("n_words") >= min_words)
    k = eligible.count() * percent // 100
    last = kth_key(eligible.select("key"), k) if k else None
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    drawn = (F.col("n_words") >= min_words) & (F.col("key") <= F.struct(*[F.lit(v).cast("long") for v in last]))
    winners = numbered(keyed.where(drawn), ["key"], [])
    # Equal rows can share the last place; only as many as fit are drawn.
    ranked = winners.withColumn("rank", F.when(F.col("place") < k, F.col("place") + 1))
    columns = [*scored.columns, "rank"]
    return keyed.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(columns).unionByName(ranked.select(columns))
