"""Token-id files: ids one after another, with Elias-Fano coded document boundaries.

A table of chunks holds the corpus in ascending document order. Each chunk has

- ``ids``: the ids of its documents in one array, two bytes each where the
  vocabulary allows it, else four (``id_bytes`` says which);
- ``ends``: where each document ends in that array, and ``doc_ids``: the
  documents' ids, both as Elias-Fano sequences of about two bits a document
  plus the logarithm of the mean gap, instead of 64-bit tables.

``select(i)`` reads one boundary without unpacking the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from funnelcast.llm.word_ids import text_encoder

CHUNK_TOKENS = 1 << 20
#: Every so many documents the position of a set bit is stored, where a select begins to look.
SAMPLE = 256
CHUNK_SCHEMA = ("part int, chunk int, start long, n_docs long, n_tokens long, n_unnamed int, first_doc long, id_bytes int, "
                "ids binary, ends binary, doc_ids binary")


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        if n == 0:
            return cls(0, 0, np.zeros(0, "u1"), np.zeros(0, "u1"), np.zeros(0, "<u4"))
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, dtype="u1")
        high[ones] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype("u1").ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low), len(self.samples)], dtype="<u4")
        return head.tobytes() + self.samples.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, n_low, n_samples = (int(x) for x in np.frombuffer(data, "<u4", 4))
        at = 16 + 4 * n_samples
        return cls(n, low_bits, np.frombuffer(data, "u1", n_low, at), np.frombuffer(data, "u1", -1, at + n_low),
                   np.frombuffer(data, "<u4", n_samples, 16))

    def select(self, i: int) -> int:
        """The value at ``i``, from at most ``SAMPLE`` set bits after a stored position."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = start // 8
        left += int(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: start % 8].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little"))
            if left < len(ones):
                break
            left -= len(ones)
            byte += 64
        high = byte * 8 + int(ones[left]) - i
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")
        low = bits[first % 8 : first % 8 + self.low_bits].astype(np.int64) @ (1 << np.arange(self.low_bits))
        return high << self.low_bits | int(low)

    def all(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        low = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return high << self.low_bits | low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every ``text`` with ``end_id`` after each document, in ascending ``doc_id`` order.

    A null or empty text gives only ``end_id``. Documents with a null id come
    first; rows that share an id follow each other in the order of their
    texts. An empty table gives no chunks. Other columns are ignored.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        width = 2 if encode.n_ids <= 1 << 16 and end_id < 1 << 16 else 4
        part, n, before, names, texts, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def chunk() -> pa.RecordBatch:
            ids, sizes = np.concatenate(texts), np.concatenate([x for x, _ in names])
            given = np.concatenate([x for _, x in names])
            known = given[~np.isnan(given.astype(float))].astype(np.int64) if given.dtype == object else given
            first = int(known[0]) if len(known) else 0
            row = [part, n, before, len(sizes), len(ids), len(given) - len(known), first, width,
                   ids.astype(f"<u{width}").tobytes(), EliasFano.of(np.cumsum(sizes)).to_bytes(),
                   EliasFano.of(known - first).to_bytes()]
            return pa.RecordBatch.from_arrays([pa.array([x]).cast(t) for x, t in zip(row, ARROW_TYPES)], ARROW_NAMES)

        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                ids, bounds = encode(rows["text"])
                ids = np.insert(ids, bounds[1:], end_id)
                texts.append(ids)
                column = rows["doc_id"]
                names.append((np.diff(bounds) + 1, column.to_numpy(zero_copy_only=False) if not column.null_count
                              else np.array(column.to_pylist(), dtype=object)))
                size += len(ids)
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    n, before, names, texts, size = n + 1, before + size, [], [], 0
        if size:
            yield chunk()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    (ordered.sortWithinPartitions("doc_id", "text").mapInArrow(chunks, CHUNK_SCHEMA)
     .write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(path))


ARROW_NAMES = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]
ARROW_TYPES = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]]
               for field in CHUNK_SCHEMA.split(", ")]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # One row for each part; where a chunk starts within its part is stored with it.
    parts = chunks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ends = EliasFano.from_bytes(row["ends"]).all()
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<u4")
                known = EliasFano.from_bytes(row["doc_ids"]).all() + row["first_doc"]
                sizes = np.diff(ends, prepend=0)
                raw = pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i4")), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["part"]), pa.int32()),
                     pa.concat_arrays([pa.nulls(row["n_unnamed"], pa.int64()), pa.array(known, pa.int64())]),
                     pa.array(row["start"] + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()), raw],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    read = chunks.select("part", "start", "n_unnamed", "first_doc", "id_bytes", "ids", "ends", "doc_ids").mapInArrow(
        documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    return read.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")
