"""Packing tokenized documents into fixed windows by Karmarkar-Karp differencing.

Documents are cut into pieces of at most one window. Pieces that fill a window
are windows of their own. The rest of a block of documents is dealt to as many
windows as its tokens need: the two partial partitions with the largest
imbalance are merged again and again, the fullest window of one with the
emptiest of the other, which leaves near-equal windows. Where one of them would
exceed its capacity, the block gets one more window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.word_ids import text_encoder

#: Windows that are filled together; more take longer and leave less room.
BLOCK_WINDOWS = 64
#: Share of a block's room that is left free, so that near-equal windows stay below capacity.
SLACK = 1 / 64
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Deal items to ``k`` groups of near-equal total size; each group lists its items' indexes.

    A partial partition lists only the groups that hold items, fullest first, as
    (size above its emptiest group, items); items are a chain of merged pairs.
    """
    if k == 1:
        return [list(range(len(sizes)))]
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # The fullest groups of one meet the emptiest of the other; while there is room, these hold nothing.
        shared = max(0, len(a) + len(b) - k)
        groups = a[: len(a) - shared] + b[: len(b) - shared]
        groups += [(x + y, (in_x, in_y)) for (x, in_x), (y, in_y) in zip(a[len(a) - shared :], reversed(b[len(b) - shared :]))]
        groups.sort(key=itemgetter(0), reverse=True)
        if len(groups) == k and (least := groups[-1][0]):
            groups = [(size - least, items) for size, items in groups]
        heapq.heappush(heap, (-groups[0][0], order, groups))
        order += 1
    found = []
    for _, items in heap[0][2] if heap else []:
        stack, members = [items], []
        while stack:
            item = stack.pop()
            if isinstance(item, tuple):
                stack.extend(item)
            else:
                members.append(item)
        found.append(members)
    return found + [[] for _ in range(k - len(found))]


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows, from the number that the total needs upwards, that hold all pieces near-equally."""
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = difference(sizes, k)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return [group for group in groups if group]
        k += 1


class _Packer:
    """Collects the pieces of one partition and deals them out block by block."""

    def __init__(self, capacity: int, part: int):
        self.capacity, self.next_id = capacity, part << 33
        self.room = int(BLOCK_WINDOWS * capacity * (1 - SLACK))
        self.pieces: list[tuple] = []
        self.held = 0

    def window(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids.tobytes()
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            yield from self.window([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        while full < len(ids):
            piece = ids[full : full + self.room - self.held]
            self.pieces.append((doc_id, full, piece, len(ids)))
            self.held += len(piece)
            full += len(piece)
            if self.held == self.room:
                yield from self.deal()

    def deal(self) -> Iterator[tuple]:
        for group in fill_windows([len(piece[2]) for piece in self.pieces], self.capacity):
            yield from self.window([self.pieces[i] for i in group])
        self.pieces, self.held = [], 0

    def finish(self) -> Iterator[tuple]:
        """Deal out what is left. What would start a nearly empty window goes to windows of a power of two."""
        whole = self.held // self.capacity
        over = self.held - int(whole * self.capacity * (1 - SLACK))
        size = self.capacity // 2
        while over > 0 and self.pieces:
            if size <= over or size == 1 or size < self.capacity // 64:
                over -= size
                yield from self.window(self.take(size))
            else:
                size //= 2
        if self.pieces:
            yield from self.deal()

    def take(self, size: int) -> list[tuple]:
        """Remove ``size`` tokens, or all there are, from the last pieces."""
        taken = []
        while size and self.pieces:
            doc_id, start, ids, doc_tokens = self.pieces.pop()
            cut = max(0, len(ids) - size)
            taken.append((doc_id, start + cut, ids[cut:], doc_tokens))
            if cut:
                self.pieces.append((doc_id, start, ids[:cut], doc_tokens))
            size -= len(ids) - cut
            self.held -= len(ids) - cut
        return taken


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pieces of every document with their place in windows of at most ``capacity`` tokens.

    Each document is its text's ids and ``end_id``; a null or empty text is
    only ``end_id``. A row says which tokens of the document it holds (``start``,
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers) and where
    they lie (``sequence_id``, ``offset``). Repeated rows are packed as often as
    they occur; an empty table has no pieces; other columns are ignored.

    Every partition is packed on its own, in one pass without a shuffle, so a
    lost task can be repeated alone.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = text_encoder(tokenizer), _Packer(capacity, TaskContext.get().partitionId())

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, pa.binary() if i == 6 else pa.int64()) for i, column in enumerate(zip(*rows))],
                [field.split()[0] for field in PIECE_SCHEMA.split(", ")])

        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                ids, bounds = encode(rows["text"])
                each = np.split(np.insert(ids, bounds[1:], end_id), (bounds[1:] + np.arange(1, len(bounds)))[:-1])
                if done := [piece for doc_id, own in zip(rows["doc_id"].to_pylist(), each)
                            for piece in packer.add(doc_id, own)]:
                    yield out(done)
        if done := list(packer.finish()):
            yield out(done)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECE_SCHEMA)
