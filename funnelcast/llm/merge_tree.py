"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs, and decoding.

The leaves of the tree are the ranks of a piece's adjacent symbol pairs. Its
root names the leftmost pair of the lowest rank; merging it changes the leaves
of its two neighbours, each in logarithmic time, until no pair can be merged.
A piece of n symbols takes O(n log n), however long it is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from funnelcast.llm.word_ids import PieceEncoder, load_tokenizer, plain_letters

NONE = 1 << 62


class MergeTree:
    """The merges of one vocabulary: ``ranks`` maps a pair of ids to its rank, ``made`` a rank to the merged id."""

    def __init__(self, ranks: dict[tuple[int, int], int], made: list[int]):
        self.ranks, self.made = ranks, made

    def merge(self, symbols: list[int]) -> list[int]:
        """The ids left when no adjacent pair of ``symbols`` can be merged."""
        n = len(symbols)
        if n < 2:
            return symbols
        rank, made = self.ranks.get, self.made
        # A leaf holds rank * n + position, so that the smallest value is the leftmost pair of the lowest rank.
        size = 1 << (n - 2).bit_length()
        tree = [NONE] * size
        tree += [NONE if (r := rank(pair)) is None else r * n + i for i, pair in enumerate(zip(symbols, symbols[1:]))]
        tree += [NONE] * (2 * size - len(tree))
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int, value: int) -> None:
            i += size
            tree[i] = value
            while i > 1:
                other = tree[i ^ 1]
                if other < value:
                    value = other
                i >>= 1
                if tree[i] == value:
                    return
                tree[i] = value

        while (best := tree[1]) < NONE:
            at = best % n
            gone = after[at]
            symbols[at] = symbol = made[best // n]
            symbols[gone] = -1
            follower = after[at] = after[gone]
            if gone < n - 1:
                put(gone, NONE)
            if follower < n:
                before[follower] = at
                r = rank((symbol, symbols[follower]))
                put(at, NONE if r is None else r * n + at)
            else:
                put(at, NONE)
            previous = before[at]
            if previous >= 0:
                r = rank((symbols[previous], symbol))
                put(previous, NONE if r is None else r * n + previous)
        return [symbol for symbol in symbols if symbol >= 0]


_encoders: dict[str, PieceEncoder] = {}


def tree_encoder(path: str) -> PieceEncoder:
    """An encoder that takes normalisation, splitting and vocabulary from the tokenizer file, and merges by the tree."""
    if path not in _encoders:
        tokenizer = load_tokenizer(path)
        model = json.loads(tokenizer.to_str())["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        tree = MergeTree({(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(pairs)},
                         [vocabulary[a + b] for a, b in pairs])
        special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        parts = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else lambda text: [text]
        encoder = PieceEncoder(tokenizer, None)
        plain, shown = plain_letters(tokenizer, encoder.lowers)

        def word(text: str) -> list[int]:
            symbols = [vocabulary[c] for c in text[:-1]]
            symbols.append(vocabulary[text[-1] + suffix])
            return tree.merge(symbols)

        def ids(piece: str) -> list[int]:
            if plain(piece):
                return word(piece.translate(shown))
            found = []
            for part in parts(piece):
                if part in special:
                    found.append(special[part])
                elif part:
                    text = tokenizer.normalizer.normalize_str(part) if tokenizer.normalizer else part
                    for each, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text):
                        found += word(each)
            return found

        def encode(pieces: list[str]) -> Iterable[list[int]]:
            return map(ids, pieces)

        encoder.encode = encode
        _encoders[path] = encoder
    return _encoders[path]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row, without special tokens added.

    A null or empty text has no ids; the text of a special token is that token.
    Repeated rows come back as often as they occur; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tree_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                ids, bounds = encoder(rows["text"])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype("i4")))],
                    ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ``ids``, special tokens included.

    Rows without ids give an empty text. Ids outside the vocabulary have no
    text, as in the tokenizer's own decoding.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = load_tokenizer(tokenizer)
        joins = source.decoder is None
        names = pa.array([source.id_to_token(i) for i in range(source.get_vocab_size())]) if joins else None
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                lists = pc.fill_null(rows["ids"], pa.scalar([], rows["ids"].type))
                if joins:  # without a decoder, the tokens' own texts with a space between them
                    flat = lists.flatten()
                    tokens = names.take(pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(names))), flat,
                                                   pa.scalar(None, flat.type)))
                    texts = pc.binary_join(_without_nulls(lists, tokens), " ")
                else:
                    texts = pa.array(source.decode_batch(lists.to_pylist(), skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts.cast(pa.string())], [*rows.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("decoded", StringType())]))


def _without_nulls(lists: pa.ListArray, tokens: pa.Array) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), tokens.drop_null())
