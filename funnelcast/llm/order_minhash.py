"""Near duplicates by Order MinHash sketches and banded alignment.

A document's k-mers are its runs of five words, each labelled with how often it
occurred before, so that repeats count. A sketch takes the two k-mers that come
first in a random order of all k-mers and keeps them in the order of the text:
two documents share it with a chance that grows with their edit similarity, not
only with the words they have in common. Documents that share a sketch lie in
one bucket. They are compared by aligning their words within a band around the
diagonal, and linked where enough words stay in place. Each document is first
compared with one other: the one that most often is the first or last of its
buckets. Copies of one text so come into one class with one comparison each. Then
all pairs of a bucket are looked at that are not in one class yet, and aligned
unless their word counts differ too much for a link.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from funnelcast.llm.key_filter import likely_with, without
from funnelcast.session import fresh_path

K = 5
#: At a similarity of 0.8, two long texts share one sketch in 25.
SKETCHES = 100
#: K-mers in a sketch.
ELL = 2
SIMILARITY = 0.8
#: Texts of up to so many words also meet by each run of ``SHORT_K`` words.
SHORT, SHORT_K = 64, 3
#: Words are counted in so many bins by their hash: few where documents of a bucket meet, as each
#: lies in many buckets, and more where one meets a whole class.
BINS, FINE_BINS = 256, 4096
#: Documents in a part of a large bucket or class.
PART = 2000
#: Sketched documents in one batch of rows.
SKETCHED_ROWS = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(7).integers(1 << 62, size=SKETCHES, dtype=np.uint64) * np.uint64(4) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return (x ^ (x >> np.uint64(32))) * _MIX


def _runs(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words, or of the whole text if it is shorter."""
    n = max(1, len(words) - k + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(min(k, len(words))):
        runs = _mixed(runs + words[i : i + n])
    return runs


def labelled_kmers(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's k-mers from its words' hashes; the n-th occurrence of one differs from the first."""
    kmers = _runs(words, K)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not first.all():
        at = np.arange(len(kmers))
        occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
        repeats = ~first
        kmers[order[repeats]] = _mixed(ranked[repeats] + occurrence[repeats].astype(np.uint64) * _MIX)
    return kmers


def order_sketches(words: np.ndarray) -> np.ndarray:
    """``SKETCHES`` signed 64-bit keys of a text that has words."""
    kmers = labelled_kmers(words)
    places = kmers[None, :] * _ODD[:, None]
    if len(kmers) > ELL:
        chosen = np.empty((SKETCHES, ELL), dtype=np.int64)
        for i in range(ELL):
            chosen[:, i] = places.argmin(axis=1)
            places[np.arange(SKETCHES), chosen[:, i]] = np.iinfo(np.uint64).max
        chosen.sort(axis=1)
    else:
        chosen = np.tile(np.arange(len(kmers)), (SKETCHES, 1))
    keys = _ODD.copy()
    for column in chosen.T:
        keys = _mixed(keys + kmers[column])
    return keys.view(np.int64)


def short_keys(words: np.ndarray) -> np.ndarray:
    """Keys of a short text, one of which it shares with every similar short text.

    Of ``n`` words, at least ``n - n // 5`` stay in place, in at most
    ``n // 5 + 1`` runs. One of these has three words or more; in texts of five
    words, two.
    """
    if len(words) > SHORT:
        return np.empty(0, dtype=np.int64)
    runs = _runs(words, SHORT_K)
    return (np.concatenate([runs, _runs(words, 2)]) if len(words) <= 5 else runs).view(np.int64)


def binned(words: np.ndarray, bins: int) -> bytes:
    """How many words fall in each of ``bins`` bins, one byte a bin; 255 stands for all larger counts."""
    return np.minimum(np.bincount((words % np.uint64(bins)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def within_distance(a: list[str], b: list[str], most: int) -> bool:
    """Whether at most ``most`` words have to be inserted, deleted or replaced to turn ``a`` into ``b``.

    Only cells within ``most`` of the diagonal can lie on such a path. The band
    moves down one row with each word of ``b``; its differences between
    neighbouring cells are the bits of two integers, so that a whole column of
    the band takes a few operations.
    """
    if abs(len(a) - len(b)) > most:
        return False
    if max(len(a), len(b)) - (Counter(a) & Counter(b)).total() > most:
        return False
    if not a or not b:
        return True
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i + most
    # Bit i of the band at column j stands for row j - most + i; rows above the table count as unreachable.
    width = 2 * most + 1
    full = (1 << width) - 1
    up, down = full >> most << most, 0
    # Of the band's last row, followed down the diagonal and, from the end of the table, along its last row.
    distance = min(most, len(a))
    turn, last, find = len(a) - most, 1 << (width - 1), places.get
    for j, word in enumerate(b):
        equal = find(word, 0) >> j & full
        diagonal = (((equal & up) + up ^ up) | equal | down) & full
        right_up = down | full ^ (diagonal | up)
        right_down = diagonal & up
        if j < turn:
            distance += diagonal < last
        else:
            bit = last >> j - turn + 1
            if right_up & bit:
                distance += 1
            elif right_down & bit:
                distance -= 1
        diagonal >>= 1
        up = right_down | full ^ (diagonal | right_up)
        down = diagonal & right_up
    return distance <= most


def similar(a: str, b: str) -> bool:
    """Whether the edit distance in words is at most ``1 - SIMILARITY`` of the longer text."""
    a, b = a.split(), b.split()
    return within_distance(a, b, int(max(len(a), len(b)) * (1 - SIMILARITY) + 1e-9))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str, int] = {}
        words_hash = lambda words: np.fromiter(
            (known.get(w) or known.setdefault(w, xxhash.xxh3_64_intdigest(w)) for w in words), np.uint64, len(words))
        # A row takes about 5 KB, so few of them are held at a time.
        for part in (batch.slice(at, SKETCHED_ROWS) for at in range(0, len(batch), SKETCHED_ROWS)):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                words = (text.as_py() or "").split()
                hashes = words_hash(words)
                keys = np.concatenate([order_sketches(hashes), short_keys(hashes)]) if words else []
                rows.append((doc_id, xxhash.xxh3_128_digest(hashes.tobytes()), keys, len(words),
                             binned(hashes, BINS), binned(hashes, FINE_BINS)))
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "wording", "keys", "size", "counts", "fine_counts"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = [similar(a.as_py() or "", b.as_py() or "") for a, b in zip(batch["a_text"], batch["b_text"])]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _buckets(wordings: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` for each sketch that documents share, with the bucket's ``first`` and ``last`` one and its size ``n``."""
    members = wordings.select("doc_id", F.explode(F.array_distinct("keys")).alias("key"))
    # Most sketches belong to one document, so the members are shuffled once instead of counted first and then joined.
    bucket = W.partitionBy("key")
    return members.select("doc_id", "key", F.min("doc_id").over(bucket).alias("first"), F.max("doc_id").over(bucket).alias("last"),
                          F.count("*").over(bucket).alias("n")).where("first < last")


def _candidates(buckets: DataFrame) -> DataFrame:
    """One pair (``a`` > ``b``) for each document, with the one that is most often at an end of its buckets."""
    ends = buckets.select("doc_id", F.explode(F.array("first", "last")).alias("end")).where("doc_id != end")
    partners = ends.groupBy("doc_id").agg(F.mode("end", True).alias("end"))
    return partners.select(F.greatest("doc_id", "end").alias("a"), F.least("doc_id", "end").alias("b")).distinct()


def _near_counts(cell: dict[str, np.ndarray], counts: np.ndarray, hubs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a visiting document and one at home, of different classes, whose word counts allow a link.

    An edit takes away one word at most and adds one at most, so no link is lost. Two
    documents of a bucket visit each other; the larger id's visit counts. With ``hubs``, each document only meets the one of its partners
    that has most partners.
    """
    ids, roots, sizes, main, own = (cell[name] for name in ("doc_id", "root", "size", "main", "own"))
    others = np.flatnonzero(cell["home"])
    # Coarse counts rule most pairs out before all bins are compared.
    levels = [counts] if counts.shape[1] == BINS else [counts.reshape(len(ids), -1, BINS).sum(axis=1, dtype=np.uint16), counts]
    left, right = [], []
    for i in np.flatnonzero(cell["visiting"]):
        at = others[(roots[others] != roots[i]) & (main[others] | (ids[others] < ids[i])) & (own[others] | own[i])]
        # The words that only the longer text has are half of all differences and of the difference in length.
        most = (np.maximum(sizes[at], sizes[i]) * (1 - SIMILARITY) + 1e-9).astype(np.int64) * 2 - np.abs(sizes[at] - sizes[i])
        near = np.abs(sizes[at] - sizes[i]) <= most
        for level in levels:
            at, most = at[near], most[near]
            if not len(at):
                break
            each = level[at]
            near = (np.maximum(each, level[i]) - np.minimum(each, level[i])).sum(axis=1, dtype=np.uint32) <= most
        else:
            left.append(np.full(near.sum(), i))
            right.append(at[near])
    if not left:
        return ids[:0], ids[:0]
    a, b = np.concatenate(left), np.concatenate(right)
    if hubs:
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((b, -np.bincount(b, minlength=len(ids))[b], a))
        a, first = np.unique(a[order], return_index=True)
        b = b[order][first]
    return np.maximum(ids[a], ids[b]), np.minimum(ids[a], ids[b])


CELL = ["key", "band", "low", "high"]


def _paired(hubs: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pairs(cell: pa.Table) -> pa.RecordBatch:
        counts = np.frombuffer(b"".join(cell["counts"].to_pylist()), np.uint8).reshape(len(cell), -1)
        columns = {name: cell[name].to_numpy() for name in cell.column_names if name != "counts"}
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in _near_counts(columns, counts, hubs)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by cell; the last cell of a batch may go on in the next one.
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            cells = np.stack([rows[c].to_numpy() for c in CELL])
            starts = [0, *(np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0)) + 1).tolist()]
            for start, end in zip(starts, starts[1:]):
                yield pairs(rows.slice(start, end - start))
            rest = rows.slice(starts[-1])
        if rest is not None and rest.num_rows:
            yield pairs(rest)

    return run


def _bands(size: Column) -> Column:
    """The bands of texts that a text of ``size`` words can be linked with and that aren't longer.

    A band holds the texts whose word counts have the same number of bits. The
    last one is the text's own; most texts have only that one.
    """
    bits = lambda n: F.length(F.bin(n))
    return F.sequence(bits(size - F.floor(size * (1 - SIMILARITY) + 1e-9)), bits(size))


def _open_pairs(buckets: DataFrame, texts: DataFrame, roots: DataFrame, hubs: bool) -> DataFrame:
    """Pairs (``a`` > ``b``) that share a bucket but no class yet, and whose word counts allow a link.

    Texts of different length needn't meet, so a bucket is first dealt into bands
    of word counts. A band's documents outside its most frequent class meet that
    class as a whole, once for all the buckets that they share with it. Among
    themselves they meet in each bucket. Large classes and buckets are dealt into
    parts, and so are those who visit them; each part meets each part of the
    visitors in a cell of its own. So no task has to compare a whole class or
    bucket, and copies of a common text are not repeated for each other. Only ids
    and roots of a bucket, without texts or counts, are sorted in one task.
    """
    rooted = texts.select("doc_id", "size").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id"))
    rooted = _stored(rooted, "rooted-texts")
    members = buckets.select("key", "doc_id").join(rooted.withColumn("bands", _bands(F.col("size"))), "doc_id").select(
        "key", "doc_id", "root", F.element_at("bands", -1).alias("last"), F.explode("bands").alias("band"))
    bucket = W.partitionBy("key", "band")
    sized = members.repartition("key", "band").withColumn("of_root", F.count("*").over(W.partitionBy("key", "band", "root")))
    outside = sized.withColumn("main_root", F.max(F.struct("of_root", "root")).over(bucket)["root"]).where("root != main_root")
    visitors = _stored(outside.select(
        "key", "band", "doc_id", "root", "main_root", (F.col("band") == F.col("last")).alias("own"),
        F.when(F.min("root").over(bucket) < F.max("root").over(bucket), F.ceil(F.count("*").over(bucket) / PART)).cast("int").alias(
            "parts")), "bucket-visitors")

    def part(parts: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), parts).cast("int")

    def cell(low: Column, high: Column, home: Column, visiting: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"), home.alias("home"), visiting.alias("visiting"))

    yes, no = F.lit(True), F.lit(False)
    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    columns = ["key", "band", "doc_id", "root", "size", "counts", "own", "main"]

    own_part = F.col("part")
    at_home = F.transform(every("parts"), lambda i: cell(own_part, i, yes, i == own_part))
    away = F.transform(F.filter(every("parts"), lambda i: i != own_part), lambda i: cell(i, own_part, no, yes))
    meeting = visitors.where("parts is not null")
    coarse = likely_with(texts.select("doc_id", "size", "counts"), meeting, ["doc_id"])
    among_visitors = meeting.join(coarse, "doc_id").withColumns(
        {"part": part(F.col("parts")), "main": no}).select(*columns, F.inline(F.concat(at_home, away)))

    calls = _stored(visitors.select("doc_id", "root", F.col("main_root").alias("key")).distinct(), "class-visits")
    at_class = rooted.select("doc_id", "root", F.col("root").alias("key"))
    classes = _stored(calls.groupBy("key").agg(F.ceil(F.count("*") / PART).cast("int").alias("visitor_parts")).join(
        at_class.groupBy("key").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")), "key"), "visited-classes")
    hosts = at_class.join(classes, "key").select("doc_id", "root", "key", yes.alias("main"), F.transform(
        every("visitor_parts"), lambda i: cell(part(F.col("parts")), i, yes, no)).alias("cells"))
    guests = calls.join(classes, "key").select("doc_id", "root", "key", no.alias("main"), F.transform(
        every("parts"), lambda i: cell(i, part(F.col("visitor_parts")), no, yes)).alias("cells"))
    at_classes = _stored(hosts.unionByName(guests), "class-meetings")
    fine = likely_with(texts.select("doc_id", "size", F.col("fine_counts").alias("counts")), at_classes, ["doc_id"])
    # No band of a bucket has this number.
    with_class = at_classes.join(fine, "doc_id").withColumns({"band": F.lit(0), "own": yes}).select(*columns, F.inline("cells"))
    cells = among_visitors.unionByName(with_class)
    # Sorted by id too, so that of equal partners the same one is chosen each time.
    return cells.repartition(*CELL).sortWithinPartitions(*CELL, "doc_id").mapInArrow(_paired(hubs), "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for all linked nodes, from pairs of integers ``a`` and ``b``.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. The number of
    steps grows with the logarithm of the longest chain.
    """
    def marked(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())

    edges = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    neighbours = W.partitionBy("a")
    state = marked(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.withColumn("m", F.least(F.min("b").over(neighbours), "a")).where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        moved = larger.withColumn("m", F.min("b").over(neighbours)).select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = _stored(moved.select("e.*").where("a != b").distinct(), "links")
        before, state = state, marked(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of its class), ``n_links`` and ``kept`` (true for that document).

    Documents with the same words in the same order are one before the search,
    so a large group of copies costs one comparison. ``n_links`` counts the
    verified links of the document's wording. A null text counts as empty; all
    texts without words form one class. Repeated rows of one id come back once;
    rows without an id are left out. An empty table gives no rows.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = _stored(texts.mapInArrow(
        _sketched, "doc_id long, wording binary, keys array<long>, size long, counts binary, fine_counts binary"), "order-sketches")
    wordings = sketches.groupBy("wording").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    several = _stored(wordings.where("n > 1").select("wording", "first"), "equal-wordings")
    joined = _stored(sketches.select("doc_id", "wording").join(several, "wording", "left").withColumn(
        "first", F.coalesce("first", "doc_id")), "wording-members")
    members, own = joined.select("doc_id", "first"), texts
    if members.count() != members.select("doc_id").distinct().count():
        members, own = members.groupBy("doc_id").agg(F.min("first").alias("first")), texts.dropDuplicates(["doc_id"])
    searched = without(sketches, joined.where("doc_id != first"), ["doc_id", "wording"])
    buckets = _stored(_buckets(searched), "bucket-members")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = _stored(pairs, "candidate-pairs")
        paired = likely_with(own, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), ["doc_id"])
        with_a = pairs.join(paired.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
        with_both = with_a.join(paired.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
        return _stored(with_both.select("a", "b", "a_text", "b_text").mapInArrow(_verified, "a long, b long"), "verified-links")

    links = verified(_candidates(buckets))
    roots = _stored(components(links), "components")
    # Partners of many come first: they join most of a bucket, so that few pairs are left to align.
    for hubs in (True, False):
        found = verified(_open_pairs(buckets, searched.select("doc_id", "size", "counts", "fine_counts"), roots, hubs))
        if not found.isEmpty():
            links = links.union(found)
            # The classes so far stand for their links, so that only the new links have to be followed.
            roots = _stored(components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(found)), "components")
    counts = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    classes = _stored(roots.join(counts, "node"), "classes")
    joined = members.join(classes, F.col("first") == F.col("node"), "left")
    class_id = F.coalesce("root", "first")
    return joined.select("doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         (F.col("doc_id") == class_id).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class.

    Documents without an id stay, and so do all rows of an id that stands for
    several texts, as the search knows only one of them.
    """
    dropped = _stored(near_duplicate_classes(docs).where(~F.col("kept")).select("doc_id"), "dropped-near-copies")
    versions = docs.select("doc_id", F.xxhash64("text").alias("text")).join(dropped, "doc_id", "left_semi").groupBy(
        "doc_id").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    single = _stored(versions.where("low = high").select("doc_id"), "dropped-single-texts")
    return without(docs, single, ["doc_id"])
