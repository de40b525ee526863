"""Exact duplicates by naming blocks: equal texts, and only those, get one identity.

Every text is cut into blocks of a fixed size. A block's name is the integer
pair of its 64-bit hash and its rank among the sorted blocks that have this
hash, so that two blocks share a name only if they are equal. Names of adjacent
blocks are then named as pairs in the same way, level by level, until each text
has a single name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.key_filter import without
from funnelcast.session import fresh_path

#: Characters in a block.
BLOCK = 8192
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _named(rows: DataFrame, content: str) -> DataFrame:
    """``rows`` with ``content`` replaced by ``name``: equal names for equal contents only."""
    hashed = rows.withColumn("hash", F.xxhash64(content))
    # One copy of each content leaves a task. Only hashes that stand for several contents are kept.
    sets = hashed.groupBy("hash").agg(F.sort_array(F.collect_set(content)).alias("sorted"))
    shared = _stored(sets.where(F.size("sorted") > 1), "shared-hashes")
    ranks = shared.select("hash", F.posexplode("sorted").alias("rank", content))
    return hashed.join(ranks, ["hash", content], "left").withColumn(
        "name", F.struct("hash", F.coalesce("rank", F.lit(0)).alias("rank"))).drop("hash", "rank", content)


def _folded() -> Column:
    return F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)


def text_identities(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` and ``identity``, equal for equal texts only.

    A text counts with A to Z in lower case and a null as empty. Repeated rows
    (one ``doc_id`` with one text) count once. Other columns are ignored. A long
    text is cut in one pass and its blocks are spread over tasks.
    """
    whole = docs.select("doc_id", _folded().alias("text"))
    n = F.greatest(F.ceil(F.length("text") / BLOCK), F.lit(1)).cast("int")
    cut = F.when(n == 1, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0)))
    blocks = whole.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), n.alias("n"),
        F.posexplode(cut).alias("at", "block"))
    names = _stored(_named(blocks, "block"), "block-names")
    level, done = 0, []
    longest = names.agg(F.max("n")).first()[0] or 1
    while True:
        done.append(names.where("n = 1").select(
            "doc_id", "text_sha256", F.struct(F.lit(level).alias("level"), "name").alias("identity")))
        if longest == 1:
            break
        pairs = names.where("n > 1").groupBy("doc_id", "text_sha256", F.expr("at div 2").cast("int").alias("at")).agg(
            F.ceil(F.max("n") / 2).cast("int").alias("n"),
            F.struct(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                     F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right")).alias("pair"))
        names = _stored(_named(pairs, "pair"), "pair-names")
        level, longest = level + 1, -(-longest // 2)
    found = done[0]
    for each in done[1:]:
        found = found.union(each)
    return found.dropDuplicates(["doc_id", "text_sha256"])


def exact_groups(docs: DataFrame) -> DataFrame:
    """For each document the one that stays of its group of equal texts: the largest ``doc_id``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A document without an id never stays where its group has
    one with an id. Empty and null texts form one group. An empty table gives
    no rows.
    """
    identities = _stored(text_identities(docs), "identities")
    groups = identities.groupBy("identity").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Stored, so that a large group's rows can be split over tasks when they meet their group.
    several = _stored(groups.where("group_size > 1"), "copy-groups")
    joined = identities.join(several, "identity", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one of :func:`exact_groups`.

    Rows are told apart by ``doc_id`` and text, so an id that stands for several
    texts keeps those without a copy. Of rows with the same id and text, one stays.
    """
    key = [F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256")]
    rows = docs.withColumn("_text_sha256", F.sha2(_folded(), 256))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_sha256") == F.col("_sha256"))
    dropped = exact_groups(docs).where(~F.col("kept")).select("doc_id", F.col("text_sha256").alias("_text_sha256"))
    left = without(rows, _stored(dropped, "dropped-copies"), ["doc_id", "_text_sha256"])
    counts = rows.groupBy("doc_id", F.col("_text_sha256").alias("text_sha256")).agg(F.count("*").alias("n"))
    repeated = _stored(counts.where("n > 1").select(*key), "repeated-rows")
    if not repeated.isEmpty():
        once = left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text_sha256"])
        left = left.join(repeated, same, "left_anti").union(once)
    return left.select(*docs.columns)
