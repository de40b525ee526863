"""A manifest of digests that proves which rows a dataset holds.

Every row is a leaf; leaves are hashed in pairs up to one digest per tree (such
as a language), and these again up to one root. Only every tenth level is
stored. A proof needs the levels between as well: they are computed again from
the stored nodes below, for one aligned subtree at a time, and dropped once the
proofs of its nodes are written down.

A proof is a list of steps from the leaf upwards. A step is the text that is
hashed next, with a dot in place of the digest so far: ``.b`` where the other
node of the pair comes after, ``a.`` where it comes before, and ``.`` alone where
there is no other node.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.ordering import numbered

#: Levels from one stored level to the next, unless told otherwise; a subtree then has up to 1024 nodes at its foot.
STRIDE = 10


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hexadecimal) over all values in turn: ``-`` for a null, else byte count, colon and text.

    Whole values are hashed, however long; an empty text differs from a null.
    """
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _height(size: int, stride: int) -> int:
    """Levels from ``size`` nodes up to the next stored level, or up to the tree's own root."""
    return min(stride, (size - 1).bit_length())


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes of a subtree, level by level."""
    levels = [nodes]
    for _ in range(height):
        nodes = [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _tops(stride: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def top(key: tuple, block: pa.Table) -> pa.Table:
        """The root of one subtree, as a node of the next stored level."""
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        height = _height(size, stride)
        root = _levels(block["digest"].to_pylist(), height)[-1][0]
        return pa.table({"tree": block["tree"][:1], "place": pa.array([key[1].as_py()], pa.int64()),
                         "size": pa.array([-(-size >> height)], pa.int64()), "digest": [root]})

    return top


def _proven(stride: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def proven(block: pa.Table, above: pa.Table) -> pa.Table:
        """The nodes of one subtree with their steps to its root, followed by those from there upwards."""
        block = block.sort_by("place")
        levels = _levels(block["digest"].to_pylist(), _height(block["size"][0].as_py(), stride))[:-1]
        rest = above["steps"][0].as_py()
        steps = []
        for i in range(len(block)):
            own = []
            for level in levels:
                if i % 2:
                    own.append(level[i - 1] + ".")
                else:
                    own.append("." + level[i + 1] if i + 1 < len(level) else ".")
                i //= 2
            steps.append(own + rest)
        root = pa.array([above["subroot"][0].as_py()] * len(block), pa.string())
        return block.append_column("steps", pa.array(steps, pa.list_(pa.string()))).append_column("subroot", root)

    return proven


def _block(stride: int) -> Column:
    return F.shiftright("place", stride).alias("block")


def _write_levels(leaves: DataFrame, path: str, stride: int) -> int:
    """Store ``leaves`` and every ``stride``-th level above them until each tree has one node; returns the number of levels.

    ``leaves`` has ``tree``, ``place``, ``size`` and ``digest``, and may have other columns.
    """
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/0")
    most = spark.read.parquet(f"{path}/0").agg(F.max("size")).first()[0] or 0
    level = 0
    while most > 1:
        nodes = spark.read.parquet(f"{path}/{level}").select("tree", "place", "size", "digest")
        level, most = level + 1, -(-most >> stride)
        nodes.groupBy("tree", _block(stride)).applyInArrow(_tops(stride), "tree string, place long, size long, digest string").write.parquet(
            f"{path}/{level}")
    return level + 1


def _with_steps(levels: list[DataFrame], above: DataFrame, stride: int) -> DataFrame:
    """The leaves ``levels[0]`` with ``steps`` and ``subroot``, given those of each ``tree``'s root in ``above``."""
    if len(levels) == 1:
        return levels[0].join(above, "tree")
    paths = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", steps array<string>, subroot string"
        paths = nodes.groupBy("tree", _block(stride)).cogroup(
            paths.select("tree", "place", "steps", "subroot").groupBy("tree", "place")).applyInArrow(_proven(stride), schema)
    return paths


def write_manifest(leaves: DataFrame, path: str, stride: int = STRIDE) -> None:
    """Store the digests of all rows under ``path``, a folder that does not exist yet.

    ``leaves`` has ``digest``, ``tree`` (text or null) and ``name`` (any type that
    sorts). The leaves of a tree follow each other by ``name``, a null first, and
    rows of one name by digest; repeated rows are leaves of their own. The trees
    follow each other by the bytes of ``tree``, a null first. A tree of one leaf
    is that leaf. Other columns are kept and come back with the proofs, unless
    they are named like what a proof adds (``place``, ``size``, ``steps``,
    ``subroot``). An empty table has no root.
    """
    spark = leaves.sparkSession
    # A null tree sorts before all others, an empty name included.
    keyed = leaves.drop("place", "size", "steps", "subroot").withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    n_levels = _write_levels(numbered(keyed, ["tree", "name", "digest"], ["tree"]), f"{path}/rows", stride)
    roots = spark.read.parquet(f"{path}/rows/{n_levels - 1}").select(F.col("tree").alias("of"), "digest")
    n_top = _write_levels(numbered(roots, ["of"], []).withColumn("tree", F.lit("")), f"{path}/trees", stride)
    root = spark.read.parquet(f"{path}/trees/{n_top - 1}").select(F.col("digest").alias("root"))
    root.select("root", F.lit(n_levels).alias("n_levels"), F.lit(n_top).alias("n_top"),
                F.lit(stride).alias("stride")).write.parquet(f"{path}/root")


def manifest_root(spark: SparkSession, path: str) -> str | None:
    """The root over all rows of a manifest; none for an empty table."""
    row = spark.read.parquet(f"{path}/root").first()
    return row.root if row else None


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf of a manifest as written, with ``subroot`` (its tree's root) and ``steps`` (its proof up to the root)."""
    row = spark.read.parquet(f"{path}/root").first()
    n_levels, n_top, stride = (row.n_levels, row.n_top, row.stride) if row else (1, 1, STRIDE)
    levels = [spark.read.parquet(f"{path}/rows/{i}") for i in range(n_levels)]
    top = [spark.read.parquet(f"{path}/trees/{i}") for i in range(n_top)]
    above = spark.createDataFrame([("", [], "")], "tree string, steps array<string>, subroot string")
    roots = _with_steps(top, above, stride).select(F.col("of").alias("tree"), "steps", F.col("digest").alias("subroot"))
    found = _with_steps(levels, roots, stride)
    return found.withColumn("tree", F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))).drop("place", "size")


def siblings(steps: Column | str) -> Column:
    """All other digests of a proof, one after another."""
    return F.replace(F.array_join(steps, ""), F.lit("."), F.lit(""))


def folded(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda digest, step: F.sha2(F.replace(step, F.lit("."), digest), 256))
