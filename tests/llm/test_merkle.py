"""The manifest of digests against a tree built in plain Python. All rows are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from funnelcast.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root over a list of digests, and each one's proof as a list of steps."""
    steps, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            for leaf in spans[i]:
                steps[leaf].append("." + "".join(pair[1:]))
            for leaf in spans[i + 1] if len(pair) > 1 else []:
                steps[leaf].append(pair[0] + ".")
            above.append((digest("".join(pair)), sum(spans[i : i + 2], [])))
        nodes, spans = [x for x, _ in above], [x for _, x in above]
    return nodes[0], steps


@pytest.mark.parametrize("stride", [10, 2])
def test_proofs_match_a_tree_in_plain_python(spark, tmp_path, stride):
    rng = random.Random(3)
    sizes = {"en": 1100 if stride == 10 else 4, None: 3, "": 1, "é": 2, "z": 4}
    rows = [(rng.randint(0, 900) if i else None, name, f"text {i}", i) for name, n in sizes.items() for i in range(n)]
    rows += [rows[1], rows[1]]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "id long, lang string, text string, extra int, place string")
    leaves = docs.repartition(7).select(F.col("id").alias("name"), F.col("lang").alias("tree"),
                                        merkle.row_digest("id", "text").alias("digest"), "extra", "place")
    merkle.write_manifest(leaves, f"{tmp_path}/m", stride)

    trees = defaultdict(list)
    for doc_id, name, text, _ in rows:
        leaf = digest(("-" if doc_id is None else f"{len(str(doc_id))}:{doc_id}") + f"{len(text)}:{text}")
        trees[name].append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    below = [tree([leaf for *_, leaf in sorted(trees[name])]) for name in order]
    root, above = tree([subroot for subroot, _ in below])
    expected = sorted((leaf, subroot, own + rest) for name, (subroot, steps), rest in zip(order, below, above)
                      for (*_, leaf), own in zip(sorted(trees[name]), steps))

    assert merkle.manifest_root(spark, f"{tmp_path}/m") == root
    found = merkle.proofs(spark, f"{tmp_path}/m").withColumn("root", merkle.folded("digest", "steps"))
    got = found.collect()
    assert sorted((r.digest, r.subroot, r.steps) for r in got) == expected
    assert {r.root for r in got} == {root} and sorted(r.extra for r in got) == sorted(row[3] for row in rows)


def test_a_changed_row_no_longer_leads_to_the_root(spark, tmp_path):
    rows = spark.range(5).select(F.col("id").alias("name"), F.lit("x").alias("tree"), merkle.row_digest("id").alias("digest"))
    merkle.write_manifest(rows, f"{tmp_path}/m")
    changed = merkle.folded(merkle.row_digest(F.col("name") + 1), "steps") == merkle.manifest_root(spark, f"{tmp_path}/m")
    assert not merkle.proofs(spark, f"{tmp_path}/m").where(changed).count()


def test_an_empty_table_has_no_root(spark, tmp_path):
    merkle.write_manifest(spark.createDataFrame([], "name long, tree string, digest string"), f"{tmp_path}/m")
    assert merkle.manifest_root(spark, f"{tmp_path}/m") is None
    assert merkle.proofs(spark, f"{tmp_path}/m").count() == 0
