"""Rows are told apart by a list of keys without a shuffle of their texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelcast.llm import block_names, order_minhash
from funnelcast.llm.key_filter import likely_with, without


def test_every_row_with_a_key_passes_and_few_others(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"))
    keys = spark.range(0, 20_000, 7).select(F.col("id").cast("int").alias("doc_id"))
    found = {r.doc_id for r in likely_with(rows, keys, ["doc_id"]).collect()}
    assert set(range(0, 20_000, 7)) <= found and len(found) < 1.05 * 20_000 / 7


def test_rows_without_a_key_are_those_of_an_anti_join(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "a"), (None, None), (3, "c")]
    keys = [(1, "b"), (None, "a"), (2, None), (9, "c")]
    schema = "doc_id long, text string"
    left = without(spark.createDataFrame(rows, schema), spark.createDataFrame(keys, schema), ["doc_id", "text"])
    assert left.columns == ["doc_id", "text"]
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, [(1, "a"), (None, None), (3, "c")]))
    assert without(spark.createDataFrame(rows, schema), spark.createDataFrame([], schema), ["doc_id"]).count() == len(rows)


@pytest.mark.parametrize("drop", [block_names.drop_copies, order_minhash.drop_near_duplicates])
def test_texts_that_stay_are_not_shuffled_when_keys_are_many(spark, drop):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "another text")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with a list of keys that is too long to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = drop(docs)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 2 and "BroadcastHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
