"""Importance resampling against plain Python. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from funnelcast.llm import importance


def runs(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, percent, min_words, longest):
    corpus = Counter(crc32(r.encode()) % importance.BUCKETS for _, text in rows for r in runs(text, longest)[1])
    wanted = Counter(crc32(r.encode()) % importance.BUCKETS for text in target for r in runs(text, longest)[1])
    s_all, t_all = corpus.total() + importance.BUCKETS, wanted.total() + importance.BUCKETS
    found, keys = [], []
    for doc_id, text in rows:
        n_words, features = runs(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
                 for b in (crc32(r.encode()) % importance.BUCKETS for r in features)]
        digest = hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        chance = (int(digest[:8], 16) + 0.5) / 4294967296
        score = sum(gains) + math.floor(-1000 * math.log(-math.log(chance)))
        found.append([doc_id, n_words, len(features), sum(gains), score, None])
        if n_words >= min_words:
            keys.append((-score, -math.inf if doc_id is None else doc_id, len(features), len(found) - 1))
    for rank, key in enumerate(sorted(keys)[: percent * len(keys) // 100], 1):
        found[key[-1]][-1] = rank
    return sorted(map(repr, found))


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 35), (1, 100)])
def test_matches_plain_python(spark, longest, percent):
    rng = random.Random(longest)
    words = ["Tree", "river", "stone-cold", "été", "漢字", "42", "x_y", "THE"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "river " * 40_000), (None, rows[5][1] + " tree" * 30), rows[7], rows[7], (8, rows[8][1])]
    target = ["river river Tree", None, "42 stone"]
    docs = spark.createDataFrame([(*row, 0, "clash") for row in rows], "doc_id long, text string, rank int, weight string")
    got = importance.resample(docs.repartition(6), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=percent, longest=longest)
    got = [list(row) for row in got.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()]
    assert sorted(map(repr, got)) == expected(rows, target, percent, 20, longest)


def test_an_empty_table_or_target_draws_nothing_odd(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "tree " * 30)], "doc_id long, text string")
    assert importance.resample(none, one).count() == 0
    assert [r.rank for r in importance.resample(one, none, percent=100).collect()] == [1]
    assert [r.rank for r in importance.resample(one, none, percent=10).collect()] == [None]


def test_kth_key_is_that_of_a_sorted_list(spark):
    values = [(random.Random(i).randint(0, 40), i % 7) for i in range(500)]
    keys = spark.createDataFrame(values, "a long, b long").select(F.struct("a", "b").alias("key"))
    for k in (1, 2, 250, 499, 500):
        assert importance.kth_key(keys, k) == sorted(values)[k - 1]
    assert importance.kth_key(keys, 501) is None
