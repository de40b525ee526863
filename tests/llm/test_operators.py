"""Corpus operators against brute force on small built tables with odd rows. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelcast.llm import (block_names, elias_fano, hilbert, host_rules, merge_tree, order_minhash, packing,
                            passage_attention, personal_data, tool_calls)
from funnelcast.llm.word_ids import load_tokenizer, tokenizer_path

SCHEMA = "doc_id long, text string, source string, kept boolean, spans string"
WORDS = ["tree", "River", "stone,", "cloud's", "été", "42", "漢字", "x@y.org", "###", "<|endoftext|>", "  gap", "line\nbreak"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(0, 80))) for _ in range(60)]
    return made + [None, "", " ", "\n\n", "a" * 30_000, made[0], made[0].upper(), made[1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 9 == 0 else f"host{i % 3}", None, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    words = tokenizer_path("word_bpe_49k.json")
    elias_fano.write_token_files(none, f"{tmp_path}/none", words, 2)
    size = {"size": F.length("text")}
    for found in (elias_fano.read_token_files(spark, f"{tmp_path}/none"), packing.pack_documents(none, words, 1),
                  block_names.exact_groups(none), order_minhash.near_duplicate_classes(none),
                  host_rules.judge_documents(none), personal_data.mask_personal_data(none),
                  hilbert.hilbert_shards(none, size, 4, ["doc_id"]), passage_attention.score_documents(none, None),
                  merge_tree.decode_documents(merge_tree.encode_documents(none, words), words)):
        assert found.count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_merge_tree_encodes_and_decodes_as_the_tokenizer(docs, texts, name):
    path = tokenizer_path(name)
    tokenizer = load_tokenizer(path)
    found = {r.doc_id: r for r in merge_tree.decode_documents(merge_tree.encode_documents(docs, path), path).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids and found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_elias_fano_selects_every_value():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 700):
        values = np.cumsum(rng.choice([0, 1, 40, 9000], size=n))
        coded = elias_fano.EliasFano.from_bytes(elias_fano.EliasFano.of(values).to_bytes())
        assert coded.all().tolist() == values.tolist() == [coded.select(i) for i in range(n)]


def test_token_files_give_back_every_document_in_order(spark, docs, texts, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    unnamed = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit("no id").alias("text"))
    elias_fano.write_token_files(docs.select("doc_id", "text").union(unnamed), f"{tmp_path}/ids", path, 2)
    rows = sorted(elias_fano.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    tokenizer, start = load_tokenizer(path), 0
    for row, (doc_id, text) in zip(rows, [(None, "no id"), *enumerate(texts)], strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_packing_holds_each_token_once_within_capacity(docs, texts):
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 1, capacity=64).collect()
    tokens, windows = {}, {}
    for p in pieces:
        tokens.setdefault(p.doc_id, []).append((p.start, p.length, p.ids))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    tokenizer = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = b"".join(ids for _, _, ids in sorted(tokens[i]))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_a_window_is_added_where_capacity_is_exceeded():
    groups = packing.fill_windows([6, 6, 6], 10)
    assert len(groups) == 3 and sorted(i for g in groups for i in g) == [0, 1, 2]


@pytest.mark.parametrize("block", [block_names.BLOCK, 7])
def test_exact_groups_match_a_dictionary_of_texts(docs, texts, monkeypatch, block):
    monkeypatch.setattr(block_names, "BLOCK", block)
    if block == 7:  # many levels of pairs, without the longest text
        docs = docs.where("doc_id != 64")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, text in enumerate(texts):
        if block != 7 or i != 64:
            groups.setdefault(lower(text), []).append(i)
    found = sorted(map(tuple, block_names.exact_groups(docs.union(docs.where("doc_id < 3"))).collect()))
    assert found == sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                           for t, g in groups.items() for i in g)


def test_blocks_that_share_a_hash_keep_different_names(spark, monkeypatch):
    monkeypatch.setattr(block_names.F, "xxhash64", lambda *c: F.length(F.to_json(F.struct(*c))).cast("long"))
    same_length = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "ABC")], "doc_id long, text string")
    assert sorted((r.doc_id, r.keep_id) for r in block_names.exact_groups(same_length).collect()) == [(1, 3), (2, 2), (3, 3)]


def test_dropping_copies_tells_rows_apart_by_id_and_text(spark):
    rows = [(5, "A"), (5, "B"), (9, "A"), (9, "A"), (None, "C"), (None, "C"), (None, "A"), (7, "D")]
    left = block_names.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == [(5, "B"), (7, "D"), (9, "A"), (None, "C")]


def test_alignment_agrees_with_the_full_table():
    rng = random.Random(2)
    for _ in range(800):
        a, b, most = rng.choices("abc", k=rng.randint(0, 9)), rng.choices("abc", k=rng.randint(0, 9)), rng.randint(0, 6)
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert order_minhash.within_distance(a, b, most) == (row[-1] <= most)


def test_near_copies_meet_and_others_stay(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = []
    for group in range(12):
        base = [word() for _ in range(150)]
        for copy in range(5):
            rows.append((group * 10 + copy, " ".join(word() if rng.random() < 0.02 * (copy > 1) else w for w in base)))
    rows += [(500, None), (501, ""), (502, "short text"), (None, "no id")]
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i // 10 * 10 if i < 500 else 500 if i < 502 else i for i, _ in rows if i is not None}


def test_sketches_of_a_large_batch_come_in_small_ones():
    n = 2 * order_minhash.SKETCHED_ROWS + 7
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([f"text number {i}" for i in range(n)])], ["doc_id", "text"])
    found = list(order_minhash._sketched(iter([batch, batch.slice(0, 0)])))
    assert max(map(len, found)) == order_minhash.SKETCHED_ROWS
    assert [i for part in found for i in part["doc_id"].to_pylist()] == list(range(n))


def test_a_repeated_run_changes_only_its_own_label():
    words = np.arange(1, 101, dtype=np.uint64)
    once = order_minhash.labelled_kmers(words)
    twice = order_minhash.labelled_kmers(np.concatenate([words, words[:8]]))
    assert len(set(once)) == 96 and set(once) < set(twice) and len(set(twice)) == 104


@pytest.mark.parametrize("part", [1000, 2])
def test_every_pair_of_a_bucket_is_looked_at_unless_in_one_class(spark, monkeypatch, part):
    monkeypatch.setattr(order_minhash, "PART", part)
    buckets = spark.createDataFrame([(i, [key]) for i, key in [*((i, 7) for i in range(1, 8)), (8, 8)]], "doc_id long, keys array<long>")
    counts = spark.range(9).select(F.col("id").alias("doc_id"), F.lit(30).cast("long").alias("size"),
                                   F.lit(bytes(order_minhash.BINS)).alias("counts"),
                                   F.lit(bytes(order_minhash.FINE_BINS)).alias("fine_counts"))
    roots = {5: 3, 6: 3, 7: 3, 3: 3, 2: 1, 1: 1}
    known = spark.createDataFrame(list(roots.items()), "node long, root long")
    found = order_minhash._open_pairs(order_minhash._buckets(buckets), counts, known, hubs=False)
    assert {tuple(r) for r in found.collect()} == {
        (a, b) for a in range(1, 8) for b in range(1, a) if roots.get(a, a) != roots.get(b, b)}


def test_texts_of_linkable_length_meet_in_one_band(spark):
    found = {r.n: r.bands for r in spark.range(1, 700).select(
        F.col("id").alias("n"), order_minhash._bands(F.col("id")).alias("bands")).collect()}
    for a in found:
        for b in range(a, 700):
            if b - a <= int(b * (1 - order_minhash.SIMILARITY) + 1e-9):
                assert found[a][-1] in found[b]
    assert sum(map(len, found.values())) < 1.4 * len(found)


def test_classes_match_all_pairs_in_plain_python(spark):
    rng = random.Random(8)
    bases = [[f"w{rng.randint(0, 400)}" for _ in range(n)] for n in (12, 60, 70, 300)]
    rows = []
    for i in range(80):
        words = list(bases[i % 4])
        for _ in range(rng.randint(0, len(words) // 10)):
            words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (90, "w1 w2 alone"), rows[5], (None, rows[3][1])]
    expected = {i: i for i, _ in rows if i is not None}
    texts = {i: text or "" for i, text in rows if i is not None}
    for a in texts:
        for b in texts:
            if b < a and order_minhash.similar(texts[a], texts[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = {i: low if root == high else root for i, root in expected.items()}
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.kept) for r in found) == sorted((i, c, i == c) for i, c in expected.items())


def test_dropping_near_copies_keeps_every_text_of_a_shared_id(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text), (9, text + " more"), (9, "another text"), (7, text + " end"), (7, text + " end"), (None, text)]
    left = order_minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [rows[0], rows[1], rows[2], rows[5]]))


def _edited(rng, words, share, word):
    """``words`` with exactly ``share`` of them replaced, at scattered places."""
    at = set(rng.sample(range(len(words)), round(share * len(words))))
    return [word() if i in at else w for i, w in enumerate(words)]


def test_copies_that_only_match_their_original_join_its_class(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "PART", 20)
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    original = [word() for _ in range(200)]
    rows = [(i, " ".join(original if i == 300 else _edited(rng, original, 0.15, word))) for i in range(600)]
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = sum(r.class_id == 0 for r in found)
    assert len(found) == 600 and linked >= 594


def test_similar_pairs_share_a_sketch():
    rng = random.Random(12)
    word = lambda: rng.getrandbits(63)
    keys = lambda words: {*order_minhash.order_sketches(np.array(words, np.uint64)).tolist(),
                          *order_minhash.short_keys(np.array(words, np.uint64)).tolist()}
    for share, least in ((0.1, 0.99), (0.15, 0.98), (0.2, 0.95)):
        texts = [[word() for _ in range(300)] for _ in range(300)]
        assert sum(bool(keys(t) & keys(_edited(rng, t, share, word))) for t in texts) >= least * 300
    for n in range(5, 65):
        for _ in range(20):
            text = [word() for _ in range(n)]
            assert keys(text) & keys(_edited(rng, text, n // 5 / n, word))


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in order_minhash.components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_text_counts_match_plain_python(docs, texts):
    for row in host_rules.judge_documents(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        covered = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (row.base_failed and row.kept)


def test_a_host_whose_documents_fail_is_rejected_whole(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, "fine") for i in range(200)] + [(200 + i, "junk" if i else good, "bad") for i in range(200)]
    rows.append((900, "junk", "single"))
    verdicts = {r.doc_id: r for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert verdicts[0].kept and not verdicts[200].base_failed and not verdicts[200].kept
    assert verdicts[900].host_rate < 1


def test_personal_data_is_found_and_masked(spark):
    rows = [(1, "write to a.b@mail.example.org, é 10.0.0.300 or 10.0.0.30"), (2, None), (3, "card 4111 1111 1111 1111 now"),
            (4, "call +1 (555) 010-9999 please"), (5, 'token = "' + "0a1b2c3d" * 5 + '"')]
    rows += [(10 + i, f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}" ok') for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert found[1] == "write to <EMAIL>, é 10.0.0.300 or <IP>" and found[2] is None
    assert found[3] == "card <CARD> now" and found[4] == "call <PHONE> please" and found[5] == 'token = "<SECRET>"'


def _plain_spans(text):
    """Strict matches by Python's ``re``: start, place of the kind, end."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else (2 * int(c)) // 10 + 2 * int(c) % 10 for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(part) < 256 for part in f.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda f: 14 <= len(digits(f)) <= 19 and luhn(digits(f))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: 10 <= len(digits(f)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if valid(m[0]))


def test_strict_spans_match_plain_python(spark):
    rng = random.Random(9)
    # Made-up pieces that join to valid and broken addresses, cards and numbers.
    pieces = ["a.b@c.org", "@", ".", "1", "12", "255", "+1", "+", " ", "  ", "-", "(", ")", "4111 1111 1111 1111", "é", "😀", "x", "10.0.0.1"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(600)]
    texts += ["+1  2  3  4  5  6  7  8  9  0", "😀 a@b.cd +1 555 010 9999 " * 2000, "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = [1.0] + [0.0] * (len(personal_data.LABELERS) + len(personal_data.KINDS))  # accepts every candidate
    rows = personal_data.find_spans(table, weights).withColumn("masked", personal_data.mask_spans(F.col("text"), F.col("spans")))
    for row in rows.collect():
        base, spans = ([tuple(s) for s in each] for each in (row.base, row.spans))
        assert base == _plain_spans(row.text or ""), row.text
        if len(spans) < 100:
            more = [s for s in spans if s not in base]
            assert set(base) <= set(spans) and not any(s[0] < b[2] and b[0] < s[2] for s in more for b in base)
        masked, at = "", 0
        for start, kind, end in spans:
            if start >= at:
                masked += row.text[at:start] + f"<{personal_data.KINDS[kind].upper()}>"
            at = max(at, end)
        assert row.masked == (None if row.text is None else masked + row.text[at:])


def test_passing_documents_stay_and_no_text_is_shuffled(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, "fine") for i in range(100)] + [(100 + i, "junk" if i else good, "bad") for i in range(100)]
    rows += [(300, good, None), (301, None, None), (0, good, "fine")]
    left = host_rules.keep_passing(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.doc_id for r in left.collect()) == [0, *range(100), 300]
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()


def test_texts_with_a_common_beginning_fall_into_several_ranges(spark):
    table = spark.range(320).select(F.format_string("https://host.example/%03d", "id").alias("url")).union(
        spark.range(80).select(F.lit(None).cast("string")))
    cuts = hilbert.text_cuts(table, "url", [0.1, 0.25, 0.5, 0.75])
    assert cuts == ["", *(f"https://host.example/{i:03}" for i in (19, 119, 219))]


def test_neighbours_on_the_curve_differ_by_one_cell():
    cells = sorted((hilbert.hilbert_place((a, b, c), 2), (a, b, c)) for a in range(4) for b in range(4) for c in range(4))
    assert [place for place, _ in cells] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(docs, texts):
    size = {"size": F.length("text"), "source": F.col("source")}
    shards = {}
    for r in hilbert.hilbert_shards(docs, size, 7, ["doc_id"]).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values()) and len(shards) == 7


def test_attention_learns_labels_that_one_passage_decides(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        words = [rng.choice(["plain", "words", "here", "again", "other"]) + str(rng.randint(0, 99)) for _ in range(300)]
        if i % 2:
            words[64:128] = ["$$$###"] * 64
        rows.append((i, " ".join(words), 1 - i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = passage_attention.train(table, table.where("doc_id < 200").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in passage_attention.score_documents(table, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300)) >= 95


def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = {"search": {"properties": {"query": "string", "limit": "integer"}, "required": ["query"]}}
    rows = [(1, 3, "assistant", "b", "a", "search", '{"query": "x", "limit": 2}'), (1, 5, "assistant", "a", None, "search", '{"limit":"2"}'),
            (1, 6, "tool", "a", None, None, '{"z":1, "a":[]}'), (1, 8, "tool", "q", None, None, "x"),
            (2, 1, "assistant", "a", "b", "search", "{"), (2, 2, "assistant", "b", "a", "other", "{}"), (None, 1, "tool", "a", None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, call_id string, parent_id string, name string, content string")
    found = tool_calls.link_tool_calls(table.union(table), tools).orderBy("conv_id", "after", "depth", "call_id").collect()
    assert [(r.conv_id, r.call_id, r.status) for r in found] == [
        (1, "a", "linked"), (1, "b", "unanswered"), (1, "q", "orphan"), (2, "a", "unanswered"), (2, "b", "unanswered")]
    assert found[0].record == '{"arguments":{"limit":"2"},"id":"a","name":"search","result":{"a":[],"z":1}}'
    assert found[0].errors == ["query is missing", "limit is not integer"] and found[1].errors == []
    assert found[3].errors == ["not json", "cyclic"] and found[4].errors == ["unknown tool", "cyclic"]
