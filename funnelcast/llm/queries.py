"""Jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm import (block_names, elias_fano, hilbert, host_rules, importance, merge_tree, merkle, order_minhash,
                            packing, passage_attention, personal_data, toxicity)
from funnelcast.llm.word_ids import tokenizer_path
from funnelcast.session import fresh_path
from funnelcast.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def token_file_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies, with a checksum of its ids."""
    path = fresh_path(spark, "token-files")
    elias_fano.write_token_files(documents(spark, sf_dir), path, tokenizer_path(WORD_TOKENIZER), end_id=2)
    return elias_fano.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    path = tokenizer_path(WORD_TOKENIZER)
    decoded = merge_tree.decode_documents(merge_tree.encode_documents(documents(spark, sf_dir), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def packed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into windows of 2048 tokens; where each piece lies, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, sf_dir), tokenizer_path(BYTE_TOKENIZER), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def curve_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of equal row counts along a curve through language, source and size."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, sf_dir).select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    dimensions = {name: F.col(name) for name in ("lang", "source", "size")}
    placed = hilbert.hilbert_shards(rows, dimensions, 40, tie=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "curve")


def copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return block_names.exact_groups(documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document, and whether its text and its host pass."""
    return host_rules.judge_documents(documents(spark, sf_dir))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict matches, their digest, and all spans found."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    found = personal_data.find_spans(docs, personal_data.fit_labelers(docs))
    counts = [F.size(F.filter("base", lambda s, i=i: s["kind"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text("base"), 256).alias("base_sha256"),
                        personal_data.spans_text("spans").alias("spans"))


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and which document of it stays."""
    return order_minhash.near_duplicate_classes(documents(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; the other third is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    docs = documents(spark, sf_dir)
    scores = passage_attention.score_documents(docs, passage_attention.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight of every document towards the texts of ``benchmark``, and the rank of the tenth that is drawn."""
    drawn = importance.resample(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"), percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def manifest_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a manifest of all documents and check a later state of them, in which a seventh has one character more."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return merkle.row_digest("doc_id", "source", "lang", n_chars, "text")

    leaves = documents(spark, sf_dir).select(
        F.col("doc_id").alias("name"), F.col("lang").alias("tree"), digest(F.col("n_chars")).alias("digest"),
        F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"))
    path = fresh_path(spark, "manifest")
    merkle.write_manifest(leaves, path)
    root = F.lit(merkle.manifest_root(spark, path))
    found = merkle.proofs(spark, path).withColumn(
        "folded_root", merkle.folded(F.coalesce("changed", "digest"), "steps"))
    return found.select(
        F.col("name").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(merkle.siblings("steps"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == root).alias("verified"), F.col("tree").alias("lang"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the other quarter is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    docs = documents(spark, sf_dir)
    scores = toxicity.score_documents(docs, toxicity.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
