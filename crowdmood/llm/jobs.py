"""Jobs of ``(spark, data_dir)`` over the landed corpus tables.

Each reads whole tables, applies one operator of this package and returns its
result, with digests in place of long texts and token lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from . import bpe, byte_bpe, centroids, chat, embedding_dedup, packing, simhash, substring_dedup, term_counts, token_files, topk, toxicity
from .workspace import new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_bpe(folder: str | None = None) -> str:
    """The word-level BPE definition in a folder of tokenizers (default: TOKENIZER_DIR)."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both show that a change of code kept the ids."""
    definition = word_bpe()
    encoded = bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), definition)
    digest = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return bpe.decode(digest, definition).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_token_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document with a multilingual byte-level vocabulary; digests of both."""
    ranks = byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    digest = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode(digest, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, to find odd or mislabelled ones."""
    return term_counts.divergence(table(spark, data_dir, "documents"))


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each."""
    docs = table(spark, data_dir, "documents")
    path = new_folder(spark, "tokens")
    token_files.write(docs, word_bpe(), path, end=2)
    found = token_files.read(spark, path, docs.schema["doc_id"]).select(
        "doc_id", "part", "place", "before", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
    return found.join(token_files.starts(spark, path), ["part", "place"]).select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str, tokens: int = 2048) -> DataFrame:
    """Every document's pieces with the training sequence and the place in it that each gets."""
    cut = packing.pieces(table(spark, data_dir, "documents"), word_bpe(), tokens, end=0)
    return packing.pack(cut, tokens)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), words=3, bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_repeated_passages(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """How many words each document has and loses to earlier documents, and a digest of those it keeps."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, window).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(key: str = "doc_id"):
    """One key in five, by its checksum; a model never learns from their labels."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model of the labels outside the held-out fifth."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    tagged = toxicity.tag(docs.select("doc_id", "text"), toxicity.train(docs, labels.where(~held_out())))
    return tagged.select("doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.col("toxicity.places").alias("places"))


def embedding_groups(spark: SparkSession, data_dir: str, least: float = 0.93) -> DataFrame:
    """Every embedding's near-duplicates under the same label: how many, and which one stands for them."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"), least)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The highest inner products of a fixed set of queries, every fiftieth key, with all embeddings."""
    rows = table(spark, data_dir, "embeddings")
    return topk.top_k(rows, rows.where(F.col("vec_id") % 50 == 0), k)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of embeddings, the same on every run and cluster, for sampling and review by topic."""
    return centroids.k_means(table(spark, data_dir, "embeddings"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Every conversation as a transcript, with digests of what is read back from it."""
    done = chat.transcripts(chat.threads(rows))
    turns, loss = chat.read_turns(F.col("transcript")), chat.read_loss(F.col("transcript"), F.col("loss"))
    done = done.select("tree", "transcript", turns.alias("turns"), F.array_join(loss, "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("transcript").cast("long").alias("formatted_chars"))
