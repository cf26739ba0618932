"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the
whole table: ``documents``, ``pages``, ``embeddings``, ``benchmark``,
``labels`` and ``conversations`` lie there as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import language_id, toxicity
from shelfscope.llm.branches import branch, id_digests
from shelfscope.llm.decontamination import benchmark_leaks
from shelfscope.llm.near_duplicates import near_duplicates
from shelfscope.llm.page_text import extract_main_text
from shelfscope.llm.piece_encoding import PieceTable, encode_documents
from shelfscope.llm.prefix_trie import numbered_turns, prefix_trie
from shelfscope.llm.repeated_spans import removal_digests
from shelfscope.llm.samples import id_remainder
from shelfscope.llm.secrets import ACCESS, ASSIGN, FORMAT, HEX, find_secrets, learn_formats, span_list
from shelfscope.llm.token_counts import prefix_token_counts, total_tokens
from shelfscope.llm.vector_codes import codebooks_digest, compress_vectors, with_label_error
from shelfscope.llm.vector_search import top_matches, whole_number_vectors
from shelfscope.session import apply_job_settings

TOXIC_SCORE = 0.3
CONTEXT_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with item, tiles and coverage."""
    return benchmark_leaks(table(spark, data_dir, "documents"),
                           table(spark, data_dir, "benchmark")).drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every stored page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate component."""
    return near_duplicates(table(spark, data_dir, "documents")).drop("text_hash")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    return removal_digests(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The best matches among all embeddings for those whose id is divisible by ``every``."""
    vectors = whole_number_vectors(table(spark, data_dir, "embeddings"))
    return top_matches(vectors.where(F.col("vec_id") % every == 0), vectors, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    learned = labels.where(id_remainder(4) != 2).groupBy("doc_id").agg(F.max("label").alias("label"))
    model = toxicity.train(docs.select("doc_id", "text").join(learned, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(id_remainder(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from training."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train(docs.where(id_remainder(5) != 0))
    return language_id.identify_languages(docs, model).select(
        "doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = prefix_token_counts(table(spark, data_dir, "documents"), path)
    return counts.select("doc_id", "n_bytes", total_tokens().cast("long").alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, decoded again as a check."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(table(spark, data_dir, "documents"), PieceTable.from_model(path))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each branching off the first of its hundred.

    ``saved_tokens`` is what a cache of shared starts saves below a node, in characters.
    """
    turns, conversations = branch(numbered_turns(table(spark, data_dir, "conversations")))
    nodes, ends = prefix_trie(turns, conversations)
    nobody = F.sha2(F.lit(""), 256)
    return nodes.join(id_digests(ends), ["depth", "a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", nobody).alias("ends_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with what the code loses, per row and per label."""
    coded, books = compress_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    return with_label_error(coded).select("vec_id", "code", "error", "label_error",
                                          F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in every document; those found by pattern are counted by kind."""
    docs = table(spark, data_dir, "documents")
    found = find_secrets(docs, learn_formats(docs))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("spans", lambda s: s["kind"] != FORMAT)
    return found.select("doc_id", count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"),
                        count(HEX).alias("n_hex"), F.sha2(span_list(by_pattern), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
