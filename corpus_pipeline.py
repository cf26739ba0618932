"""A training corpus from raw documents, stage by stage.

``STAGES`` names the stages in order.  Each function takes ``(spark, docs,
data_dir)`` and returns a DataFrame; :func:`run` writes every stage's result to
the shared work folder and reads it back as the next stage's ``docs``, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import language_id
from shelfscope.llm.decontamination import without_leaks
from shelfscope.llm.jobs import table
from shelfscope.llm.near_duplicates import keep_one_of_each
from shelfscope.llm.piece_encoding import PieceTable, encode_documents
from shelfscope.llm.repeated_spans import without_repeats
from shelfscope.session import apply_job_settings, new_output_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    apply_job_settings(spark)
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share four fifths of their shingles."""
    return keep_one_of_each(docs, threshold=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of more than 50 words, or of 400 bytes, that stand in several places."""
    return without_repeats(docs, over_words=50)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left; the vocabulary lies in the folder named by TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, PieceTable.from_model(path))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_output_dir(spark, f"corpus-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
