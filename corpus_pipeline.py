"""Prepare a training corpus: filter, deduplicate, mix and tokenize documents.

Each stage is a function of ``(spark, docs, sf_dir)``, ``sf_dir`` being the
folder with the input tables. Its result is stored as Parquet and read again
as the ``docs`` of the next stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm import bpe, mixing, near_copies, passages, quality
from centroidal.llm.rows import with_position
from centroidal.session import fresh_dir
from centroidal.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    net = quality.fit_quality(docs, quality.training_labels(spark, sf_dir))
    scored = quality.score_quality(docs, net).where(F.col("score") >= quality.THRESHOLD)
    return scored.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near copies."""
    return near_copies.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that stand in an earlier document too."""
    return passages.without_repeats(docs)


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents as the mix of sources asks, in the order of training."""
    return mixing.training_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, the text they decode to, and its ``position`` in the order of training.

    ``docs`` is the stored result of the stage before, whose files hold that order.
    """
    placed = with_position(docs.select("doc_id", "text"))
    return bpe.encode_and_decode(placed, keep=["position"])


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_copy),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", order_for_training),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
