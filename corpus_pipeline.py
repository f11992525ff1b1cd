"""Corpus preparation from raw documents to encoded training text, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the same columns; the last one adds the token ids.  ``run`` applies them
in order to the ``documents`` table of a folder.  Every stage's result is
written as a Parquet table under the session's shared folder and read again,
so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, exact_dedup, jaccard_join, mixing, toxicity
from vitrine.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.3; the model learns from the folder's labels."""
    model = toxicity.train_on_folder(spark, sf_dir)
    return toxicity.score(docs, model, score_col="_toxicity").where("_toxicity < 0.3").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return exact_dedup.unique_documents(exact_dedup.build_index(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles.

    Rows are told apart by id and text together, so a row without an id, or
    with one that other texts share, stays or goes by its own text.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    groups = jaccard_join.similar_groups(rows, words=5, percent=80)
    others = groups.where("doc_id != component_id")
    return docs.alias("d").join(others.alias("o"), F.xxhash64("d.doc_id", "d.text") == F.col("o.doc_id"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 in turn.

    A document that the mix takes twice is two rows.
    """
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
