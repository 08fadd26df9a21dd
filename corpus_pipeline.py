"""Prepares a document collection for training, stage by stage.

Toxic documents go; one document of each group of near copies stays; documents
that hold benchmark passages go; sources are mixed to their target weights; the
result is written as token ids.  Every stage but the last returns the columns of
``documents``, whatever further columns there are and however they are called.
Null texts count as empty ones and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm import decontamination, mixture, similar, token_store, toxicity
from lakeshape.llm.staging import shielded
from lakeshape.session import lake_table, new_path, settled


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    Empty texts stay, repeated rows are judged alike, and with too few labels to learn
    from nothing is rejected.
    """
    model = toxicity.fit_from_lake(docs, lake_table(spark, sf_dir, "labels"))
    rows, restored = shielded(docs, "text")
    return restored(model.score(rows).where(F.col("score") < toxicity.THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share four fifths of their five-word shingles, directly or by links.

    The one with the smallest id stays.  Rows are judged by themselves: of repeated rows one
    stays, also where they have no id.  Texts without words are no copies of each other.
    ``docs`` is a table read from files: a row is told by its place in them.
    """
    placed = docs.withColumn("__row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    rows, restored = shielded(placed, "text", "doc_id", "__row")
    groups = settled(spark, "groups", lambda: similar.similar_texts(rows.select(F.col("__row").alias("doc_id"), "text")))
    groups = groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    stays = groups.groupBy("component_id").agg(smallest.alias("__row"))
    return restored(rows.join(stays, "__row", "left_semi")).drop("__row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item; texts without words stay, repeated rows are judged alike."""
    rows, restored = shielded(docs, "text")
    return restored(decontamination.find_passages(rows, lake_table(spark, sf_dir, "benchmark")).where("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the mix takes; a document taken twice gives two rows, one without words none.

    Documents without a source are a source of their own; repeated rows are documents of their own.
    """
    return mixture.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in binary shards, and where each document lies in them.

    Rows that share an id, or have none, are records of their own.  The shards stay when
    the run ends.
    """
    path = new_path(spark, "corpus-tokens")
    token_store.write_token_store(docs, path, token_store.default_tokenizer())
    return token_store.read_token_store(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a lake folder, each written before the next one reads it."""
    def stages() -> DataFrame:
        docs = lake_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            docs = settled(spark, name.replace(" ", "-"), lambda stage=stage, docs=docs: stage(spark, docs, sf_dir))
        return docs

    return settled(spark, "corpus", stages)
