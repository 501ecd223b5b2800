"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept and returns a table,
which is stored and read back before the next begins.

The first stage numbers the rows that it keeps.  Later stages tell documents apart
by that number, so rows that share a ``doc_id`` or have none are documents of
their own.  All further columns of the documents pass through the stages, whatever their
names; only those that begin with ``corpus_`` are the pipeline's own.  The last stage
returns the ids of the tokens instead.  Without documents, all stages return empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.llm import byte_pair, language, mixing, near_copies, toxicity
from landfall.llm.tables import table
from landfall.session import work_dir


#: Column with the number of a row.
ROW = "corpus_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not call toxic, each with a number of its own."""
    model = toxicity.learn_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model, out="corpus_toxicity").where(
        F.col("corpus_toxicity") < toxicity.TOXIC).select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters; ``lang`` becomes the likeliest of the learned languages."""
    found = language.with_language(docs, language.learn_languages(docs), out="corpus_language")
    predicted = F.col("corpus_language.lang_pred")
    return found.where(predicted != language.UNKNOWN).withColumn("lang", predicted).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    groups = near_copies.near_copies(docs.select(F.col(ROW).alias("doc_id"), "text"))
    return docs.join(groups.where("kept").select(F.col("doc_id").alias(ROW)), ROW).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the target weights; short sources are read twice."""
    chosen = mixing.mix(mixing.by_domain(docs), mixing.LEVELS, mixing.WEIGHTS, epochs=2, key=ROW)
    # A row is chosen once for each epoch.
    return docs.join(chosen.select(ROW), ROW).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's packed token ids, with the check that they decode to its text."""
    ids = byte_pair.with_token_ids(docs.select("doc_id", "lang", "source", "text"), decoded="decoded")
    return ids.select("doc_id", "lang", "source", "token_ids",
                      (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                      (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded corpus."""
    docs = table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
