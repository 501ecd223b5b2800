"""Training-data jobs over whole tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``documents``, ``labels``, ``pages``, ``embeddings`` and
``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.llm import (alignment, byte_pair, divergence, hamming_search, interpolation, language, mixing, near_copies,
                          page_text, personal_data, toxicity, vector_copies)
from landfall.llm.tables import fold, table


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, learned from those outside fold 2 of 7."""
    held_out = fold(F.col("doc_id"), 7)
    return interpolation.score_texts(table(spark, folder, "documents"), train=held_out != 2, aside=held_out == 3)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture as large as the corpus, with up to four passes over small sources."""
    return mixing.mix(mixing.by_domain(table(spark, folder, "documents")), mixing.LEVELS, mixing.WEIGHTS)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    return toxicity.document_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of five words."""
    return near_copies.near_copies(table(spark, folder, "documents"), percent=85)


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return hamming_search.search(table(spark, folder, "embeddings"), lambda key: key % 100 == 0)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language.document_languages(table(spark, folder, "documents"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors whose cosine is 0.9 or more."""
    return vector_copies.near_vectors(table(spark, folder, "embeddings"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(table(spark, folder, "pages"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of their decoded bytes."""
    return byte_pair.encode_documents(table(spark, folder, "documents"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source stray from those of its language and of the other sources."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return alignment.aligned_documents(table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of e-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.document_identifiers(table(spark, folder, "documents"))
