"""From raw documents to token ids: the corpus operators one after another.

Languages are identified (texts without one go), exact and near duplicates are
reduced to one document each, toxic documents are mixed out, and what is left is
encoded. Each stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import digest_index, jobs, language_mix, mixing, near_duplicates
from orderlens.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told.

    If no document names its language, none can be learnt: every text with a letter stays.
    """
    models = language_mix.learn(docs)
    if not models.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_mix.language_of(F.col("text"), models)
    return docs.where(found["lang_pred"] != language_mix.UNDETERMINED)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return digest_index.drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix with a weight of 0 for toxic documents and the present weights for the others."""
    return mixing.without_domains(docs, jobs.read_domains(spark, sf_dir),
                                  list(jobs.DOMAIN_WEIGHTS), ["toxic"])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its other columns but the text."""
    return jobs.read_bpe(spark).encode(docs).drop("text")


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_dedup),
    ("near duplicates", near_dedup),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each result is written and reread."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
