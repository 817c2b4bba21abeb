"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder with `documents.parquet` and returns one
row per document. Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (byte_bpe, class_model, digest_index, fill_in_middle, hard_negatives,
                           language_mix, mixing, near_duplicates, phrase_index, secret_scan, shards,
                           token_counts)

#: Domains by the labels of documents, and the share of all tokens that each should have.
DOMAIN_WEIGHTS = {"good": 0.85, "plain": 0.13, "toxic": 0.02}


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`doc_id` and `domain` of the labelled documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "plain").otherwise("good")
    return spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", domain.alias("domain"))


def read_bpe(spark: SparkSession) -> byte_bpe.ByteBpe:
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.ByteBpe(spark, ranks.read_text().splitlines())


def _fold(number: int) -> Column:
    """Each document's fold: a checksum of its id, modulo `number`."""
    return F.crc32(F.col("doc_id").cast("string")) % number


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all texts with a class model that has not seen one document in seven."""
    return class_model.score_texts(read_documents(spark, tables_dir), _fold(7) != 2)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = digest_index.exact_duplicates(read_documents(spark, tables_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def domain_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the domains have their target weights."""
    domains = list(DOMAIN_WEIGHTS)
    scored = mixing.predict_domains(read_documents(spark, tables_dir),
                                    read_domains(spark, tables_dir), domains)
    total = mixing.totals(scored, len(domains)).sum()
    rated = mixing.fit_rates(scored, [w * total for w in DOMAIN_WEIGHTS.values()])
    return rated.select("doc_id", "tokens", *(F.col("shares")[i].alias(f"{d}_share")
                                              for i, d in enumerate(domains)),
                        "rate", mixing.copies(F.col("rate"), F.col("row")).alias("copies"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all texts: counts by form, and all spans as kind:start:end."""
    found = secret_scan.find_secrets(read_documents(spark, tables_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all texts, by models that have not seen one document in three."""
    documents = read_documents(spark, tables_dir)
    models = language_mix.learn(documents.where(_fold(3) != 1))
    found = documents.select("doc_id", (_fold(3) == 1).alias("held_out"),
                             language_mix.language_of(F.col("text"), models).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all texts and decode them again: token counts and digests of both."""
    bpe = read_bpe(spark)
    coded = bpe.encode(read_documents(spark, tables_dir).select("doc_id", "text"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of all texts."""
    pieces = token_counts.pieces_by_rank(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    counted = token_counts.count_tokens(read_documents(spark, tables_dir).select("doc_id", "text"), pieces)
    return counted.select("doc_id", "n_tokens")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near equal bytes."""
    placed = shards.assign_shards(read_documents(spark, tables_dir), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of all documents, and which one of each stays."""
    return near_duplicates.near_duplicates(read_documents(spark, tables_dir)).drop("digest")


def gap_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All texts with their middle moved to the end, and digests of what they restore to."""
    moved = fill_in_middle.fill_in_middle(read_documents(spark, tables_dir).select("doc_id", "text"))
    cut = F.col("fim.form") != "plain"
    return moved.select(
        "doc_id", F.col("fim.tokens").alias("n"), "fim.form",
        F.when(cut, F.col("fim.start")).alias("prefix_chars"),
        F.when(cut, F.col("fim.stop") - F.col("fim.start")).alias("middle_chars"),
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and passages that each document shares with the benchmark."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = phrase_index.contamination(read_documents(spark, tables_dir), items)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with one label in seven moved on by one.

    Components are compared as whole numbers of 1/256.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return hard_negatives.hard_negatives(
        rows.select("vec_id", label.alias("label"), vector.alias("vector")), F.col("vec_id") % 100 == 0)
