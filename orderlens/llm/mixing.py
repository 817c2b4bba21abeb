"""Mixing documents to target token totals per domain, with soft membership.

A classifier learnt from a labelled table gives each document a probability for each
domain. Every document then gets a rate (how often to use it, 0 or more) such that the
expected tokens of each domain match the targets: projected-gradient least squares,
started at a rate of 1, so that rates stray no further from 1 than needed. Each step
is one aggregation over a slim table; only one number per domain leaves the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored, text_digest

FEATURES = 1 << 15
MOST_LABELLED = 20_000


def _sample(labels: DataFrame, domains: list[str], most_labelled: int) -> DataFrame:
    """The labelled documents to learn from, each with one of `domains`."""
    return (labels.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.min("domain").alias("domain"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))


def predict_domains(documents: DataFrame, labels: DataFrame, domains: list[str],
                    most_labelled: int = MOST_LABELLED) -> DataFrame:
    """`doc_id`, `digest` of the text, `tokens` (words) and `shares`, one for each of `domains`.

    `labels` has `doc_id` and `domain`. The classifier learns from `most_labelled` of its
    rows at most, picked by a hash of `doc_id`; it then reads every whole text. A domain
    without labelled documents has a share of 0. Null texts count as empty. Repeated rows
    each get their shares.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    number = {name: i for i, name in enumerate(domains)}
    sample = _sample(labels, domains, most_labelled)
    label = F.coalesce(*(F.when(F.col("domain") == d, F.lit(float(i))) for d, i in number.items()))
    known = stored(documents.select("doc_id", text.alias("text"))
                   .join(F.broadcast(sample), "doc_id").select("text", label.alias("label")), "labelled")
    rows = documents.select("doc_id", text.alias("text"), text_digest(text).alias("digest"),
                            F.monotonically_increasing_id().alias("row"))
    seen = sorted(r[0] for r in known.select("label").distinct().collect())
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+")
    terms = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    if len(seen) < 2:
        fixed = F.array(*(F.lit(1.0 if seen == [float(i)] else 0.0) for i in range(len(domains))))
        return stored(words.transform(rows).select("doc_id", "digest", "row", F.size("words").alias("tokens"),
                                                   fixed.alias("shares")), "domain-shares")
    model = Pipeline(stages=[words, terms, LogisticRegression(
        maxIter=30, regParam=0.001, standardization=False, family="multinomial")]).fit(known)
    shares = vector_to_array("probability")
    all_shares = F.array(*(F.coalesce(F.get("p", F.lit(i)), F.lit(0.0)) for i in range(len(domains))))
    return stored(model.transform(rows)
                  .select("doc_id", "digest", "row", F.size("words").alias("tokens"), shares.alias("p"))
                  .select("doc_id", "digest", "row", "tokens", all_shares.alias("shares")), "domain-shares")


def totals(documents: DataFrame, domains: int, rate: Column | float = 1.0) -> np.ndarray:
    """Expected tokens of each domain if every document is used `rate` times."""
    weight = F.col("tokens") * (rate if isinstance(rate, Column) else F.lit(rate))
    row = documents.agg(*(F.sum(weight * F.col("shares")[i]) for i in range(domains))).first()
    return np.array([x or 0.0 for x in row])


def fit_rates(documents: DataFrame, targets: list[float], steps: int = 12,
              precision: float = 0.001) -> DataFrame:
    """`documents` (`tokens`, `shares`) with `rate`, fitted to token totals `targets`.

    Stops when no domain is off by more than `precision` of all tokens asked for, or after
    `steps`. Targets that the documents cannot reach are met as nearly as least squares
    allows. A document without tokens has the rate of its shares all the same.
    """
    k, wanted = len(targets), np.array(targets, float)
    shares = [F.col("shares")[i] for i in range(k)]
    rate: Column = F.lit(1.0)
    for _ in range(steps):
        used = F.when(rate > 0, F.col("tokens")).otherwise(0)
        sums = documents.agg(*(F.sum(F.col("tokens") * rate * p) for p in shares),
                             *(F.sum(used * p * q) for p in shares for q in shares)).first()
        sums = np.array([x or 0.0 for x in sums])
        off = sums[:k] - wanted
        if np.abs(off).max() <= precision * max(wanted.sum(), 1):
            break
        # The step is scaled by how the totals respond, so that a few steps are enough.
        step = np.linalg.lstsq(sums[k:].reshape(k, k), off, rcond=1e-6)[0]
        rate = F.greatest(F.lit(0.0), rate - sum(p * F.lit(float(s)) for p, s in zip(shares, step)))
    return documents.withColumn("rate", rate)


def copies(rate: Column, key: Column) -> Column:
    """Whole number of uses, `rate` on average: the fraction decides by a hash of `key`."""
    return F.floor(rate + F.pmod(F.xxhash64(key), F.lit(1 << 20)) / float(1 << 20)).cast("int")


def without_domains(documents: DataFrame, labels: DataFrame, domains: list[str],
                    unwanted: list[str]) -> DataFrame:
    """`documents`, all columns, mixed so that the `unwanted` domains fall away.

    The targets are the totals of the documents whose likeliest domain is wanted. A
    document stays if its rate is nearer to 1 than to 0; none is repeated. With labels of
    fewer than two domains nothing can be learnt: only documents labelled as unwanted go.
    """
    seen = (_sample(labels, domains, MOST_LABELLED).join(documents.select("doc_id"), "doc_id", "left_semi")
            .select("domain").distinct())
    if seen.count() < 2:
        named = labels.where(F.col("domain").isin(unwanted)).select("doc_id")
        return documents.join(named, "doc_id", "left_anti").select(documents.columns)
    scored = predict_domains(documents, labels, domains)
    likeliest = F.array_position("shares", F.array_max("shares")) - 1
    bad = likeliest.isin([domains.index(d) for d in unwanted])
    wanted = totals(scored, len(domains), F.when(bad, 0.0).otherwise(1.0))
    dropped = stored(fit_rates(scored, list(wanted)).where("rate < 0.5").select(
        F.col("doc_id").alias("dropped_id"), F.col("digest").alias("dropped_digest")).distinct(),
        "dropped-documents")
    # Ids can be null or repeated, so the text has to be the same too.
    return documents.alias("documents").join(
        dropped.alias("dropped"), F.col("documents.doc_id").eqNullSafe(F.col("dropped.dropped_id"))
        & (text_digest(F.col("documents.text")) == F.col("dropped.dropped_digest")), "left_anti")
