"""Languages of a text as a mixture, fitted by expectation-maximisation.

Each language has a model of byte n-grams, counted over all labelled texts. A text
is a bag of words, each drawn from one of its languages. The languages of a text are
added one by one, the most likely first, as long as the likelihood less a penalty for
each language (the Bayesian information criterion) rises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import PUNCTUATION, mix, text_blocks

GRAM = 4
SLOTS = 1 << 16
ROUNDS = 12
UNDETERMINED = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[PUNCTUATION] = 32
_LOWER[48:58] = 32


def _gram_slots(data: np.ndarray) -> np.ndarray:
    """Slot of the n-gram that ends at each byte; digits and signs count as spaces."""
    data = np.concatenate([np.full(GRAM - 1, 32, np.uint8), _LOWER[data]]).astype(np.uint32)
    code = data[GRAM - 1:].copy()
    for back in range(1, GRAM):
        code |= data[GRAM - 1 - back:len(data) - back] << np.uint32(8 * back)
    return (mix(code.astype(np.uint64)) & np.uint64(SLOTS - 1)).astype(np.int32)


class LanguageModels:
    """Log-likelihood of each n-gram slot under each language."""

    def __init__(self, languages: list[str], log_likelihood: np.ndarray):
        self.languages = languages
        self.log_likelihood = log_likelihood  # slots x languages


def learn(labelled: DataFrame) -> LanguageModels:
    """Count the n-grams of all rows of `labelled` (`text`, `lang`); null `lang` is left out."""
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in text_blocks(batch.column("text")):
                names, own = np.unique(langs[first:last], return_inverse=True)
                places = np.repeat(own, np.diff(offsets)) * SLOTS + _gram_slots(data)
                counts = np.bincount(places, minlength=len(names) * SLOTS)
                for name, row in zip(names, counts.reshape(len(names), SLOTS)):
                    totals[name] = totals.get(name, 0) + row
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(counts[used], pa.int64())], names=["lang", "slot", "n"])

    counts = (labelled.mapInArrow(count, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((SLOTS, len(languages)), 0.1)
    column = {lang: i for i, lang in enumerate(languages)}
    table[counts["slot"], counts["lang"].map(column)] += counts["n"]
    return LanguageModels(languages, np.log(table / table.sum(0)).astype(np.float32))


def _mixture(likely: np.ndarray, text: np.ndarray, starts: np.ndarray, allowed: np.ndarray,
             counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text and the text's log-likelihood.

    `likely` (words x languages) is relative to the best language of each word."""
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        part = likely * share[text]
        total = part.sum(1, keepdims=True)
        share = np.add.reduceat(part / total, starts) / counts[:, None]
    total = (likely * share[text]).sum(1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-30)), starts)


def fit(data: np.ndarray, offsets: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Share of each language in each text (rows of zeros for texts without words)."""
    shares = np.zeros((len(offsets) - 1, models.shape[1]), np.float32)
    if not len(data) or not models.shape[1]:
        return shares
    letters = _LOWER[data] != 32
    new = np.zeros(len(data), bool)
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    # A word and the signs after it are one draw; its end tells as much as its start.
    begin = np.flatnonzero(letters & (new | ~np.concatenate([[False], letters[:-1]])))
    if not len(begin):
        return shares
    text = np.searchsorted(offsets, begin, "right") - 1
    score = np.add.reduceat(models[_gram_slots(data)], begin)
    likely = np.exp(np.maximum(score - score.max(1, keepdims=True), -60))
    rows, starts, counts = np.unique(text, return_index=True, return_counts=True)

    # One language: the sum over its words. Then add the next as long as it pays.
    at = np.repeat(np.arange(len(rows)), counts)
    alone = np.add.reduceat(np.log(likely), starts)
    everything, _ = _mixture(likely, at, starts, np.ones((len(rows), likely.shape[1])), counts)
    order = np.argsort(-everything, 1, kind="stable")
    best = np.zeros_like(everything)
    first = alone.argmax(1)
    best[np.arange(len(rows)), first] = 1
    reached = alone.max(1)
    open_ = np.arange(len(rows))
    allowed = best > 0
    for size in range(2, likely.shape[1] + 1):
        # The likeliest language that the set lacks.
        ranked = np.take_along_axis(allowed[open_], order[open_], 1)
        following = order[open_, (~ranked).argmax(1)]
        wider = allowed[open_].copy()
        wider[np.arange(len(open_)), following] = True
        words = np.isin(at, open_) if len(open_) < len(rows) else slice(None)
        own = np.repeat(np.arange(len(open_)), counts[open_])
        begins = np.concatenate([[0], np.cumsum(counts[open_])[:-1]])
        share, value = _mixture(likely[words], own, begins, wider.astype(float), counts[open_])
        pays = value - reached[open_] > np.log(counts[open_] + 1)
        open_, share, value, wider = open_[pays], share[pays], value[pays], wider[pays]
        if not len(open_):
            break
        best[open_], reached[open_], allowed[open_] = share, value, wider
    shares[rows] = best
    return shares


def language_of(text: Column, models: LanguageModels) -> Column:
    """The languages of a whole text: `lang_pred`, `score` and `lang_shares`.

    `lang_pred` is the language with the largest share and `score` that share; the
    shares of all languages found are in `lang_shares`. A text that is null or has no
    letter is `und` with a score of 0.
    """
    shared = SparkSession.active().sparkContext.broadcast((models.languages, models.log_likelihood))

    @F.arrow_udf("struct<lang_pred:string,score:double,lang_shares:map<string,double>>")
    def predict(texts: pa.Array, letters: pa.Array) -> pa.Array:
        languages, table = shared.value
        blocks = [fit(data, offsets, table) for _, _, data, offsets in text_blocks(texts)]
        found = []
        for row, known in zip(np.concatenate(blocks), letters.to_pylist()):
            if known and languages:
                top = int(row.argmax())
                found.append({"lang_pred": languages[top], "score": float(min(row[top], 1)),
                              "lang_shares": [(languages[i], float(row[i]))
                                              for i in np.flatnonzero(row)]})
            else:
                found.append({"lang_pred": UNDETERMINED, "score": 0.0, "lang_shares": []})
        return pa.array(found, pa.struct({"lang_pred": pa.string(), "score": pa.float64(),
                                          "lang_shares": pa.map_(pa.string(), pa.float64())}))

    return predict(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
