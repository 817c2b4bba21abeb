"""Log-probability of texts under a class-based n-gram model (Brown et al.).

The probability of a word is that of its class after the class before, times that of
the word within its class. Words get their classes by exchange: in each round every word
moves to the class that most raises the likelihood of the training texts. The counts that
a round needs are gathered from all training texts in parallel; the exchange itself works
on a table whose size is fixed by the parameters.

Frequent words are units of their own. Rarer words share a unit with those of the same
ending, so that every word has a class, and count within it with one count added. Both
kinds of probability are smoothed, so unseen words and transitions have one too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.llm.words import mix, text_blocks, word_hashes

CLASSES = 32
ROUNDS = 6
#: A word has its own unit if it makes up this share of all tokens.
OWN_UNIT = 1 / 8192
ENDINGS = 1024
#: Counts of words with at least this share are sent to all tasks; others are joined.
SHARED = 1 / (1 << 22)
#: Words whose counts a task gathers before it passes them on, and texts taken at a time.
HELD_WORDS, SLICE = 1 << 20, 1000


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _ending_unit(ending: np.ndarray) -> np.ndarray:
    return (mix(ending.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)


def _summed(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each word of several counts."""
    words, endings, n = (np.concatenate(column) for column in zip(*parts))
    words, at, own = np.unique(words, return_index=True, return_inverse=True)
    return words, endings[at], np.bincount(own, n).astype(np.int64)


def _counted(words: np.ndarray, endings: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(_signed(words)), pa.array(endings), pa.array(n)],
                                      names=["word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """`word` (hash), `ending` (its unit if rare) and `n`, over all rows of `texts`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                words, _, endings = word_hashes(data, offsets)
                words, at, n = np.unique(words, return_index=True, return_counts=True)
                parts.append((words, _ending_unit(endings[at]), n))
                held += len(words)
                if held > HELD_WORDS:
                    parts = [_summed(parts)]
                    held = len(parts[0][0])
                    if held > HELD_WORDS // 2:
                        yield _counted(*parts.pop())
                        held = 0
        if parts:
            yield _counted(*_summed(parts))

    return (texts.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def exchange(classes: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One round: move each unit to its best class, the most frequent units first.

    `after` and `before` (units x classes) count the classes after and before each unit.
    The last unit, the end of a text, keeps its class.
    """
    def f(x):
        return x * np.log(np.maximum(x, 1e-9))

    classes = classes.copy()
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, after)
    for unit in np.argsort(-after.sum(1), kind="stable"):
        if unit == len(classes) - 1 or not after[unit].any():
            continue
        own, a, b = classes[unit], after[unit], before[unit]
        pairs[own] -= a
        pairs[:, own] -= b
        np.maximum(pairs, 0, out=pairs)
        gain = ((f(pairs + a) - f(pairs)).sum(1) + (f(pairs + b[:, None]) - f(pairs)).sum(0)
                - f(pairs.sum(1) + a.sum()) + f(pairs.sum(1))
                - f(pairs.sum(0) + b.sum()) + f(pairs.sum(0)))
        gain[classes[-1]] = -np.inf
        best = int(gain.argmax())
        classes[unit] = best
        pairs[best] += a
        pairs[:, best] += b
    return classes


def _chains(units: pa.ListArray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Units of all texts one after another, and the unit before each (`end` at a start)."""
    values = units.flatten().to_numpy(zero_copy_only=False)
    return values, np.concatenate([[end], values])[:-1]


def _contexts(texts: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the classes after and before each unit, over all `texts` (`units`)."""
    size, end = len(classes), len(classes) - 1
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * size * CLASSES, np.int64)
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                now, previous = _chains(batch.column("units").slice(first, SLICE), end)
                total += np.bincount(previous * CLASSES + shared.value[now], minlength=len(total))
                total += np.bincount((size + now) * CLASSES + shared.value[previous],
                                     minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    counts = (texts.select("units").mapInArrow(count, "cell long, n long")
              .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(2 * size * CLASSES)
    table[counts["cell"]] = counts["n"]
    after, before = table.reshape(2, size, CLASSES)
    return after, before


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with a model learnt from the rows where `training` holds.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 probability under single words with one count
    added) and `score` (under the class model). Words end at ASCII white space, A-Z count as
    a-z, and each text ends with one more token. A null text counts as empty, a null in
    `training` as false, and repeated rows each get their score.
    """
    spark = documents.sparkSession
    training = F.coalesce(training, F.lit(False))
    vocabulary = stored(count_words(documents.where(training)), "word-counts")
    texts = documents.where(training).count()
    sums = vocabulary.agg(F.sum("n"), F.count("*")).first()
    tokens, words = (sums[0] or 0) + texts, sums[1] + (texts > 0)

    frequent = vocabulary.where(F.col("n") >= OWN_UNIT * tokens).orderBy(F.desc("n"), "word").toPandas()
    known = vocabulary.where(F.col("n") >= SHARED * tokens).select("word", "n").toPandas().sort_values("word")
    rare = (vocabulary.where(F.col("n") < OWN_UNIT * tokens).groupBy("ending")
            .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas())
    own, end = len(frequent), len(frequent) + ENDINGS
    unit = np.full(len(known), -1)
    unit[np.searchsorted(known["word"], frequent["word"])] = np.arange(own)
    within = np.zeros(ENDINGS)  # log10 of all counts in an ending's unit, for rare words
    within[rare["ending"]] = rare["n"] + rare["words"]
    within = np.log10(within + 1)
    table = spark.sparkContext.broadcast((known["word"].to_numpy(), known["n"].to_numpy(), unit, within))

    @F.arrow_udf("struct<units:array<int>,tokens:long,known:long,counts:double,"
                 "inner:double,missing:array<long>>")
    def encode(texts: pa.Array) -> pa.Array:
        hashes, n, units, within = table.value
        parts = []
        for _, _, data, offsets in text_blocks(texts):
            found, lengths, endings = word_hashes(data, offsets)
            found, rows = _signed(found), len(lengths)
            text = np.repeat(np.arange(rows), lengths)
            at = np.minimum(np.searchsorted(hashes, found), max(len(hashes) - 1, 0))
            hit = hashes[at] == found if len(hashes) else np.zeros(len(found), bool)
            count = np.log10(np.where(hit, n[at], 0) + 1) if len(hashes) else np.zeros(len(found))
            ending = _ending_unit(endings)
            single = np.where(hit, units[at], -1) if len(hashes) else np.full(len(found), -1)
            inner = np.where(single >= 0, 0, count - within[ending])
            chain = np.insert(np.where(single >= 0, single, own + ending), np.cumsum(lengths), end)
            missing = np.bincount(text[~hit], minlength=rows)

            def lists(values, sizes):
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                return pa.ListArray.from_arrays(ends, pa.array(values))

            parts.append(pa.StructArray.from_arrays([
                lists(chain.astype(np.int32), lengths + 1), pa.array(lengths + 1),
                pa.array(np.bincount(text[hit], minlength=rows)),
                pa.array(np.bincount(text, count, minlength=rows)),
                pa.array(np.bincount(text, inner, minlength=rows)),
                lists(found[~hit], missing)],
                names=["units", "tokens", "known", "counts", "inner", "missing"]))
        return pa.concat_arrays(parts)

    encoded = stored(documents.select(
        "doc_id", (~training).alias("held_out"), F.monotonically_increasing_id().alias("row"),
        encode("text").alias("e")).select("doc_id", "held_out", "row", "e.*"), "encoded-texts")

    # Start: the most frequent units have classes of their own, all others share one.
    classes = np.minimum(np.arange(end + 1), CLASSES - 2)
    classes[end] = CLASSES - 1
    learning = encoded.where("not held_out")
    for _ in range(ROUNDS):
        classes = exchange(classes, *_contexts(learning, classes))
    after, before = _contexts(learning, classes)

    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, after)
    of_class = (pairs.sum(0) + 1) / (pairs.sum() + CLASSES)
    step = np.log10((pairs + CLASSES * of_class) / (pairs.sum(1, keepdims=True) + CLASSES))
    times = before.sum(1) + 0.1
    emission = np.log10(times / np.bincount(classes, times, minlength=CLASSES)[classes])
    model = spark.sparkContext.broadcast((classes, step, emission))

    @F.arrow_udf("double")
    def chain_score(units: pa.Array) -> pa.Array:
        classes, step, emission = model.value
        scores = [np.empty(0)]
        for first in range(0, len(units), SLICE):
            part = units.slice(first, SLICE)
            now, previous = _chains(part, end)
            text = np.repeat(np.arange(len(part)), np.diff(part.offsets.to_numpy()))
            value = step[classes[previous], classes[now]] + emission[now]
            scores.append(np.bincount(text, value, minlength=len(part)))
        return pa.array(np.concatenate(scores))

    others = (encoded.select("row", F.explode("missing").alias("word"))
              .join(vocabulary.where(F.col("n") < SHARED * tokens).select("word", "n"), "word")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rest"), F.count("*").alias("found")))
    scored = stored(encoded.select("row", "doc_id", "held_out", "tokens", "known", "counts", "inner",
                                   chain_score("units").alias("chain")), "scored-texts")
    rest = F.coalesce("rest", F.lit(0.0))
    ends = F.lit(float(np.log10(texts + 1)))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("found", F.lit(0)) + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + rest + ends - F.col("tokens") * F.lit(float(np.log10(tokens + words + 1))))
        .alias("base_score"),
        (F.col("chain") + F.col("inner") + rest).alias("score"))
