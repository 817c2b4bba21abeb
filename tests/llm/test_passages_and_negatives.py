"""Phrase search, hard negatives and gap-filling texts against brute force.

All texts and vectors below are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import fill_in_middle, hard_negatives, phrase_index
from orderlens.llm.storage import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
VOCABULARY = ["der", "Hund", "lÄuft", "in", "7", "häuser", "und", "日本", "cat", "mat", "the"]


def words_of(text):
    return WORD.findall((text or "").translate(SMALL))


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts, some with passages of the items; nulls, repeated rows, clashing columns."""
    draw = random.Random(5)

    def text(n):
        return " ".join(draw.choice(VOCABULARY) + draw.choice(["", ",", "!", " \n"]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([25, 12, 10, 3, 1, 0])] + [(2, text(11)), (None, text(14)), (9, None)]
    texts = [text(draw.randrange(60)) for _ in range(60)] + [None, "", "!!", " ".join(words_of(items[1][1]) * 2)]
    texts += [f"{text(5)} {items[draw.randrange(3)][1]} {text(5)}" for _ in range(20)]
    rows = [(i, t, 1, "x", 0) for i, t in enumerate(texts)]
    rows += [rows[-1], (None, texts[-2], None, None, None), (0, texts[-1], 1, "y", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, node int, term string, n_words int")
    return stored(documents, "corpus"), stored(spark.createDataFrame(items, "item_id long, text string"), "items")


def expected_hits(text, items, length):
    words, hit, named = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        for i in range(max(1, len(own) - length + 1) if own else 0):
            window = own[i:i + length]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    named |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(named)


@pytest.mark.parametrize("part", [1 << 16, 16])
def test_shared_passages_equal_brute_force(corpus, monkeypatch, part):
    monkeypatch.setattr(phrase_index, "PART", part)  # small parts: passages reach into the next one
    documents, items = corpus
    found = phrase_index.contamination(documents, items).collect()
    listed = [tuple(r) for r in items.collect()]
    wanted = [(r.doc_id, *expected_hits(r.text, listed, 10)) for r in documents.collect()]

    def ordered(rows):
        return sorted(map(tuple, rows), key=str)

    assert ordered(found) == ordered(wanted)
    assert sum(r.n_hit > 0 for r in found) > 20


def test_words_near_their_places_are_found(spark):
    texts = spark.createDataFrame([(1, "a quick brown fox jumps"), (2, "a quick and brown fox jumps"),
                                   (3, "fox a quick brown jumps away")], "node long, text string")
    items = spark.createDataFrame([(1, "quick brown fox")], "item_id long, text string")
    wanted = stored(phrase_index.phrases(items, 3)[0], "wanted")
    for slack, nodes in [(0, {1}), (1, {1, 2}), (4, {1, 2, 3})]:
        with phrase_index.word_index(texts, wanted, slack) as index:
            assert {r.node for r in phrase_index.find_phrases(index, wanted, slack).collect()} == nodes


def test_empty_tables_have_no_passages(corpus):
    documents, items = corpus
    assert phrase_index.contamination(documents.limit(0), items).collect() == []
    assert all(r.n_hit == 0 for r in phrase_index.contamination(documents, items.limit(0)).collect())


def negatives_by_hand(rows):
    best = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and None not in vector:
            best[vec_id] = max(best.get(vec_id, (-1, [])), (label, vector))
    result = set()
    for anchor, (label, vector) in best.items():
        if anchor % 10:
            continue
        scored = sorted(((-sum(map(int.__mul__, vector, v)), i, other) for i, (other, v) in best.items() if i != anchor))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            result |= {(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fits)}
    return result


@pytest.mark.parametrize("block", [10, 2])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "SLICE", block + 4)  # the tasks know only the difference
    monkeypatch.setattr(hard_negatives, "STRIP", 16)
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 40, (6, 8))
    rows = [(i, int(draw.integers(3)), [int(x) for x in centres[i % 6] + draw.normal(0, 6, 8)]) for i in range(400)]
    rows += [(i, i % 3, rows[7][2]) for i in range(400, 460)]  # many equal vectors
    rows += [rows[10], (20, 2, rows[11][2]), (500, None, rows[0][2]), (510, 1, None), (520, 1, [1, None] + [0] * 6),
             (530, 1, []), (540, 0, [50, 50])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    padded = [(i, label, v and v + [0] * (8 - len(v))) if v is not None else (i, label, v) for i, label, v in rows]
    padded = [(i, label, [0] * 8 if v == [] else v) for i, label, v in padded]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == negatives_by_hand(padded)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    keys = hard_negatives.hilbert_keys(cells, 2)
    path = cells[sorted(range(64), key=keys.__getitem__)]
    assert len(set(keys)) == 64
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_ends_of_tokens_in_all_three_forms():
    draw = random.Random(2)
    texts = ["", "a", "日", "ab céd", "word " * 20_000, "-" * 70_000,
             "".join(draw.choice("ab-é ") for _ in range(200_000)),
             "a" * 1_200_000 + "." + "long" * 3]
    forms = set()
    for text in texts:
        ends = fill_in_middle.token_ends(np.frombuffer(text.encode(), np.uint8))
        wanted = [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        assert len(ends) == len(wanted)
        for number in {0, len(wanted) - 1, *(draw.randrange(len(wanted) or 1) for _ in range(50))} if wanted else ():
            assert ends.select(number) == wanted[number]
        forms |= set(ends.forms())
    assert forms == {"runs", "array", "bitmap"}


def test_moved_middles_are_restored(spark):
    texts = [None, "", "x", "has <S> inside", "a<P", "日本 \U0001d11e café", "w1 " * 50_000] + [
        f"Number {i} of\nmany texts." for i in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(8, texts[8], 1), (None, "no id", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fim int")
    moved = fill_in_middle.fill_in_middle(documents).withColumn(
        "again", fill_in_middle.restore(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(moved) == len(rows)
    assert all(r.again == (r.text or "") for r in moved)
    assert [r.fim.form for r in moved[:4]].count("plain") >= 3
    forms = [r.fim.form for r in moved]
    assert 0.82 < 1 - forms.count("plain") / len(forms) < 0.96 and 0.1 < forms.count("spm") / len(forms) < 0.3
    for r in moved:
        if r.fim.form == "psm":
            prefix, middle = r.text[:r.fim.start], r.text[r.fim.start:r.fim.stop]
            assert r.fim.output == f"<P>{prefix}<S>{r.text[r.fim.stop:]}<M>{middle}"
    assert fill_in_middle.fill_in_middle(documents.limit(0)).collect() == []
