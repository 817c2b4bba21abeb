"""Token counts of a unigram tokenizer, without making the tokens.

A tokenizer of this kind takes the split of a word with the highest sum of piece
scores. Aho-Corasick finds all pieces in a word, and a table over the end positions
carries the best score and its number of pieces. Ties go as in the tokenizers
library: of splits with equal scores the one whose last piece starts first stays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A character that no piece covers scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task keeps at a time.
KEPT_WORDS = 500_000


def pieces_by_rank(model_file: str) -> list[tuple[str, float]]:
    """Vocabulary of a sentencepiece file as pieces of a unigram tokenizer.

    Its merge ranks serve as frequency ranks: by Zipf's law the n-th piece has a
    probability in proportion to 1/n. Pieces that hold a space anywhere but at the
    start are left out, so that no piece crosses words.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [p for p in pieces if SPACE not in p[1:]]
    total = math.log(sum(1 / n for n in range(1, len(pieces) + 1)))
    return [(p, -math.log(n) - total) for n, p in enumerate(pieces, 1)]


def piece_counter(pieces: list[tuple[str, float]]) -> Callable[[str], int]:
    """A function that counts the pieces in the best split of a word.

    A run of characters that no piece covers counts as its UTF-8 bytes (byte fallback).
    """
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, piece in automaton.iter(word):
            found[last].append(piece)
        score, number = [0.0], [0]
        for last, char in enumerate(word):
            best, pieces_so_far, single = None, 0, False
            # The longest piece comes first: it starts first, and stays on a tie.
            for length, own in sorted(found[last], reverse=True):
                single = single or length == 1
                at = last + 1 - length
                if best is None or score[at] + own > best:
                    best, pieces_so_far = score[at] + own, number[at] + 1
            if not single and (best is None or score[last] + unknown > best):
                best, pieces_so_far = score[last] + unknown, number[last] + len(char.encode())
            score.append(best)
            number.append(pieces_so_far)
        return number[-1]

    return count


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """`documents` with `n_tokens`, the number of tokens of every whole text.

    A text is cut at spaces, and each word, with a mark for the space before it, is
    split by itself; a text that starts without a space is read as if it had one. Null and empty texts have no
    tokens. A column `n_tokens` is replaced; other columns stay and are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = piece_counter(shared.value)
        known: dict[str, int] = {}
        for batch in batches:
            totals = []
            for text in batch.to_pylist():
                total = 0
                for word in text.removeprefix(" ").split(" ") if text else ():
                    pieces = known.get(word)
                    if pieces is None:
                        if len(known) >= KEPT_WORDS:
                            known.clear()
                        pieces = known[word] = count(SPACE + word)
                    total += pieces
                totals.append(total)
            yield pa.array(totals, pa.int64())

    return documents.withColumn("n_tokens", counts("text"))
