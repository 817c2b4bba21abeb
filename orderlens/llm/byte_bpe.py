"""Byte-level BPE in Spark's own functions: texts to token ids and back.

A text is split into words, and each word's bytes are merged pair by pair, the
pair of the lowest rank first. The merges of a word are a fold (`aggregate`) over
an array of its pieces, with the ranks as a literal in the plan. Bytes are kept as
strings of the characters 0 to 255, which compare and join like bytes.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.expressions import let
from orderlens.llm.storage import stored

#: White space as Unicode defines it; Java's \\s knows only that of ASCII.
_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: How texts are split before merging; no merge crosses these borders. The most frequent kind is tried first.
WORDS = (r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++"
         rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SLOTS = 1 << 16
_WORD_SLOTS = 1 << 16


def constant(spark: SparkSession, value: str, kind: str) -> Column:
    """A literal of type `kind` from JSON, held in a session variable.

    Spark keeps a variable's value in its binary row format, which reaches the tasks
    as one block of bytes; a literal made in place would be sent as single objects.
    Equal values share one variable, which is set once a session: plans keep the value that
    they were made with, so setting it again would leave copies in the driver.
    """
    name = f"constant_{hashlib.sha256(f'{kind} {value}'.encode()).hexdigest()}"
    try:
        spark.sql(f"SELECT session.{name} IS NULL")  # only resolved, not run
    except AnalysisException:
        # Read from a row: as a literal, the text would be in all descriptions of the plan,
        # which the driver keeps.
        spark.createDataFrame([(value,)], "value string").createOrReplaceTempView(name)
        spark.sql(f"DECLARE VARIABLE {name} {kind}")
        spark.sql(f"SET VARIABLE {name} = (SELECT from_json(value, '{kind}') FROM {name})")
        spark.catalog.dropTempView(name)
    return F.expr(f"session.{name}")


def overlaid(rows: dict[int, list[int]], width: int) -> dict[int, int]:
    """Where each row of a sparse table starts in one array, so that no used cells collide.

    `rows` has the used columns (below `width`) of each row. Long rows are placed first;
    places are tried at random in an array of twice the used cells, or more if none fits.
    """
    size = width + 2 * sum(map(len, rows.values()))
    used, starts, random = np.zeros(size, bool), {}, np.random.default_rng(0)
    for row, columns in sorted(rows.items(), key=lambda r: -len(r[1])):
        columns = np.array(columns)
        while row not in starts:
            tried = random.integers(0, len(used) - width, 32)
            fits = tried[~used[tried[:, None] + columns].any(1)]
            if len(fits):
                starts[row] = int(fits[0])
                used[fits[0] + columns] = True
            else:
                used = np.concatenate([used, np.zeros(size // 64 + 1, bool)])
    return starts


class ByteBpe:
    """Encoder and decoder for a rank file: lines of a base64 token and its rank.

    Every single byte must be a token.
    """

    def __init__(self, spark: SparkSession, lines: list[str]):
        pairs = [line.split() for line in lines if line.strip()]
        tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        # Looking a key up in a map reads it from the start, so the tokens are dealt
        # into many small maps by their checksum.
        slots: list[dict[str, int]] = [{} for _ in range(_SLOTS)]
        by_rank = [None] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            name = by_rank[rank] = token.decode("latin-1")
            slots[zlib.crc32(name.encode()) % _SLOTS][name] = rank
        self._ranks = constant(spark, json.dumps(slots), "array<map<string,int>>")
        self._tokens = constant(spark, json.dumps(by_rank), "array<string>")
        self._bytes = constant(spark, json.dumps([tokens[bytes([b])] for b in range(256)]), "array<bigint>")

        # The table of merges: row and column are the ranks of two neighbours, a cell
        # holds its row and the rank of both joined.
        self._edge = len(by_rank)  # stands before the first and after the last piece
        self._bits = (self._edge + 1).bit_length()
        joined: dict[int, dict[int, int]] = {}
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
                if left is not None and right is not None:
                    joined.setdefault(left, {})[right] = rank
        starts = overlaid({left: list(row) for left, row in joined.items()}, self._edge + 1)
        nothing = ((1 << self._bits) - 1) << self._bits
        cells = [nothing] * (max(starts.values(), default=0) + self._edge + 1)
        for left, row in joined.items():
            for right, rank in row.items():
                cells[starts[left] + right] = left << self._bits | rank
        self._starts = constant(spark, json.dumps([starts.get(i, 0) for i in range(self._edge + 1)]),
                                "array<int>")
        self._cells = constant(spark, json.dumps(cells), "array<bigint>")

    def _pair(self, left: Column, right: Column) -> Column:
        """Rank of two neighbours joined; the highest number of `_bits` if they can't be."""
        cell = self._cells[self._starts[left.cast("int")] + right.cast("int")]
        # Only the own row leaves a number without higher bits.
        return F.least(cell.bitwiseXOR(F.shiftleft(left, self._bits)), F.lit((1 << self._bits) - 1))

    def word_ids(self, word: Column) -> Column:
        """Token ids of one word."""
        def ids(text: Column) -> Column:
            slot = F.crc32(text).bitwiseAND(F.lit(_SLOTS - 1)).cast("int")
            return let(self._ranks[slot][text], lambda rank: F.when(rank.isNotNull(), F.array(rank))
                       .otherwise(self._merged(F.split(text, ""))))

        return let(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), ids)

    def _merged(self, letters: Column) -> Column:
        """Fold: join the leftmost pair of the lowest rank until no pair has a rank.

        Each piece is one number: from the highest bits on, the rank of the piece joined
        with its next, its place in the word, and its own rank. So the smallest number is
        the next merge, and a merge looks up only the two pairs that it changes.
        """
        high = 63 - self._bits
        own, rest = F.lit((1 << self._bits) - 1), F.lit((1 << high) - 1)
        place = F.lit((1 << high) - (1 << self._bits))
        done = F.lit(((1 << self._bits) - 1) << high)

        def merge(pieces: Column, _: Column) -> Column:
            return let(F.array_min(pieces), lambda least: F.when(least >= done, pieces).otherwise(
                let(F.array_position(pieces, least).cast("int"), lambda at: join(pieces, least, at))))

        def join(pieces: Column, least: Column, at: Column) -> Column:
            new, before = F.shiftright(least, high), pieces[at - 2]
            return F.flatten(F.array(  # much faster than concat
                F.slice(pieces, F.lit(1), at - 2),
                F.array(F.shiftleft(self._pair(before.bitwiseAND(own), new), high)
                        .bitwiseOR(before.bitwiseAND(rest)),
                        F.shiftleft(self._pair(new, pieces[at + 1].bitwiseAND(own)), high)
                        .bitwiseOR(least.bitwiseAND(place)).bitwiseOR(new)),
                F.slice(pieces, at + 2, F.size(pieces))))

        edge = F.array(F.lit(self._edge).cast("long"))
        ranks = F.concat(edge, F.transform(letters, lambda c: self._bytes[F.ascii(c)]), edge)
        start = let(ranks, lambda ranks: F.transform(ranks, lambda rank, i: F.shiftleft(
            self._pair(rank, F.coalesce(F.get(ranks, i + 1), F.lit(self._edge))), high)
            .bitwiseOR(F.shiftleft(i.cast("long"), self._bits)).bitwiseOR(rank)))
        return F.aggregate(F.sequence(F.lit(2), F.size(letters)), start, merge, lambda pieces: F.transform(
            F.slice(pieces, F.lit(2), F.size(pieces) - 2), lambda piece: piece.bitwiseAND(own).cast("int")))

    def encode(self, documents: DataFrame, dictionary: int = 1 << 18) -> DataFrame:
        """`documents` with `ids`, the token ids of the text (an empty array for null).

        The most frequent distinct words of all texts, `dictionary` at most, are merged
        once and then looked up; any other word is merged where it stands. So the texts
        are never shuffled. A column `ids` is replaced; other columns stay.
        """
        words = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(WORDS), 0)
        counts = stored(documents.select(F.explode(words).alias("word"))
                        .groupBy("word").agg(F.count("*").alias("n")), "word-counts")
        as_many = (counts.groupBy("n").agg(F.count("*").alias("words"))
                   .withColumn("so_far", F.sum("words").over(Window.orderBy(F.desc("n")))))
        least = as_many.where(F.col("so_far") <= dictionary).agg(F.min("n")).first()[0]
        known = (counts.where(F.col("n") >= F.lit(least)).repartition("word")
                 .select("word", self.word_ids(F.col("word")).alias("ids")))
        name = _table(stored(known, "word-ids"))
        found = F.expr(f"session.{name}")

        def ids(word: Column) -> Column:
            return F.coalesce(found[_word_slot(word)][word], self.word_ids(word))

        coded = documents.withColumn("ids", F.flatten(F.transform(words, ids)))
        coded.schema  # resolves the plan, which keeps the value from here on
        documents.sparkSession.sql(f"DROP TEMPORARY VARIABLE {name}")
        return coded

    def decode(self, ids: Column) -> Column:
        """The bytes of token ids; text in UTF-8 if they came from one."""
        pieces = F.transform(ids, lambda i: self._tokens[i])
        return F.encode(F.array_join(pieces, ""), "ISO-8859-1")


def _word_slot(word: Column) -> Column:
    return F.hash(word).bitwiseAND(F.lit(_WORD_SLOTS - 1))


def _table(entries: DataFrame) -> str:
    """Name of a new variable: an array of maps from `word` to `ids`, indexed by the word's slot."""
    spark = entries.sparkSession
    view, name = f"entries_{uuid.uuid4().hex}", f"dictionary_{uuid.uuid4().hex}"
    slots = entries.groupBy(_word_slot(F.col("word")).alias("slot")).agg(
        F.collect_list(F.struct("word", "ids")).alias("entries"))
    (spark.range(_WORD_SLOTS).select(F.col("id").cast("int").alias("slot")).join(slots, "slot", "left")
     .agg(F.transform(F.sort_array(F.collect_list(F.struct("slot", "entries"))),
                      lambda s: F.map_from_entries(s["entries"])).alias("value"))
     .createOrReplaceTempView(view))
    spark.sql(f"DECLARE VARIABLE {name} ARRAY<MAP<STRING, ARRAY<INT>>>")
    spark.sql(f"SET VARIABLE {name} = (SELECT value FROM {view})")
    spark.catalog.dropTempView(view)
    return name
