"""Training texts with the middle moved to the end, so that a model learns to fill gaps.

A text is cut between tokens at two random places. The places where a token ends are kept
as a set of offsets in containers of 65,536 code points, each in the smallest of three
forms: the offsets themselves, a bitmap, or runs of consecutive offsets. The number of
offsets before each container tells which one holds the n-th token's end, and only that
container is looked into.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Signs that stand before the parts; a text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
_STEP = 1 << 20
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class OffsetSet:
    """A growing set of ascending offsets that finds the n-th one."""

    def __init__(self):
        self._forms: list[tuple[str, np.ndarray]] = []
        self._bases: list[int] = []
        self._before = [0]  # offsets before each container, and in all

    def __len__(self) -> int:
        return self._before[-1]

    def add(self, container: int, offsets: np.ndarray) -> None:
        """Store all `offsets` that fall into `container`, which comes after the last one."""
        if not len(offsets):
            return
        low = offsets - container * CONTAINER
        starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        if 4 * len(starts) < min(2 * len(low), CONTAINER // 8):  # bytes of each form
            more = np.diff(starts, append=len(low)) - 1
            form = "runs", np.stack([low[starts], more]).astype(np.uint16)
        elif len(low) <= CONTAINER // 16:
            form = "array", low.astype(np.uint16)
        else:
            bits = np.zeros(CONTAINER, bool)
            bits[low] = True
            form = "bitmap", np.packbits(bits)
        self._forms.append(form)
        self._bases.append(container * CONTAINER)
        self._before.append(self._before[-1] + len(low))

    def forms(self) -> list[str]:
        return [name for name, _ in self._forms]

    def select(self, number: int) -> int:
        """The offset with `number` smaller ones before it."""
        at = int(np.searchsorted(self._before, number, "right")) - 1
        number -= self._before[at]
        name, data = self._forms[at]
        if name == "runs":
            ends = np.cumsum(data[1].astype(np.int64) + 1)
            run = int(np.searchsorted(ends, number, "right"))
            low = int(data[0][run]) + int(data[1][run]) + 1 - (int(ends[run]) - number)
        else:
            low = data[number] if name == "array" else np.flatnonzero(np.unpackbits(data))[number]
        return self._bases[at] + int(low)


def token_ends(text: np.ndarray) -> OffsetSet:
    """Where the tokens of a text (bytes in UTF-8) end, counted in code points.

    A token is a run of ASCII letters or any other single code point. The text is read in
    pieces, so a very long one needs little more memory than its own bytes.
    """
    found, pending, container, chars, inside = OffsetSet(), [], 0, 0, False

    def close(upto: int) -> None:
        nonlocal pending, container
        values = np.concatenate(pending) if pending else np.empty(0, np.int64)
        while container < upto:
            cut = np.searchsorted(values, (container + 1) * CONTAINER)
            found.add(container, values[:cut])
            values, container = values[cut:], container + 1
        pending = [values]

    for at in range(0, len(text), _STEP):
        piece = text[at:at + _STEP]
        letter = _LETTER[piece]
        first = (piece & 0xC0) != 0x80
        goes_on = letter & np.concatenate([[inside], letter[:-1]])
        number = np.cumsum(first) - 1 + chars  # code points before each byte
        ends = number[first & ~goes_on]
        pending.append(ends[ends > 0])
        chars += int(np.count_nonzero(first))
        inside = bool(letter[-1])
        close(chars // CONTAINER)
    if chars:
        pending.append(np.array([chars]))
    close(chars // CONTAINER + 1)
    return found


_CUTS = StructType([StructField(name, LongType()) for name in ("tokens", "start", "stop")])


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of tokens, and where two tokens drawn by `first` and `second` end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    rows = np.zeros((3, len(texts)), np.int64)
    for i, draws in enumerate(zip(first.to_pylist(), second.to_pylist())):
        ends = token_ends(data[offsets[i]:offsets[i + 1]])
        taken = sorted(draw % (len(ends) + 1) for draw in draws)
        rows[:, i] = [len(ends), *(ends.select(n - 1) if n else 0 for n in taken)]
    return pa.StructArray.from_arrays([pa.array(row) for row in rows], _CUTS.names)


def fill_in_middle(documents: DataFrame, moved: int = 90, suffix_first: int = 20,
                   seed: int = 1) -> DataFrame:
    """`documents` with `fim`: the text as `output`, its `form`, and how it was cut.

    Of 100 texts about `moved` are rearranged, and of these `suffix_first` have the suffix
    before the prefix (form `spm`, the others `psm`). The rest is `plain`, as are empty texts
    and texts that hold one of the signs. `tokens` counts the text's tokens, `start` and `stop`
    are the offsets of the middle in code points. All draws come from `seed` and `doc_id`, so
    rows that repeat both are cut alike. A null text counts as empty, a null id as an empty
    one. An older column `fim` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    signs = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | signs | (draw(2) % 100 >= moved)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = documents.withColumn("fim", F.struct(_cuts(text, draw(0), draw(1)).alias("cuts"), form.alias("form")))
    start, stop = F.col("fim.cuts.start").cast("int"), F.col("fim.cuts.stop").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), start))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, start + 1, stop - start))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, stop + 1, F.length(text)))
    output = (F.when(F.col("fim.form") == "plain", text)
              .when(F.col("fim.form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    return cut.withColumn("fim", F.struct("fim.form", "fim.cuts.*", output.alias("output")))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
