"""Rearrange texts for fill-in-the-middle training.

A text is cut at two pseudo-random places into prefix, middle and suffix, and
the parts are written with the middle last, so that a model learns to fill
gaps. Cuts fall only between units: a unit is a run of ASCII letters or any
other single character.

The places are found in the UTF-8 bytes, eight at a time: a text is viewed as
64-bit words, arithmetic on whole words marks the last byte of every unit, and
bit counts say how many units end in each word. A running sum of the counts
leads to the word that holds a wanted unit, and the unit's end is then picked
among that word's eight bytes. No character or unit becomes a Python object,
and only numbers leave the Python workers; the texts are put together by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.llm.staging import unused_name
from demographix.llm.text_hashing import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and of those the percent that start with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Bytes of a text whose units are marked at a time; a multiple of eight.
STRIDE = 1 << 20


def _bytes(value: int) -> np.uint64:
    """A 64-bit word with ``value`` in each of its bytes."""
    return np.uint64(value * 0x0101010101010101)


_HIGH, _LOW7, _CASE = _bytes(0x80), _bytes(0x7F), _bytes(0x20)
# Adding these to a 7-bit value sets the high bit from 'a' on, and from after 'z' on.
_FROM_A, _AFTER_Z = _bytes(0x80 - ord("a")), _bytes(0x7F - ord("z"))
_BYTE, _TOP = np.uint64(8), np.uint64(56)


def unit_ends(words: np.ndarray, following: int = 0) -> np.ndarray:
    """For each little-endian word of UTF-8 bytes, the high bits of the bytes
    that end a unit. ``following`` is the byte after the last word."""
    folded = (words | _CASE) & _LOW7
    letters = (folded + _FROM_A) & ~(folded + _AFTER_Z) & ~words & _HIGH
    inner = words & ~(words << np.uint64(1)) & _HIGH  # continuation bytes, 10xxxxxx
    # What the next byte is: shift by one byte and borrow from the next word.
    after = np.array([following], np.uint64)
    after_letter = (((after | _CASE) & _LOW7) + _FROM_A) & ~(((after | _CASE) & _LOW7) + _AFTER_Z) & ~after & np.uint64(0x80)
    after_inner = after & ~(after << np.uint64(1)) & np.uint64(0x80)
    next_letter = (letters >> _BYTE) | (np.concatenate((letters[1:], after_letter)) << _TOP)
    next_inner = (inner >> _BYTE) | (np.concatenate((inner[1:], after_inner)) << _TOP)
    return ~((letters & next_letter) | next_inner) & _HIGH


def _select(word: int, rank: int) -> int:
    """Bytes up to and including the one with the ``rank``-th (from 1) high bit set."""
    for _ in range(rank - 1):
        word &= word - 1
    return ((word & -word).bit_length() + 7) // 8


class Units:
    """The units of one text, given as its UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        self._data = data
        # Units up to the end of each stride; only one stride is marked at a time.
        counts = [int(np.bitwise_count(self._marks(at)).sum()) for at in range(0, len(data), STRIDE)]
        self._sums = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))

    def _marks(self, at: int) -> np.ndarray:
        piece = self._data[at:at + STRIDE]
        whole = np.zeros(-(-len(piece) // 8) * 8, np.uint8)
        whole[:len(piece)] = piece
        end = at + len(piece)
        marks = unit_ends(whole.view("<u8"), int(self._data[end]) if end < len(self._data) else 0)
        if len(piece) % 8:
            marks[-1] &= np.uint64((1 << 8 * (len(piece) % 8)) - 1)
        return marks

    def __len__(self) -> int:
        return int(self._sums[-1])

    def end(self, count: int) -> int:
        """Bytes that the first ``count`` units take."""
        if count <= 0:
            return 0
        stride = int(np.searchsorted(self._sums, count, side="left")) - 1
        marks = self._marks(stride * STRIDE)
        sums = np.cumsum(np.bitwise_count(marks), dtype=np.int64)
        rank = count - int(self._sums[stride])
        word = int(np.searchsorted(sums, rank, side="left"))
        before = int(sums[word - 1]) if word else 0
        return stride * STRIDE + word * 8 + _select(int(marks[word]), rank - before)


def cut_places(texts: pa.Array, first: list[int], second: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Units of each text, and the byte offsets of its two cuts: after
    ``first % (units + 1)`` and ``second % (units + 1)`` units, in order."""
    units, left, right = [], [], []
    for row, data, offsets in text_blocks(texts):
        for i, (a, b) in enumerate(zip(offsets, offsets[1:]), row):
            text = Units(data[a:b])
            places = sorted((first[i] % (len(text) + 1), second[i] % (len(text) + 1)))
            units.append(len(text))
            left.append(text.end(places[0]))
            right.append(text.end(places[1]))
    return units, left, right


def _draw(seed: int, place: int) -> Column:
    """The ``place``-th (from 0) 32-bit number drawn for a document."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digest = F.sha2(key.cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("units", "first", "second")]))
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = cut_places(texts, first.to_pylist(), second.to_pylist())
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["units", "first", "second"])


def rearrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Add to ``docs(doc_id, text, ...)``: ``units``, ``form``, ``prefix``,
    ``middle``, ``suffix`` and ``output``.

    ``form`` is ``psm`` (written as prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``: the text as it is, without parts. Plain are
    empty texts, texts that already hold a marker, and a share drawn at random.
    A null text counts as empty. All draws depend on ``seed`` and ``doc_id``
    alone, so repeated rows get equal results. Columns of these names in
    ``docs`` are replaced, all others kept.
    """
    docs = docs.drop("units", "form", "prefix", "middle", "suffix", "output")
    cuts = unused_name(docs, "cuts")
    text = F.coalesce(F.col("text"), F.lit(""))
    data = text.cast("binary")
    found = docs.withColumn(cuts, _cuts(data, _draw(seed, 0), _draw(seed, 1)))
    first, second = F.col(f"{cuts}.first").cast("int"), F.col(f"{cuts}.second").cast("int")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(marker)
    form = (F.when((text == "") | marked | (_draw(seed, 2) % 100 >= REARRANGED_PERCENT), "plain")
            .when(_draw(seed, 3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    parts = {"prefix": F.substring(data, F.lit(1), first), "middle": F.substring(data, first + 1, second - first),
             "suffix": F.substring(data, second + 1, F.octet_length(data) - second)}
    cut = found.select(*[F.col(f"`{c}`") for c in docs.columns], F.col(f"{cuts}.units").alias("units"), form.alias("form"),
                       *[F.when(form != "plain", part.cast("string")).alias(name) for name, part in parts.items()])
    return cut.withColumn("output", F.when(F.col("form") == "plain", text).when(
        F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle")).otherwise(
        F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from.

    A rearranged text holds each marker once, and no text can complete a
    marker, so splitting at the markers gives the parts back exactly.
    """
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged, as digests: units, form, lengths of prefix and
    middle, and checksums of the output and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    made = rearrange(docs)
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"), F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
