"""Group spelling variants: words one edit apart, led by the far more common one.

The letters of two words that differ by one inserted, deleted or replaced letter
are nearly the same: one has at most one letter more, and at most one less. So
words are points whose coordinates are their letter counts, and near words lie
within an L1 distance of two. K-d trees over these points, one per word length,
answer for each pair of equal or neighbouring lengths which points are close
enough; only for those is the order of the letters compared.

Counts are held in unary, one bit for "at least k of this letter". A split of
the tree is then a bit, the box around a set of points is the bits that all and
that any of them have, and distances are bit counts. The upper part of each tree
cuts the words into cells for Spark to deal out; the rest is grown inside a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.llm.staging import staged
from demographix.llm.text_hashing import Words, byte_class, split_words, text_blocks

#: Words shorter or rarer than this are left out.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word's form is so many times as common as the word.
FORM_RATIO = 5
#: Words that a cell should hold, and the words looked at to choose its borders.
#: The sample only decides how even the cells are.
CELL_WORDS, SAMPLE_WORDS = 20_000, 50_000
#: Points of a leaf, and pairs compared at a time.
LEAF_WORDS, PAIR_BLOCK = 64, 1 << 20

_LETTERS = byte_class(bytes([*range(0x00, 0x61), *range(0x7B, 0x80)]))
# Letter classes: a to z have their own, the accented letters share six.
_CLASSES, _LEVELS = 32, 4
_CLASS = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in the texts of a block."""
    lead = data == 0xC3  # begins each of the 64 accented letters
    part = lead | np.concatenate(([False], lead[:-1]))
    return split_words(np.where(part | (data < 0x80), data, 0x20).astype(np.uint8), offsets, _LETTERS)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of the byte spans [start, end)."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[at])).cast(pa.string())


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in ``docs(text)``.

    Only A to Z are lower-cased. Null and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                words = letter_runs(data, offsets)
                _, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                texts = span_texts(lower_ascii(data), words.starts[at], words.ends[at])
                yield pa.RecordBatch.from_arrays([texts, pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def unary_counts(words: list[bytes]) -> np.ndarray:
    """Letter counts of Latin-1 words, as 128 bits each: bit ``4 * class + k`` is
    set if the word has more than ``k`` letters of the class."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = _CLASS[np.frombuffer(b"".join(words), np.uint8)]
    rows = np.repeat(np.arange(len(words)), lengths)
    counts = np.bincount(rows * _CLASSES + letters, minlength=len(words) * _CLASSES).reshape(-1, _CLASSES)
    bits = counts[:, :, None] > np.arange(_LEVELS)
    return np.packbits(bits.reshape(-1, _CLASSES * _LEVELS), axis=1).view(np.uint64)


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes).sum(axis=-1)


def _even_split(codes: np.ndarray) -> np.ndarray | None:
    """A single bit that about half of ``codes`` have, or None if all are equal."""
    share = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1).mean(axis=0)
    best = int(np.argmin(np.abs(share - 0.5)))
    if share[best] in (0.0, 1.0):
        return None
    bit = np.zeros(codes.shape[1] * 64, np.uint8)
    bit[best] = 1
    return np.packbits(bit).view(np.uint64)


@dataclass
class Cells:
    """The upper part of one length's tree: bits set in all words of each cell,
    and bits set in none."""

    present: np.ndarray = field(default_factory=lambda: np.zeros((1, 2), np.uint64))
    absent: np.ndarray = field(default_factory=lambda: np.zeros((1, 2), np.uint64))

    def reached(self, codes: np.ndarray, lacking: int, extra: int) -> np.ndarray:
        """(words, cells): True where a cell may hold words that have up to
        ``lacking`` letters which the word lacks, and lack up to ``extra`` of its own."""
        missing, more = (np.stack([_bits(x) for x in found], axis=1) for found in (
            [cell & ~codes for cell in self.present], [cell & codes for cell in self.absent]))
        return (missing <= lacking) & (more <= extra)


def cut_cells(codes: np.ndarray, words: float) -> Cells:
    """Cells for ``words`` words of which ``codes`` are a sample."""
    present, absent, none = [], [], np.zeros(2, np.uint64)
    open_cells = [(codes, none, none)]
    while open_cells:
        held, has, lacks = open_cells.pop()
        bit = _even_split(held) if len(held) * words / max(1, len(codes)) > CELL_WORDS else None
        if bit is None:
            present.append(has)
            absent.append(lacks)
            continue
        side = (held & bit).any(axis=1)
        open_cells += [(held[side], has | bit, lacks), (held[~side], has, lacks | bit)]
    return Cells(np.array(present), np.array(absent))


def close_pairs(points: np.ndarray, queries: np.ndarray, lacking: int, extra: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (query, point) numbers whose letter counts fit one edit, by a
    range search for all queries at once down a k-d tree over the points."""
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        held, asked = stack.pop()
        if not len(held):
            continue
        # The box around these points rules out most queries.
        least = np.bitwise_and.reduce(points[held], axis=0)
        most = np.bitwise_or.reduce(points[held], axis=0)
        codes = queries[asked]
        asked = asked[(_bits(least & ~codes) <= lacking) & (_bits(codes & ~most) <= extra)]
        if not len(asked):
            continue
        bit = _even_split(points[held]) if len(held) > LEAF_WORDS else None
        if bit is not None:
            side = (points[held] & bit).any(axis=1)
            stack += [(held[side], asked), (held[~side], asked)]
            continue
        step = max(1, PAIR_BLOCK // len(held))
        for at in range(0, len(asked), step):
            some = asked[at:at + step]
            ours, theirs = queries[some][:, None], points[held][None]
            query, point = np.nonzero((_bits(theirs & ~ours) <= lacking) & (_bits(ours & ~theirs) <= extra))
            yield some[query], held[point]


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced letter (equal
    widths) or one inserted letter (``longer`` is one wider)."""
    width = shorter.shape[1]
    if longer.shape[1] == width:
        return (shorter != longer).sum(axis=1) == 1
    # Equal letters from the start, and from the end after the inserted one.
    start = np.logical_and.accumulate(shorter == longer[:, :width], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= width


_FOUND = "word string, n_near long, form_n long, form string"
_DEALT = "asking int, length int, cell int, is_point boolean, word string, n long"


def _nearest(words: list[bytes], counts: np.ndarray, word: np.ndarray, near: np.ndarray) -> pa.Table:
    """For each word its near words: how many, and the most common one."""
    rank = np.empty(len(words), np.int64)
    rank[np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)] = np.arange(len(words))
    order = np.lexsort((rank[near], -counts[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    n_near = np.diff(np.append(first, len(word)))
    return pa.table({"word": pa.array([words[i].decode("latin-1") for i in word[first]], pa.string()), "n_near": pa.array(n_near, pa.int64()),
                     "form_n": pa.array(counts[near[first]], pa.int64()),
                     "form": pa.array([words[i].decode("latin-1") for i in near[first]], pa.string())})


def search_cell(rows: pa.Table) -> pa.Table:
    """Near words among the points of one cell and the words that reach it."""
    words = [w.encode("latin-1") for w in rows["word"].to_pylist()]
    counts, is_point = rows["n"].to_numpy(), rows["is_point"].to_numpy()
    points, asking = np.flatnonzero(is_point), np.flatnonzero(~is_point)
    if not len(points) or not len(asking):
        return _nearest([], counts, np.zeros(0, np.int64), np.zeros(0, np.int64))
    codes = unary_counts(words)
    # All words that ask have one length, and all points have the same or one more.
    widths = len(words[asking[0]]), len(words[points[0]])
    ours, theirs = (np.frombuffer(b"".join(words[i] for i in chosen), np.uint8).reshape(-1, width)
                    for chosen, width in zip((asking, points), widths))
    found = []
    for query, point in close_pairs(codes[points], codes[asking], 1, int(widths[0] == widths[1])):
        step = max(1, (PAIR_BLOCK << 3) // widths[1])
        for at in range(0, len(query), step):
            a, b = query[at:at + step], point[at:at + step]
            fits = one_edit(ours[a], theirs[b])
            found.append((asking[a[fits]], points[b[fits]]))
    word = np.concatenate([a for a, _ in found] or [np.zeros(0, np.int64)])
    near = np.concatenate([b for _, b in found] or [np.zeros(0, np.int64)])
    if widths[0] != widths[1]:
        # Words of one length ask each other; a longer word is only ever asked.
        word, near = np.concatenate((word, near)), np.concatenate((near, word))
    return _nearest(words, counts, word, near)


def _deal(words: list[str], counts: np.ndarray, cells: dict[int, Cells]) -> pa.Table:
    """Each word once as a point for its own length and once for the length
    below, and as asking in every cell that may hold a near word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = unary_counts([w.encode("latin-1") for w in words])
    parts = []
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        # Asking length, length of the points, as a point, letters lacking and extra.
        for asking, points, is_point, lacking, extra in (
                (length, length, True, 0, 0), (length - 1, length, True, 0, 0),
                (length, length, False, 1, 1), (length, length + 1, False, 1, 0)):
            if asking in cells and points in cells:
                row, cell = np.nonzero(cells[points].reached(codes[rows], lacking, extra))
                parts.append((np.full(len(row), asking), np.full(len(row), points), cell, np.full(len(row), is_point), rows[row]))
    asking, points, cell, is_point, row = (np.concatenate(x) for x in zip(*parts))
    return pa.table({"asking": pa.array(asking, pa.int32()), "length": pa.array(points, pa.int32()),
                     "cell": pa.array(cell, pa.int32()), "is_point": pa.array(is_point, pa.bool_()),
                     "word": pa.array(words, pa.string()).take(pa.array(row)), "n": pa.array(counts[row], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n_near, form_n, form)`` for the words of ``vocabulary(word, n)``
    that have near words: their number, and the most common one with its count.

    Every word is searched for; of equally common near words the first in
    code-point order is named.
    """
    sizes = {r["length"]: r["words"] for r in
             vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    sample = [r["word"] for r in vocabulary.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).collect()]
    cells = {length: cut_cells(unary_counts([w.encode("latin-1") for w in sample if len(w) == length]), words)
             for length, words in sizes.items()}
    shared = vocabulary.sparkSession.sparkContext.broadcast(cells)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield from _deal(batch.column(0).to_pylist(), batch.column(1).to_numpy(), shared.value).to_batches()

    found = (vocabulary.select("word", "n").mapInArrow(deal, _DEALT)
             .groupBy("asking", "length", "cell").applyInArrow(search_cell, _FOUND))
    best = F.min_by(F.struct("form_n", "form"), F.struct(-F.col("form_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def follow_forms(links: DataFrame, most: int) -> DataFrame:
    """``(word, root)``: where the forms of ``links(word, form)`` lead in the end.

    Counts grow ``FORM_RATIO`` times with each step, so the largest count,
    ``most``, bounds the steps; every join doubles the steps taken.
    """
    roots = staged(links.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    steps = math.log(max(1, most / LEAST_COUNT), FORM_RATIO)
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the words of ``docs(text)``
    with at least ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` occurrences.

    Near words differ by one inserted, deleted or replaced letter; ``n_near``
    counts them. ``form`` is the most common of them if it is at least
    ``FORM_RATIO`` times as common as the word, and null otherwise. ``root`` is
    where following the forms ends: the word itself if it has none. Documents
    without text add no words, repeated ones count each time, and other columns
    are ignored.
    """
    vocabulary = staged(word_counts(docs).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "words")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    links = staged(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "variants")
    most = links.agg(F.max("n")).first()[0] or 0
    return (links.join(follow_forms(links, most), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
