"""Find and remove benchmark passages in training text.

Benchmark items and documents are lower-cased and split into words of letters
and digits. Every run of ``window`` consecutive item words is a window; an item
with fewer words is one window as a whole. The windows travel to the executors
as a hash set, each task scans the word windows of its documents against it,
and every match is verified on the words themselves.

The hash set never holds more than ``max_windows`` windows. A larger benchmark
is taken in blocks of that size, one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.llm.staging import staged, unused_name
from demographix.llm.text_hashing import ALPHANUMERIC, split_words, text_blocks

WINDOW_WORDS = 10
#: Windows held by one task at a time; each takes about 200 bytes.
MAX_WINDOWS = 200_000

LEAKS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    # Word ranges [start, end) inside matches, merged and in order.
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())),
])
_LEAKS_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])


class _WindowSet:
    """Benchmark windows by length and hash, with their words and items."""

    def __init__(self) -> None:
        self.by_length: dict[int, dict[int, dict[tuple[bytes, str | None], None]]] = {}
        self.size = 0
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, item: str | None, text: str | None, window: int) -> None:
        for _, data, offsets in text_blocks(pa.array([text], pa.string())):
            words = split_words(data, offsets, ALPHANUMERIC)
            length = min(window, len(words.starts))
            if not length:
                return
            for at, key in zip(*words.grams(length)):
                owners = self.by_length.setdefault(length, {}).setdefault(int(key), {})
                entry = (_spelled(data, words, at, length), item)
                if entry not in owners:
                    owners[entry] = None
                    self.size += 1

    def seal(self) -> _WindowSet:
        for length, windows in self.by_length.items():
            keys = np.sort(np.fromiter(windows, np.uint64, len(windows)))
            sieve = np.zeros(1 << 20, dtype=bool)
            sieve[keys & np.uint64((1 << 20) - 1)] = True
            self.tables[length] = keys, sieve
        return self

    def matches(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Indices of the keys that equal the hash of a window."""
        known, sieve = self.tables[length]
        maybe = np.flatnonzero(sieve[keys & np.uint64((1 << 20) - 1)])
        return maybe[np.isin(keys[maybe], known)]


def _spelled(data: np.ndarray, words, at: int, length: int) -> bytes:
    spans = zip(words.starts[at:at + length], words.ends[at:at + length])
    return b" ".join(data[a:b].tobytes().lower() for a, b in spans)


def _window_sets(benchmark: DataFrame, item: str, text: str, window: int, limit: int) -> Iterator[_WindowSet]:
    block = _WindowSet()
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if block.size >= limit:
            yield block.seal()
            block = _WindowSet()
        block.add(row[0], row[1], window)
    yield block.seal()


def _scan(texts: pa.Array, windows: _WindowSet, earlier: list | None) -> pa.Array:
    """The leaks of each text, joined with those that earlier blocks found."""
    out = []
    for row, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, ALPHANUMERIC)
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        items: dict[int, set[str]] = {}
        for length in windows.tables:
            positions, keys = words.grams(length)
            for i in windows.matches(length, keys):
                at = int(positions[i])
                spelled = _spelled(data, words, at, length)
                owners = [x for s, x in windows.by_length[length][int(keys[i])] if s == spelled]
                if owners:
                    change[at] += 1
                    change[at + length] -= 1
                    document = int(np.searchsorted(words.first, at, side="right")) - 1
                    items.setdefault(document, set()).update(x for x in owners if x is not None)
        hit = np.cumsum(change[:-1]) > 0
        for i in range(len(offsets) - 1):
            first, last = words.first[i], words.first[i + 1]
            own, found = hit[first:last], items.get(i, set())
            before = earlier[row + i] if earlier is not None else None
            if before is not None and before["n_hit"]:
                own = own.copy()
                for a, b in zip(before["starts"], before["ends"]):
                    own[a:b] = True
                found = found | set(before["items"])
            edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])))) if own.any() else []
            out.append({"n_words": int(last - first), "n_hit": int(own.sum()), "items": sorted(found),
                        "starts": list(edges[::2]), "ends": list(edges[1::2])})
    return pa.array(out, _LEAKS_ARROW)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", out: str = "leaks", window: int = WINDOW_WORDS,
               max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Add the struct column ``out`` (see ``LEAKS``) to every document.

    A null or empty text has no words and no hits; so has every document when
    the benchmark is empty. Equal windows of several items count for each of
    them; an item without an id marks words but is not listed. A column that
    is already named ``out`` is replaced; all others pass through unchanged.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, LEAKS)])
    result = docs
    for k, windows in enumerate(_window_sets(benchmark, item, item_text, window, max_windows)):
        if k:
            result = staged(result, "leaks")
        shared = spark.sparkContext.broadcast(windows)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, again=k > 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = batch.schema.names
                earlier = batch.column(names.index(out)).to_pylist() if again else None
                leaks = _scan(batch.column(names.index(text)), shared.value, earlier)
                kept = [c for c in names if c != out]
                yield pa.RecordBatch.from_arrays([batch.column(names.index(c)) for c in kept] + [leaks], [*kept, out])

        result = result.mapInArrow(scan, schema)
    return result


def _without_spans(texts: pa.Array, leaks: list) -> pa.Array:
    out = []
    for row, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, ALPHANUMERIC)
        for i in range(len(offsets) - 1):
            first, at, kept = words.first[i], offsets[i], []
            for a, b in zip(leaks[row + i]["starts"], leaks[row + i]["ends"]):
                kept.append(data[at:words.starts[first + a]].tobytes())
                at = words.ends[first + b - 1]
            kept.append(data[at:offsets[i + 1]].tobytes())
            out.append(b"".join(kept).decode("utf-8"))
    return pa.array(out, texts.type)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", remove: str = "documents",
                 **settings) -> DataFrame:
    """``docs`` without benchmark passages, with unchanged columns.

    ``remove="documents"`` drops every document with a hit, ``"spans"`` cuts
    the matched words out of its text and keeps the rest of it.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    mark = unused_name(docs, "_leaks")
    found = find_leaks(docs, benchmark, text=text, out=mark, **settings)
    if remove == "documents":
        return found.where(F.col(f"{mark}.n_hit") == 0).drop(mark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts, leaks = batch.column(names.index(text)), batch.column(names.index(mark)).to_pylist()
            changed = pa.array([x["n_hit"] > 0 for x in leaks])
            texts = pa.compute.if_else(changed, _without_spans(texts, leaks), texts)
            yield pa.RecordBatch.from_arrays(
                [texts if c == text else batch.column(names.index(c)) for c in names if c != mark],
                [c for c in names if c != mark])

    return found.mapInArrow(cut, docs.schema)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whose."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.items"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"))
