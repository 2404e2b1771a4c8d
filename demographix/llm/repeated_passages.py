"""Remove passages that already occurred, by a distributed sort of suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one.

Not every suffix has to be sorted. Among the ``SEED``-byte strings within any
``LENGTH`` bytes, the one with the smallest hash is an anchor; equal strings have
equal anchors, so repeated passages meet at those.

1. Anchors whose seed occurs only once in the corpus are set aside.
2. Each task sorts the suffixes at its other anchors, followed by what precedes
   them, and sends them as front-coded runs: shared prefixes are sent once.
3. Runs are merged by loser trees that keep how much of each suffix is known to
   equal the last one sent out, and only compare what lies beyond.
4. Suffixes with the same seed are neighbours then. Those equal throughout
   repeat the earliest of them; in the rest, each string of ``LENGTH`` bytes
   around the anchor is looked up among those of its neighbours.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demographix.llm.text_hashing import BYTE_VALUES, mix, position_powers, running_hash, span_hash, text_blocks

LENGTH, SEED = 100, 32
#: Bytes before an anchor that strings around it can reach.
BEFORE = LENGTH - SEED
_WIDTH = LENGTH + BEFORE + 2
#: Suffixes sorted into one run, and looked up together after the merge.
RUN_SUFFIXES, GROUPED_SUFFIXES = 200_000, 20_000
#: Documents that the ranges of the sort are estimated from.
SAMPLE_DOCUMENTS = 500


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` over each run of ``width`` values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a block's anchors and hashes of their seeds."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = running_hash(data)
    _, down = position_powers(len(sums))
    seeds = (sums[SEED:] - sums[:-SEED]) * down[:-SEED]
    rank = ((seeds ^ (seeds >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(32)).astype(np.uint32)
    width = LENGTH - SEED + 1
    lowest = _sliding(rank, width, np.minimum)
    padded = np.concatenate((np.zeros(width - 1, np.uint32), lowest, np.zeros(width - 1, np.uint32)))
    positions = np.flatnonzero(rank == _sliding(padded, width, np.maximum))
    text = np.searchsorted(offsets, positions, side="right") - 1
    inside = (positions + SEED <= offsets[text + 1]) & (offsets[text + 1] - offsets[text] >= LENGTH)
    positions = positions[inside]
    return positions, span_hash(sums, positions, positions + SEED)


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_blocks(batch.column(1)):
            positions, seeds = anchors(data, offsets)
            text = np.searchsorted(offsets, positions, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds.view(np.int64)), pa.array(ids[row + text]), pa.array(positions - offsets[text])],
                ["seed", "doc_id", "position"])


def contexts(data: np.ndarray, start: int, end: int, positions: np.ndarray) -> np.ndarray:
    """One row per anchor of the text in [start, end): the suffix, the reversed
    bytes before it, and how many bytes of either exist."""
    after = np.minimum(end - positions, LENGTH)
    before = np.minimum(positions - start, BEFORE)
    out = np.zeros((len(positions), _WIDTH), np.uint8)
    reach = np.arange(LENGTH)
    at = positions[:, None] + reach
    out[:, :LENGTH] = np.where(reach < after[:, None], data[np.minimum(at, end - 1)], 0)
    reach = np.arange(BEFORE)
    at = positions[:, None] - 1 - reach
    out[:, LENGTH:-2] = np.where(reach < before[:, None], data[np.maximum(at, start)], 0)
    out[:, -2], out[:, -1] = after, before
    return out


def encode_run(rows: np.ndarray, ids: np.ndarray, positions: np.ndarray) -> bytes:
    """Front-code sorted rows: per different row, the length it shares with the
    one before and the bytes beyond; then the places where it occurs."""
    differs = rows[1:] != rows[:-1]
    shared = np.concatenate(([0], np.where(differs.any(axis=1), differs.argmax(axis=1), _WIDTH))).astype(np.uint8)
    new = shared < _WIDTH
    tails = rows[new][np.arange(_WIDTH) >= shared[new][:, None]]
    out = io.BytesIO()
    np.savez(out, shared=shared[new], tails=tails, first=np.append(np.flatnonzero(new), len(rows)), ids=ids,
             positions=positions)
    return zstandard.compress(out.getvalue())


class _Run:
    """Reads a front-coded run row by row."""

    def __init__(self, data: bytes):
        with np.load(io.BytesIO(zstandard.decompress(data))) as run:
            self.shared, self.tails = run["shared"].tolist(), run["tails"].tobytes()
            self.first, self.ids, self.positions = run["first"].tolist(), run["ids"], run["positions"]
        self.row, self.at, self.text = -1, 0, b""

    def advance(self) -> int:
        """Go to the next row; the length shared with the last, or -1 at the end."""
        self.row += 1
        if self.row == len(self.shared):
            return -1
        shared = self.shared[self.row]
        tail = _WIDTH - shared
        self.text = self.text[:shared] + self.tails[self.at:self.at + tail]
        self.at += tail
        return shared

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        here = slice(self.first[self.row], self.first[self.row + 1])
        return self.ids[here], self.positions[here]


def merge_runs(runs: list[_Run]) -> Iterator[tuple[int, _Run]]:
    """Rows of all runs in order, each with the length it shares with the last.

    A node of the tree holds the loser of its match and the length that loser
    shares with the winner. Of two rows, the one that shares more with the last
    row sent out comes first, without looking at either; only equal lengths need
    a comparison, which starts where the known part ends.
    """
    size = 1
    while size < len(runs):
        size *= 2
    known = [run.advance() for run in runs] + [-1] * (size - len(runs))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known length becomes that shared with the winner."""
        x, y = known[a], known[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        s, t = runs[a].text, runs[b].text
        rest = int.from_bytes(s[x:]) ^ int.from_bytes(t[x:])
        shared = _WIDTH - (rest.bit_length() + 7) // 8
        winner, loser = (a, b) if s <= t else (b, a)
        known[loser] = shared
        return winner, loser

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while known[winner] >= 0:
        yield known[winner], runs[winner]
        known[winner] = runs[winner].advance()
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _repeats(rows: bytes, groups: np.ndarray, ids: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Among different rows, (id, start, end) of what repeats an earlier row of
    the same group."""
    order = np.lexsort((positions, ids))
    found = np.frombuffer(rows, np.uint8).reshape(-1, _WIDTH)[order]
    groups, ids, positions = groups[order], ids[order], positions[order]
    after, before = found[:, -2].astype(np.int64), found[:, -1].astype(np.int64)
    text = np.concatenate((found[:, LENGTH:-2][:, ::-1], found[:, :LENGTH]), axis=1)
    up, down = position_powers(LENGTH + BEFORE + 1)
    sums = np.zeros((len(text), LENGTH + BEFORE + 1), np.uint64)
    np.cumsum(BYTE_VALUES[text] * up[:-1], axis=1, out=sums[:, 1:])
    start = np.arange(BEFORE + 1)
    strings = (sums[:, LENGTH:] - sums[:, :BEFORE + 1]) * down[:BEFORE + 1]
    strings = mix(strings + mix(groups.astype(np.uint64)[:, None] * np.uint64(BEFORE + 1) + start.astype(np.uint64)))
    exists = (start >= BEFORE - before[:, None]) & (start + LENGTH <= BEFORE + after[:, None])
    # Rows are in order of occurrence, so the first of equal strings is the earliest.
    _, first, again = np.unique(strings[exists], return_index=True, return_inverse=True)
    repeated = np.zeros(exists.shape, bool)
    repeated[exists] = first[again] != np.arange(len(again))
    some = repeated.any(axis=1)
    low = repeated.argmax(axis=1)[some]
    high = BEFORE - repeated[:, ::-1].argmax(axis=1)[some]
    return ids[some], positions[some] - BEFORE + low, positions[some] - BEFORE + high + LENGTH


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = [_Run(run.as_py()) for batch in batches for run in batch.column(1)]
    spans: list[tuple[np.ndarray, ...]] = []
    rows, groups, ids, positions, group = [], [], [], [], 0

    def look_up() -> Iterator[pa.RecordBatch]:
        counts = np.bincount(np.array(groups, np.int64)) if groups else np.zeros(0)
        several = [i for i, g in enumerate(groups) if counts[g] > 1]
        if several:
            spans.append(_repeats(b"".join(rows[i] for i in several), *(np.array([x[i] for i in several], np.int64)
                                                                       for x in (groups, ids, positions))))
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*spans)], ["doc_id", "start", "end"])
        for held in (spans, rows, groups, ids, positions):
            held.clear()

    for shared, run in merge_runs(runs):
        where, at = run.places()
        if shared < SEED:
            if len(rows) >= GROUPED_SUFFIXES:
                yield from look_up()
                group = 0
            group += 1
        if shared == _WIDTH:
            where, at = np.append(where, ids.pop()), np.append(at, positions.pop())
        else:
            rows.append(run.text)
            groups.append(group)
        if len(where) == 1:
            ids.append(int(where[0]))
            positions.append(int(at[0]))
            continue
        earliest = np.lexsort((at, where))[0]
        ids.append(int(where[earliest]))
        positions.append(int(at[earliest]))
        after, before = run.text[-2], run.text[-1]
        if after + before >= LENGTH:
            later = (where != where[earliest]) | (at != at[earliest])
            spans.append((where[later], at[later] - before, at[later] + after))
    yield from look_up()


def _prefix(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows[:, :8]).view(">u8").ravel().astype(np.uint64)


def _range_bounds(docs: DataFrame, partitions: int) -> np.ndarray:
    """First eight bytes of suffixes that cut the sort into even ranges."""
    texts = [r[0] for r in docs.select("text").where(F.length("text") >= LENGTH).limit(SAMPLE_DOCUMENTS).toLocalIterator()]
    found = [np.zeros(0, np.uint64)]
    for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        positions, _ = anchors(data, offsets)
        found.append(_prefix(contexts(data, 0, len(data), positions)))
    sample = np.sort(np.concatenate(found))
    return np.unique(sample[np.linspace(0, len(sample), partitions + 1)[1:-1].astype(int)]) if len(sample) else sample


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end)``: bytes of ``docs(doc_id, text)`` that repeat
    earlier ones. Spans of a document may overlap."""
    spark = docs.sparkSession
    bounds = _range_bounds(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    seeds = Window.partitionBy("seed")
    several = (docs.mapInArrow(_list_anchors, "seed long, doc_id long, position long")
               .withColumn("n", F.count(F.lit(1)).over(seeds)).where("n > 1")
               .groupBy("doc_id").agg(F.collect_list("position").alias("positions")))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ids, places, held = [], [], [], 0

        def runs() -> Iterator[pa.RecordBatch]:
            found, where, at = np.concatenate(rows), np.concatenate(ids), np.concatenate(places)
            order = np.argsort(found.view(f"S{_WIDTH}").ravel(), kind="stable")
            found, where, at = found[order], where[order], at[order]
            cuts = np.searchsorted(_prefix(found), bounds, side="right")
            cuts = np.concatenate(([0], cuts, [len(found)]))
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    run = encode_run(found[a:b], where[a:b], at[a:b])
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([run])], ["part", "run"])
            for column in (rows, ids, places):
                column.clear()

        for batch in batches:
            known = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch.column(1)):
                for i in range(len(offsets) - 1):
                    if not batch.column(2)[row + i].is_valid:
                        continue
                    at = batch.column(2)[row + i].values.to_numpy()
                    rows.append(contexts(data, offsets[i], offsets[i + 1], at + offsets[i]))
                    ids.append(np.full(len(at), known[row + i]))
                    places.append(at)
                    held += len(at)
                    if held >= RUN_SUFFIXES:
                        yield from runs()
                        held = 0
        if held:
            yield from runs()

    # A left join without a filter on its result: this plan and that of
    # ``remove_repeats`` then share one exchange of the texts.
    return (docs.join(several, "doc_id", "left").select("doc_id", "text", "positions")
            .mapInArrow(sort, "part int, run binary").repartitionById(len(bounds) + 1, F.col("part"))
            .mapInArrow(_merge_partition, "doc_id long, start long, end long"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*batch.columns):
            data = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
            kept, at, removed, runs = hashlib.sha256(), 0, 0, []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                end = min(end, len(data))
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                elif start < end:
                    runs.append([start, end])
            for start, end in runs:
                kept.update(data[at:start])
                removed += end - start
                at = end
            kept.update(data[at:])
            out.append((doc_id.as_py(), len(data), removed, len(runs), kept.hexdigest(),
                        [{"start": a, "end": b} for a, b in runs]))
        columns = list(zip(*out)) or [()] * 6
        kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its size in bytes, the removed runs of
    bytes, and the digest of what is left.

    Null texts count as empty, and texts shorter than ``LENGTH`` bytes are left
    whole. Rows that share an id count as one document; give ids that are unique.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string,"
              " removed array<struct<start:long,end:long>>")


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once earlier passages are removed."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
