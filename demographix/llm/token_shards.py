"""Encode documents into token-id shards with random access.

Documents are range-partitioned by id and written in ascending order. Each row
of a shard file is a block of documents: their ids are serialised as
little-endian integers, every document is compressed on its own with one shared
zstandard dictionary, and an index of offsets finds each frame in the block. The
dictionary lies beside the shards and every block carries its hash, so one short
document can be read without touching any other.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demographix.llm.staging import staging_folder

#: Documents encoded to train the dictionary (the first the reader returns), and
#: the ids taken from each: only the compression rate depends on them.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 500, 4096
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 1 << 20
#: Encoded words a Python worker remembers, over all its tasks, before it starts
#: over; a million take about 200 MB.
REMEMBERED_WORDS = 1_500_000
#: Characters of texts whose new words are encoded in one call.
TEXTS_TOGETHER = 1 << 21
END_ID = 0

_BLOCK = ("partition int, first_in_partition long, dictionary_sha256 string, doc_ids array<long>,"
          " n_tokens array<int>, offsets array<long>, frames binary")
_BLOCK_NAMES = [x.split()[0] for x in _BLOCK.split(", ")]
_BLOCK_TYPES = [pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()),
                pa.binary()]
# White space that a split at single spaces would cut differently.
_WIDE_SPACE = re.compile(r"\s\s\s|\s\s\Z")


class Encoder:
    """Token ids of texts, as serialised little-endian integers.

    The tokenizer never merges across the start of a word, so a text is encoded
    as its words one after the other, and each different word only once.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([END_ID], self.width).tobytes()
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array(self.width.char, found.ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text and the end id. New words of many texts are encoded
        together, which takes half the time of doing so text by text."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > TEXTS_TOGETHER:
                yield from self._encode_together(held)
                held, size = [], 0
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        split = [None if "\0" in text or _WIDE_SPACE.search(text) else text.replace(" ", "\0 ").split("\0") for text in texts]
        new = list(set().union(*filter(None, split)).difference(self.words, [""]))
        self.words.update(zip(new, self._ids(new)), **{"": b""})
        for text, words in zip(texts, split):
            ids = next(self._ids([text])) if words is None else b"".join(map(self.words.__getitem__, words))
            yield ids + self.end

    def __call__(self, text: str | None) -> bytes:
        return next(self.encode([text]))


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str) -> Encoder:
    # Every core has its own task, so threads of the tokenizer would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary for id arrays; empty if there is too little text."""
    encode = Encoder(tokenizer)
    size = encode.width.itemsize * SAMPLE_IDS
    samples = [encode(r[0][:8 * SAMPLE_IDS])[:size] for r in
               docs.select("text").where("length(text) > 0").limit(SAMPLE_DOCUMENTS).toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes):
    return zstandard.ZstdCompressionDict(data) if data else None


def write_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of ``docs(doc_id, text)`` under the new folder ``path``.

    Every text is encoded whole and followed by ``END_ID``; a null or empty one
    has that id alone. Equal ids are written one after the other.
    """
    spark = docs.sparkSession
    data = train_dictionary(docs, tokenizer)
    spark.createDataFrame([(hashlib.sha256(data).hexdigest(), data)], "sha256 string, dictionary binary").write.parquet(
        f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, data))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(shared.value[0])
        compressor = zstandard.ZstdCompressor(dict_data=_dictionary(shared.value[1]))
        for batch in batches:
            counts, frames = [], []
            for ids in encoder.encode(text.as_py() for text in batch.column(1)):
                counts.append(len(ids) // encoder.width.itemsize)
                frames.append(compressor.compress(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int32()), pa.array(frames, pa.binary())], ["doc_id", "n_tokens", "frame"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha256 = hashlib.sha256(shared.value[1]).hexdigest()
        ids, counts, frames, held, first, partition = [], [], [], 0, 0, 0

        def finished() -> pa.RecordBatch:
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames]))).tolist()
            row = (partition, first, sha256, ids, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _BLOCK_TYPES)], _BLOCK_NAMES)

        for batch in batches:
            for doc_id, count, frame, partition in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                counts.append(count)
                frames.append(frame)
                held += len(frame)
                if held >= BLOCK_BYTES:
                    yield finished()
                    first += sum(counts)
                    ids, counts, frames, held = [], [], [], 0
        if ids:
            yield finished()

    bounds = _range_bounds(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    in_range = F.lit(0)
    if bounds:
        # Position of the id among the sorted bounds.
        in_range = F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("doc_id")))
    (docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens int, frame binary")
     .withColumn("partition", in_range).repartitionById(len(bounds) + 1, F.col("partition"))
     .sortWithinPartitions("doc_id", "n_tokens", "frame").mapInArrow(block, _BLOCK).write.parquet(f"{path}/shards"))


def _range_bounds(docs: DataFrame, partitions: int) -> list[int]:
    """Ids that cut the documents into parts of about equal number."""
    shares = [i / partitions for i in range(1, partitions)]
    found = docs.select(F.percentile_approx("doc_id", shares, 100 * partitions)).first()[0] if shares else None
    return sorted(set(found or []))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/shards")
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((dictionary["sha256"], bytes(dictionary["dictionary"])))
    # One row per written partition, so the running sum over them is small.
    sizes = blocks.groupBy("partition").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)")).alias("size"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("partition", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha256, data = shared.value
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
        for batch in batches:
            for start, used, ids, counts, offsets, frames in zip(*batch.columns):
                if used.as_py() != sha256:
                    raise ValueError("a shard was written with another dictionary")
                counts, offsets = np.array(counts.values), offsets.values.to_pylist()
                frames, sums = memoryview(frames.as_buffer()), []
                for a, b, n in zip(offsets, offsets[1:], counts):
                    found = reader.decompress(frames[a:b])
                    sums.append(zlib.crc32(np.frombuffer(found, f"<u{len(found) // n}").astype("<u4")))
                firsts = start.as_py() + np.concatenate(([0], np.cumsum(counts[:-1], dtype=np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(firsts, pa.int64()), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = blocks.join(F.broadcast(starts), "partition").select(
        (F.col("start") + F.col("first_in_partition")).alias("start"), "dictionary_sha256", "doc_ids", "n_tokens",
        "offsets", "frames")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token ids of ``docs`` to new shards and list what they hold."""
    spark = docs.sparkSession
    path = staging_folder(spark, "tokens")
    with open(tokenizer_path, encoding="utf-8") as file:
        write_shards(docs, file.read(), path)
    return read_shards(spark, path)


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts, positions and checksums of all documents."""
    return tokenize(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer())
