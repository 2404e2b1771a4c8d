"""Sample documents so that sources, languages and topics get target shares.

The documents' tokens are summed per cell (source, language, topic). Iterative
proportional fitting rakes the cell weights until the weighted tokens meet the
target share of every source, every language and every topic at once. Dividing
fitted by present tokens gives each cell's sampling rate, at most 1; a hash of
the document decides whether it stays, so reruns and retries keep the same ones.

Topics are clusters of hashed word counts, fitted on all documents; each one is
assigned to its nearest cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.llm.staging import staged, unused_name
from demographix.llm.text_hashing import BLANK_SEPARATED, mix, split_words, text_blocks

#: Tables of up to so many cells, present or not, are raked in memory, larger ones
#: by Spark.
CELLS_IN_MEMORY = 1 << 20
MISSING = "(none)"
TOPICS, FEATURES = 8, 256
#: Steps of the numbers in word vectors: coarse enough that their products and
#: sums are exact, so topics do not depend on the order of documents.
GRID = 2.0 ** -20
#: A target share is proportional to the present share to this power: below 1,
#: small sources, languages and topics gain at the cost of large ones.
FLATTEN = 0.7
#: Share of all tokens to keep. The smaller it is, the farther from the present
#: shares the targets may lie, as no document can be kept more than once.
KEEP_TOKENS = 0.7


def word_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashed word counts, one row per text, per block of texts."""
    for _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, BLANK_SEPARATED)
        sizes = np.diff(words.first)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        cells = rows * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64)
        yield np.bincount(cells, minlength=len(sizes) * FEATURES).reshape(-1, FEATURES)


def _on_grid(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in steps of ``GRID``, whose products and sums are exact."""
    return np.round(vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12) / GRID) * GRID


def fit_topics(docs: DataFrame, topics: int = TOPICS, rounds: int = 20) -> np.ndarray:
    """Centres of spherical k-means over the word counts of all documents.

    Counts are taken once and written; every round sums them up per centre.
    There are fewer centres than ``topics`` if fewer documents differ.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for counts in word_counts(batch.column(1)):
                keys = batch.column(0).slice(row, len(counts))
                row += len(counts)
                some = counts.any(axis=1)
                rows = [r.tobytes() for r in counts[some].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([keys.filter(pa.array(some)), pa.array(rows, pa.binary())], ["key", "counts"])

    counted = staged(docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
                     .mapInArrow(count, "key long, counts binary"), "word_counts")

    def vectors(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32)
        return _on_grid(np.log1p(counts.reshape(-1, FEATURES).astype(np.float64)))

    def next_start(centres: np.ndarray) -> np.ndarray | None:
        """A document drawn by its squared distance from the nearest centre."""
        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = None
            for batch in batches:
                found, keys = vectors(batch), batch.column("key").to_numpy()
                distance = np.ones(len(found))
                if len(centres):
                    distance = ((found ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * found @ centres.T).min(axis=1)
                chance = ((mix(keys.view(np.uint64) + np.uint64(len(centres))) >> np.uint64(11)).astype(np.float64) + 1) / 2 ** 53
                wait = np.divide(-np.log(chance), distance, out=np.full(len(found), np.inf), where=distance > 0)
                for i in np.flatnonzero(wait == wait.min(initial=np.inf))[:1]:
                    if wait[i] < np.inf and (best is None or wait[i] < best[0]):
                        best = float(wait[i]), found[i].tobytes()
            if best:
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in best], ["wait", "vector"])

        first = counted.mapInArrow(draw, "wait double, vector binary").orderBy("wait", "vector").first()
        return first and np.frombuffer(first["vector"])

    centres = np.zeros((0, FEATURES))
    while len(centres) < topics and (start := next_start(centres)) is not None:
        centres = np.concatenate((centres, start[None]))
    if not len(centres):
        return np.zeros((1, FEATURES))
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centres.shape)
            for batch in batches:
                found = vectors(batch)
                sums += np.eye(len(centres))[np.argmax(found @ centres.T, axis=1)].T @ found
            cells = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

        sums = np.zeros(centres.size)
        for cell, total in counted.mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
            sums[cell] = total
        sums = sums.reshape(centres.shape)
        moved = np.where(sums.any(axis=1, keepdims=True), _on_grid(sums), centres)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def with_topics(docs: DataFrame, centres: np.ndarray, tokens: str, topic: str) -> DataFrame:
    """Add the number of words and the nearest topic; texts without words have none."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            sizes, nearest = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for counts in word_counts(batch.column(names.index("text"))):
                sizes.append(counts.sum(axis=1))
                nearest.append(np.argmax(_on_grid(np.log1p(counts)) @ centres.T, axis=1))
            sizes, nearest = np.concatenate(sizes), np.concatenate(nearest)
            labels = pa.array([f"topic{k}" if n else None for k, n in zip(nearest, sizes)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64()), labels], [*names, tokens, topic])

    added = [T.StructField(tokens, T.LongType()), T.StructField(topic, T.StringType())]
    return docs.mapInArrow(assign, T.StructType([*docs.schema.fields, *added]))


def rake(present: np.ndarray, targets: list[np.ndarray], keep: float = 1.0, rounds: int = 200,
         tolerance: float = 1e-9) -> np.ndarray:
    """Scale a table so that its sums along every axis meet the targets.

    Targets are shares of the result, whose sum is ``keep`` times that of the
    table. A target without any tokens is left out and the others of its axis
    share its part. With ``keep`` below 1 no cell grows beyond what is present;
    where the targets would need that, the sums come as near as they can.
    """
    fitted, total = present * keep, present.sum() * keep
    for _ in range(rounds):
        before = fitted
        for axis, target in enumerate(targets):
            sums = fitted.sum(axis=tuple(i for i in range(fitted.ndim) if i != axis))
            wanted = np.where(sums > 0, target, 0)
            wanted = wanted * (total / max(wanted.sum(), 1e-300))
            factor = np.divide(wanted, sums, out=np.ones_like(sums), where=sums > 0)
            fitted = fitted * factor.reshape([-1 if i == axis else 1 for i in range(fitted.ndim)])
            if keep < 1:
                fitted = np.minimum(fitted, present)
        if np.abs(fitted - before).max(initial=0) <= tolerance * max(total, 1e-300):
            break
    return fitted


def rake_table(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float = 1.0, rounds: int = 200,
               tolerance: float = 1e-9) -> DataFrame:
    """What ``rake`` does, for tables of any size: adds ``fitted`` to ``cells``,
    which has a column per dimension and ``present``. ``targets`` has a table
    ``(value, target)`` per dimension."""
    total = (cells.agg(F.sum("present")).first()[0] or 0.0) * keep
    fitted = staged(cells.withColumn("fitted", F.col("present") * keep), "raking")
    for _ in range(rounds):
        before = fitted.select(*targets, F.col("fitted").alias("before"))
        for d, target in targets.items():
            sums = fitted.groupBy(F.col(d).alias("value")).agg(F.sum("fitted").alias("sum")).where("sum > 0").join(target, "value")
            sums = staged(sums, "raking")
            wanted = max(sums.agg(F.sum("target")).first()[0] or 0.0, 1e-300)
            factors = sums.select(F.col("value").alias(d), (F.col("target") * (total / wanted) / F.col("sum")).alias("factor"))
            scaled = F.col("fitted") * F.coalesce("factor", F.lit(1.0))
            fitted = staged(fitted.join(factors, d, "left").select(
                *targets, "present", (F.least(scaled, "present") if keep < 1 else scaled).alias("fitted")), "raking")
        moved = fitted.join(before, list(targets)).agg(F.max(F.abs(F.col("fitted") - F.col("before")))).first()[0] or 0.0
        if moved <= tolerance * max(total, 1e-300):
            break
    return fitted


def sampling_rates(docs: DataFrame, tokens: str, columns: Mapping[str, str],
                   targets: Mapping[str, Mapping[str, float]] | None = None, flatten: float = FLATTEN,
                   keep: float = KEEP_TOKENS, in_memory: int = CELLS_IN_MEMORY) -> DataFrame:
    """A table of the rate per cell, with one column per dimension.

    ``columns`` maps dimensions to columns of ``docs``. ``targets`` gives shares
    per value; for a dimension without them they follow from ``flatten``.
    """
    spark = docs.sparkSession
    cells = staged(docs.groupBy(*[_value(c).alias(d) for d, c in columns.items()]).agg(
        F.coalesce(F.sum(tokens), F.lit(0)).cast("double").alias("present")), "mixing")
    total, *sizes = cells.agg(F.sum("present"), *[F.count_distinct(d) for d in columns]).first()
    wanted = {}
    for d in columns:
        share = F.sum("present") / max(total or 0.0, 1.0)
        wanted[d] = cells.groupBy(F.col(d).alias("value")).agg(share.alias("share"))
        if given := (targets or {}).get(d):
            # Values without a given target keep their present share.
            named = spark.createDataFrame([(v, float(t)) for v, t in given.items()], "value string, target double")
            wanted[d] = wanted[d].join(named, "value", "left").select("value", F.coalesce("target", "share").alias("target"))
        else:
            wanted[d] = wanted[d].select("value", F.pow("share", F.lit(flatten)).alias("target"))
    if math.prod(sizes) > in_memory:
        wanted = {d: staged(t, "mixing") for d, t in wanted.items()}
        rate = F.when(F.col("present") > 0, F.least(F.col("fitted") / F.col("present"), F.lit(1.0))).otherwise(0.0)
        return rake_table(cells, wanted, keep).select(*columns, rate.alias("rate"))
    shares = [dict(sorted(map(tuple, wanted[d].collect()))) for d in columns]
    places = [{v: i for i, v in enumerate(s)} for s in shares]
    rows = cells.collect()
    present = np.zeros([max(1, len(s)) for s in shares])
    at = [tuple(p[r[d]] for p, d in zip(places, columns)) for r in rows]
    for r, place in zip(rows, at):
        present[place] = r["present"]
    fitted = rake(present, [np.array(list(s.values()) or [0.0]) for s in shares], keep)
    rate = np.minimum(np.divide(fitted, present, out=np.zeros_like(fitted), where=present > 0), 1.0)
    schema = ", ".join(f"{d} string" for d in columns) + ", rate double"
    rates = [(*[r[d] for d in columns], float(rate[place])) for r, place in zip(rows, at)]
    return F.broadcast(spark.createDataFrame(rates, schema))


def _value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(MISSING))


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0,
          **settings) -> DataFrame:
    """``docs(doc_id, text, source, lang, ...)`` with the columns ``_tokens``,
    ``_topic``, ``_rate`` and ``_kept``.

    Null sources, languages and topics form a value of their own. Texts without
    words weigh nothing and are not kept. Rows with the same id and text are
    kept or dropped together. Columns of ``docs`` with the names of the added
    ones are replaced.
    """
    docs = docs.drop("_tokens", "_topic", "_rate", "_kept")
    measured = with_topics(docs, fit_topics(docs), "_tokens", "_topic")
    columns = {"source": "source", "lang": "lang", "topic": "_topic"}
    # One pass over the texts; the shares are then taken from its sums.
    sums = staged(measured.groupBy("source", "lang", "_topic").agg(F.sum("_tokens").alias("_tokens")), "mixing")
    rates = sampling_rates(sums, "_tokens", columns, targets, **settings)
    renamed = rates.toDF(*[f"_cell_{d}" for d in columns], "_rate")
    matches = [_value(c) == F.col(f"_cell_{d}") for d, c in columns.items()]
    joined = measured.join(renamed, matches, "left").drop(*[f"_cell_{d}" for d in columns])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    return joined.withColumn("_kept", (F.col("_tokens") > 0) & (draw < F.coalesce("_rate", F.lit(0.0))))


def sample_to_targets(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` cut down to the target shares, with unchanged columns."""
    aside = {c: unused_name(docs, f"input{c}") for c in docs.columns if c.startswith("_")}
    kept = mixed(docs.withColumnsRenamed(aside), **settings).where("_kept")
    return kept.select([F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The sampling rate and decision for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mixed(docs).select("doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"),
                              F.col("_rate").alias("rate"), F.col("_kept").alias("kept"))
