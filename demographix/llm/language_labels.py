"""Name the language of texts word by word with a conditional random field.

Every word scores each language by its features: the whole word (a learned
lexicon), its first and last one to three bytes, and its three-byte pieces, all
hashed into one table of weights. Learned transitions say how likely the
language changes between neighbouring words. Forward-backward passes turn both
into a probability per word and language, so texts that switch language are
labelled piece by piece; a text's languages are the means over its words.

The weights are fitted on a bounded sample of labelled documents, joined into
sequences that switch language now and then.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.llm.text_hashing import (
    BLOCK_BYTES,
    Words,
    byte_class,
    mix,
    running_hash,
    span_hash,
    split_words,
    text_blocks,
)

#: Labelled documents per language to learn from.
DOCUMENTS_PER_LANGUAGE = 250
#: Words of a training sequence, and the mean length of a stretch in one language.
SEQUENCE_WORDS, STRETCH_WORDS = 48, 16
SEQUENCES, EPOCHS, BATCH = 3000, 8, 100
#: With many languages there are more sequences, so that each one occurs often enough.
SEQUENCES_PER_LANGUAGE = 30
FEATURE_BITS = 17
#: Scores (words times languages) whose passes run side by side; a longer text
#: makes a larger block.
PASS_SCORES = 8_000_000
UNKNOWN = "und"

#: Words are runs of ASCII letters and non-ASCII characters.
_LETTERS = byte_class(bytes([*range(0x00, 0x61), *range(0x7B, 0x80)]))
_ASCII_LETTER = re.compile("[A-Za-z]")


def word_features(data: np.ndarray, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words, and where each word's features start."""
    sums = running_hash(np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8))
    starts, ends = words.starts[chosen], words.ends[chosen]
    length = ends - starts
    kinds = [words.hashes[chosen] + np.uint64(1)]
    for k in (1, 2, 3):
        part = np.minimum(length, k)
        kinds.append(mix(span_hash(sums, starts, starts + part) + np.uint64(10 + k)))
        kinds.append(mix(span_hash(sums, ends - part, ends) + np.uint64(20 + k)))
    fixed, pieces = len(kinds), np.maximum(length - 2, 0)
    first = np.concatenate(([0], np.cumsum(pieces + fixed)))
    out = np.zeros(first[-1], dtype=np.uint64)
    for i, values in enumerate(kinds):
        out[first[:-1] + i] = values
    word = np.repeat(np.arange(len(chosen)), pieces)
    within = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = starts[word] + within
    out[first[word] + fixed + within] = span_hash(sums, at, at + 3)
    return (out & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), first


@dataclass
class LanguageModel:
    """Weights of features and transitions; ``languages`` names their columns."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, data: np.ndarray, words: Words) -> np.ndarray:
        """Score of every word for every language; equal words are scored once."""
        if not len(words.hashes):
            return np.zeros((0, len(self.languages)), np.float32)
        _, chosen, again = np.unique(words.hashes, return_index=True, return_inverse=True)
        features, first = word_features(data, words, chosen)
        return np.add.reduceat(self.weights[features], first[:-1], axis=0)[again]


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for every word, by forward-backward passes.

    ``first`` holds where each text's words start. The passes of all texts run
    side by side, the longest texts first, so that the rest can drop out.
    """
    change = np.exp(transitions).astype(np.float32)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    forward = local.copy()
    for t, n in enumerate(running):
        at = starts[:n] + t
        state = local[at] if t == 0 else local[at] * (state[:n] @ change)
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((len(starts), local.shape[1]), np.float32)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        forward[at] *= state[:n]
        state[:n] = (state[:n] * local[at]) @ change.T
        state[:n] /= state[:n].sum(axis=1, keepdims=True)
    return forward / forward.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Learn a model from whole texts in one language each, by stochastic
    gradient steps on the likelihood of sequences that switch language."""
    languages = sorted(set(labels))
    size, width = 1 << FEATURE_BITS, len(languages)
    model = LanguageModel(languages, np.zeros((size, width), np.float32), np.zeros((width, width), np.float32))
    features, first, owner, base = [], [np.zeros(1, np.int64)], [], 0
    for row, data, offsets in text_blocks(pa.array(texts, pa.string())):
        words = split_words(data, offsets, _LETTERS)
        found, at = word_features(data, words, np.arange(len(words.starts)))
        features.append(found)
        first.append(at[1:] + base)
        base += at[-1]
        owner.append(np.repeat(np.arange(len(offsets) - 1) + row, np.diff(words.first)))
    if not owner or not base:
        return model
    features, first, owner = np.concatenate(features), np.concatenate(first), np.concatenate(owner)
    language = np.array([languages.index(x) for x in labels])[owner]
    pools = [np.flatnonzero(language == k) for k in range(width)]
    usable = [k for k in range(width) if len(pools[k])]
    rng = np.random.default_rng(seed)
    # A new stretch starts at any word of any language, each as likely.
    sequences = max(SEQUENCES, SEQUENCES_PER_LANGUAGE * width)
    new = rng.random((sequences, SEQUENCE_WORDS)) < 1 / STRETCH_WORDS
    new[:, 0] = True
    words = np.zeros(new.shape, np.int64)
    for i, j in zip(*np.nonzero(new)):
        pool = pools[usable[rng.integers(len(usable))]]
        words[i, j] = pool[rng.integers(len(pool))]
    for j in range(1, SEQUENCE_WORDS):
        following = np.minimum(words[:, j - 1] + 1, len(owner) - 1)
        same = language[following] == language[words[:, j - 1]]
        words[:, j] = np.where(new[:, j], words[:, j], np.where(same, following, words[:, j - 1]))
    slopes, change_slopes = np.full((size, width), 1e-6, np.float32), np.full((width, width), 1e-6, np.float32)
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(sequences), max(1, sequences // BATCH)):
            flat = words[chosen].ravel()
            counts = first[flat + 1] - first[flat]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            used = features[np.repeat(first[flat], counts) + within]
            scores = np.add.reduceat(model.weights[used], np.cumsum(counts) - counts, axis=0)
            found = marginals(scores, np.arange(len(chosen) + 1) * SEQUENCE_WORDS, model.transitions)
            error = np.eye(width, dtype=np.float32)[language[flat]] - found
            rows, slot = np.unique(used, return_inverse=True)
            spread = np.repeat(error, counts, axis=0)
            step = np.stack([np.bincount(slot, spread[:, k], len(rows)) for k in range(width)], axis=1).astype(np.float32)
            slopes[rows] += step ** 2
            model.weights[rows] += 0.1 * step / np.sqrt(slopes[rows])
            # Expected pairs of neighbours, taken from their separate probabilities.
            truth = language[flat].reshape(len(chosen), -1)
            seen = np.zeros((width, width), np.float32)
            np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
            pairs = _pair_expectations(scores.reshape(len(chosen), -1, width), model.transitions)
            change_slopes += (seen - pairs) ** 2
            model.transitions += 0.1 * (seen - pairs) / np.sqrt(change_slopes)
    return model


def _pair_expectations(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of each pair of neighbouring labels over equal-length sequences."""
    change = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    steps = local.shape[1]
    ahead, behind = local.copy(), np.ones_like(local)
    for t in range(steps):
        if t:
            ahead[:, t] *= ahead[:, t - 1] @ change
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        behind[:, t] = (behind[:, t + 1] * local[:, t + 1]) @ change.T
        behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
    width = change.shape[0]
    left, right = ahead[:, :-1].reshape(-1, width), (behind[:, 1:] * local[:, 1:]).reshape(-1, width)
    # Each place's pairs sum to 1; adding them up as a product never holds them all.
    left = left / ((left @ change) * right).sum(axis=1, keepdims=True)
    return (change * (left.T @ right)).astype(np.float32)


def language_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Mean language probabilities of each text's words; NaN without letters."""
    shares = np.full((len(texts), len(model.languages)), np.nan)
    held: list[tuple[int, np.ndarray, np.ndarray]] = []

    def finish() -> None:
        first = np.concatenate([[0], *[np.diff(f) for _, _, f in held]]).cumsum()
        found = marginals(np.concatenate([s for _, s, _ in held]), first, model.transitions)
        rows = np.concatenate([np.arange(len(f) - 1) + row for row, _, f in held])
        some = np.diff(first) > 0
        if some.any():
            sums = np.add.reduceat(found.astype(np.float64), first[:-1][some], axis=0)
            shares[rows[some]] = sums / np.diff(first)[some][:, None]
        held.clear()

    # Rows of scores are as wide as there are languages.
    for row, data, offsets in text_blocks(texts, min(BLOCK_BYTES, 32 * BLOCK_BYTES // max(1, len(model.languages)))):
        words = split_words(data, offsets, _LETTERS)
        held.append((row, model.emissions(data, words), words.first))
        if sum(s.size for _, s, _ in held) >= PASS_SCORES:
            finish()
    if held:
        finish()
    # Characters beyond ASCII need not be letters.
    for i in np.flatnonzero(~np.isnan(shares[:, 0])) if len(texts) else ():
        text = texts[int(i)].as_py()
        if not _ASCII_LETTER.search(text) and not any(c.isalpha() for c in text):
            shares[i] = np.nan
    return shares


def learn_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model of every label on a fixed pseudo-random sample of
    ``docs(doc_id, text, lang)``."""
    labelled = docs.where("lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id").distinct())
    # At most ``per_language`` ids for each language.
    rows = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").where("text IS NOT NULL")
            .select("doc_id", "text", "lang").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to ``docs(text, ...)``.

    ``lang_shares`` maps each learned language to its share of the text; the
    largest is predicted, of equal ones the first by name. A text without
    letters is ``UNKNOWN`` with score 0, as is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("lang_pred", "score", "lang_shares")
    docs = docs.drop(*added)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for batch in batches:
            names = batch.schema.names
            predicted, scores, maps = [], [], []
            shares = language_shares(batch.column(names.index("text")), shared.value) if languages else [[np.nan]] * len(batch)
            for row in shares:
                known = not np.isnan(row[0])
                best = int(np.argmax(row))
                predicted.append(languages[best] if known else UNKNOWN)
                scores.append(min(1.0, float(row[best])) if known else 0.0)
                maps.append(list(zip(languages, map(float, row))) if known else [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(predicted, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(maps, pa.map_(pa.string(), pa.float64()))], [*names, *added])

    schema = T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("lang_shares", T.MapType(T.StringType(), T.DoubleType()))])
    return docs.mapInArrow(label, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept out of training: a fifth, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
