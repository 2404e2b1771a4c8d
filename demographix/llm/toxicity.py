"""Find toxic documents, and the sentences that make them toxic.

Labels say whether a whole document is toxic, not which part of it is, so the
model treats a document as a bag of sentences: each sentence gets a probability
of its own, and a document is toxic if at least one of its sentences is (the
noisy-or of their probabilities). Fitting this to document labels teaches the
model which sentences explain the toxic documents and occur in no clean one.

A sentence's score is a constant plus a weight for every word. A word's weight
is the sum of learned weights for the word itself and for its first bytes, all
hashed into one table, which lets new forms of a known stem count too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.llm.language_labels import held_out
from demographix.llm.staging import unused_name
from demographix.llm.text_hashing import Words, byte_class, mix, running_hash, span_hash, split_words, text_blocks

#: Documents of each label to learn from, and the longest that are used, in bytes.
DOCUMENTS_PER_LABEL, LONGEST_BYTES = 3000, 1 << 15
#: Steps over the whole sample, their size, and how strongly weights are pulled to 0.
STEPS, STEP_SIZE, SHRINKAGE = 250, 0.2, 2e-4
MEMORY, LEAST_SLOPE = 0.95, 1e-4
#: A word or word start has a weight only if it occurs in so many documents.
LEAST_DOCUMENTS = 4
FEATURE_BITS = 18
#: Lengths in bytes of the word starts that have weights.
STEMS = (4, 5, 6, 7, 8, 9)
#: A stretch without a sentence end is cut after this many words.
SENTENCE_WORDS = 40
#: The chance that any sentence is toxic, before learning.
FIRST_BIAS = -6.0

#: Words are runs of ASCII letters and non-ASCII characters.
_LETTERS = byte_class(bytes([*range(0x00, 0x61), *range(0x7B, 0x80)]))
_SENTENCE_END = ~byte_class(b".!?\n")


def word_features(data: np.ndarray, words: Words, chosen: np.ndarray) -> np.ndarray:
    """One row of feature numbers for each chosen word. Feature 0 has no weight
    and stands for starts that a word is too short for."""
    sums = running_hash(np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8))
    starts, length = words.starts[chosen], words.ends[chosen] - words.starts[chosen]
    found = np.zeros((len(chosen), 1 + len(STEMS)), np.int64)
    size = np.uint64((1 << FEATURE_BITS) - 1)
    found[:, 0] = (words.hashes[chosen] % size).astype(np.int64) + 1
    for i, k in enumerate(STEMS, 1):
        long = length > k
        stems = mix(span_hash(sums, starts[long], starts[long] + k) + np.uint64(k))
        found[long, i] = (stems % size).astype(np.int64) + 1
    return found


def sentence_starts(data: np.ndarray, words: Words) -> np.ndarray:
    """Positions of the words that start a sentence; every text starts one."""
    count = len(words.starts)
    if not count:
        return np.zeros(0, np.int64)
    ends = np.cumsum(_SENTENCE_END[data], dtype=np.int64)[words.starts]
    new = np.concatenate(([True], ends[1:] != ends[:-1]))
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    first = np.flatnonzero(new)
    place = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
    return np.flatnonzero(place % SENTENCE_WORDS == 0)


def distinct_pairs(sentence: np.ndarray, word: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a sentence and a word once, for the words that are counted."""
    some = counted[word]
    pairs = np.unique(sentence[some] * len(counted) + word[some])
    return pairs // max(1, len(counted)), pairs % max(1, len(counted))


def _clean_chance(logits: np.ndarray | float) -> np.ndarray:
    """Logarithm of the chance that a sentence is not toxic."""
    return -np.logaddexp(0, logits)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentence_logits(self, data: np.ndarray, words: Words, starts: np.ndarray) -> np.ndarray:
        """Score of every sentence; a repeated word counts once."""
        if not len(starts):
            return np.zeros(0)
        _, chosen, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        weights = self.weights[word_features(data, words, chosen)].sum(axis=1)
        sentence, word = distinct_pairs(np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(word)))), word,
                                        weights != 0)
        return np.bincount(sentence, weights[word], len(starts)) + self.bias


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Learn from whole texts and their labels: repeated steps over all of them
    towards a higher likelihood of the labels, with most weights kept at 0."""
    model = ToxicityModel(np.zeros((1 << FEATURE_BITS) + 1), FIRST_BIAS)
    hashes, features, sentences, bags = [], [], [], []
    for row, data, offsets in text_blocks(pa.array(texts, pa.string())):
        words = split_words(data, offsets, _LETTERS)
        _, chosen = np.unique(words.hashes, return_index=True)
        starts = sentence_starts(data, words)
        hashes.append(words.hashes)
        features.append((words.hashes[chosen], word_features(data, words, chosen)))
        sentences.append(np.diff(np.append(starts, len(words.starts))))
        bags.append(np.searchsorted(words.first, starts, side="right") - 1 + row)
    if not bags or not sum(map(len, bags)):
        return model
    known, at = np.unique(np.concatenate([h for h, _ in features]), return_index=True)
    features = np.concatenate([f for _, f in features])[at]
    lengths, bag = np.concatenate(sentences), np.concatenate(bags)
    sentence, word = distinct_pairs(np.repeat(np.arange(len(lengths)), lengths), np.searchsorted(known, np.concatenate(hashes)),
                                    np.ones(len(known), bool))
    # Features of few documents could explain these by chance. The others are
    # numbered anew from 1, and words without any are left out.
    document, held = distinct_pairs(bag[sentence], word, np.ones(len(known), bool))
    count = np.zeros(len(model.weights), np.int64)
    for kind in features.T:
        pairs = np.unique(document * len(count) + kind[held])
        count += np.bincount(pairs % len(count), minlength=len(count))
    used = np.concatenate(([0], np.flatnonzero(count[1:] >= LEAST_DOCUMENTS) + 1))
    place = np.searchsorted(used, features)
    place[place == len(used)] = 0
    features = np.where(used[place] == features, place, 0)
    some = features.any(axis=1)
    sentence, word = sentence[some[word]], (np.cumsum(some) - 1)[word[some[word]]]
    features, size = features[some], len(used)
    is_toxic, documents = np.asarray(toxic, bool)[bag], len(np.unique(bag))
    learned, slopes, bias_slope = np.zeros(size), np.zeros(size), 0.0
    for done in range(STEPS):
        weights = learned[features].sum(axis=1)
        logits = np.bincount(sentence, weights[word], len(bag)) + model.bias
        clean = np.minimum(np.bincount(bag, _clean_chance(logits)), -1e-12)[bag]
        # A clean document pushes all its sentences down; a toxic one pushes them
        # up, the likeliest ones most, until one of them explains it.
        push = np.where(is_toxic, -np.exp(clean) / -np.expm1(clean), 1.0) / (1 + np.exp(-logits)) / documents
        by_word = np.bincount(word, push[sentence], len(features))
        step = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), size)
        # Steps are scaled by the recent size of each weight's slope, and get smaller.
        slopes = MEMORY * slopes + (1 - MEMORY) * step ** 2
        bias_slope = MEMORY * bias_slope + (1 - MEMORY) * push.sum() ** 2
        left = STEP_SIZE * (1 - done / STEPS)
        rate = left / (np.sqrt(slopes) + LEAST_SLOPE)
        moved = learned - rate * step
        learned = np.sign(moved) * np.maximum(np.abs(moved) - rate * SHRINKAGE, 0)
        learned[0] = 0
        model.bias -= left * push.sum() / (np.sqrt(bias_slope) + LEAST_SLOPE)
    model.weights[used] = learned
    return model


def score_texts(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[str, float]]]]:
    """The chance that each text is toxic, and its sentences that are likelier
    toxic than not, in order."""
    clean, offending = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    for row, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, _LETTERS)
        starts = sentence_starts(data, words)
        if not len(starts):
            continue
        logits = model.sentence_logits(data, words, starts)
        owner = np.searchsorted(words.first, starts, side="right") - 1
        # A sentence of unweighted words adds nothing, however many there are.
        evidence = np.minimum(_clean_chance(logits) - _clean_chance(model.bias), 0)
        clean[row:row + len(offsets) - 1] += np.bincount(owner, evidence, len(offsets) - 1)
        lasts = np.append(starts[1:], len(words.starts)) - 1
        for i in np.flatnonzero(logits >= 0):
            text = data[words.starts[starts[i]]:words.ends[lasts[i]]].tobytes().decode("utf-8", "replace")
            offending[row + owner[i]].append((text, float(1 / (1 + np.exp(-logits[i])))))
    return -np.expm1(clean), offending


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> ToxicityModel:
    """Fit a model on a fixed pseudo-random sample of ``docs(doc_id, text)`` that
    ``labels(doc_id, toxic)`` calls toxic (1) or clean (0).

    At most ``per_label`` documents of each label, none longer than
    ``LONGEST_BYTES``, reach the driver. Documents without text or label teach
    nothing; without any, every text scores low.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    rows = (docs.where(F.octet_length("text") <= LONGEST_BYTES).select("doc_id", "text")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences(text, score)`` to ``docs(text, ...)``.

    A text without words, empty or null, has toxicity 0 and no sentences.
    Columns of these names in ``docs`` are replaced, others kept.
    """
    docs = docs.drop("toxicity", "toxic_sentences")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    sentence = T.StructType([T.StructField("text", T.StringType()), T.StructField("score", T.DoubleType())])
    result = T.StructType([T.StructField("toxicity", T.DoubleType()), T.StructField("sentences", T.ArrayType(sentence))])
    arrow_sentences = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))

    @F.arrow_udf(result)
    def found(texts: pa.Array) -> pa.Array:
        scores, sentences = score_texts(texts, shared.value)
        rows = [[{"text": t, "score": s} for t, s in x] for x in sentences]
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(rows, arrow_sentences)],
                                          ["toxicity", "sentences"])

    name = unused_name(docs, "found")
    return docs.withColumn(name, found("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col(f"{name}.toxicity").alias("toxicity"),
        F.col(f"{name}.sentences").alias("toxic_sentences"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")
