"""Removed bytes against a plain search for strings seen before."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from demographix.llm.repeated_passages import LENGTH, _WIDTH, _Run, encode_run, merge_runs, remove_repeats


def plain_removal(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, np.int64)
        for i in range(len(data) - LENGTH + 1):
            string = data[i:i + LENGTH]
            if string in seen:
                gone[i:i + LENGTH] = 1
            seen.add(string)
        starts = int((np.diff(np.concatenate(([0], gone))) == 1).sum())
        left = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), int(gone.sum()), starts, hashlib.sha256(left).hexdigest()))
    return out


def made_up_documents():
    """Invented texts with planted passages, copies and repetitive stretches."""
    rng = random.Random(11)
    letters = "abcdefgh éü\n"
    passage = ["".join(rng.choices(letters, k=n)) for n in (97, 100, 130, 400, 2500)]
    texts = [None, "", "short", "z" * 99, "z" * 100, "z" * 101, "ab" * 300, passage[1], passage[1]]
    for _ in range(60):
        parts = ["".join(rng.choices(letters, k=rng.randrange(200)))]
        for p in rng.choices(passage, k=rng.randrange(4)):
            start = rng.randrange(len(p) // 2)
            parts += [p[start:] if rng.random() < 0.5 else p, "".join(rng.choices(letters, k=rng.randrange(60)))]
        texts.append("".join(parts))
    texts += texts[20:30] + ["".join(rng.choices("ab", k=900))] * 2
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def test_removal_equals_plain_search(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("start", F.lit(1))
    found = remove_repeats(docs).drop("removed").orderBy("doc_id").collect()
    expected = plain_removal(rows)
    assert sum(r[3] for r in expected) > 50
    assert [tuple(r) for r in found] == expected
    assert remove_repeats(docs.limit(0)).count() == 0


def test_merged_runs_are_sorted_and_know_what_they_share():
    rng = np.random.default_rng(2)
    runs, everything = [], []
    for n in (1, 40, 7, 300, 25):
        rows = rng.integers(0, 2, (n, _WIDTH), dtype=np.uint8)
        rows[:, :int(rng.integers(150, 168))] = 1
        rows = rows[np.lexsort(rows.T[::-1])]
        everything += [r.tobytes() for r in np.unique(rows, axis=0)]
        runs.append(_Run(encode_run(rows, np.arange(n), np.arange(n))))
    last, merged = b"", []
    for shared, run in merge_runs(runs):
        merged.append(run.text)
        assert shared == next((i for i, (a, b) in enumerate(zip(last, run.text)) if a != b), len(last))
        last = run.text
    assert merged == sorted(everything)
