"""Fill-in-the-middle texts against a plain version, with exact round trips."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from demographix.llm import fill_in_middle
from demographix.llm.fill_in_middle import cut_places, rearrange, rearranged_documents, restored

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def plainly(doc_id, text, seed=1):
    """Units, form, prefix, middle and output by regular expression."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


def random_text(rng):
    kinds = ["abcXYZ", "@[`{ az", "éÿß×", "漢字€", "😀🇩🇪", "<P>SM<", "\0\x7f\n", "0123 "]
    return "".join(rng.choice(rng.choice(kinds)) * rng.choice((1, 1, 3, 20)) for _ in range(rng.randrange(40)))


def test_cut_places_with_short_strides(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "STRIDE", 16)
    rng = random.Random(5)
    texts = [random_text(rng) for _ in range(400)]
    first, second = ([rng.getrandbits(32) for _ in texts] for _ in range(2))
    found = cut_places(pa.array(texts), first, second)
    for text, n, left, right, a, b in zip(texts, *found, first, second):
        units = UNIT.findall(text)
        places = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        assert n == len(units)
        assert [left, right] == [len("".join(units[:p]).encode()) for p in places]


def test_rearranged_texts_equal_the_plain_version(spark):
    rng = random.Random(7)
    texts = [random_text(rng) for _ in range(500)] + [None, "", "a", "x" * 3_000_000 + "é", "<P", ">", "the <M> marker"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(3, texts[3], "kept"), (None, "no id here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string").withColumn("form", F.lit("old"))
    found = rearrange(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.units, r.form, r.prefix, r.middle, r.output) == plainly(r.doc_id, r.text)
        assert r.back == (r.text or "")
        assert r.cuts == ("kept" if r.doc_id is not None else None)
    assert rearrange(docs.limit(0)).count() == 0


def test_all_documents(spark, sf_small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = rearranged_documents(spark, sf_small).collect()
    assert len(found) == len(docs)
    for r in found:
        n, form, prefix, middle, output = plainly(r.doc_id, docs[r.doc_id])
        assert (r.n, r.form, r.output_sha256) == (n, form, hashlib.sha256(output.encode()).hexdigest())
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if prefix is None else (len(prefix), len(middle)))
        assert r.restored_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest()
