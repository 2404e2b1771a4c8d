"""Token shards against the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from demographix.llm.token_shards import Encoder, read_shards, tokenize, write_shards

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "  ", "a  b", "a   b", "tail  ", "tail \n", "tail\n ", "x\n  y \n z\t\tq", "it's  we'll 'S don't",
         "é ü 中文 🙂 <|endoftext|> a<|endoftext|>b", " lead", "nul\0 byte", "1 22 333 $$ %%% a.b,c", "word " * 30_000,
         "a  b", "a  b \x1c c", "x \r\n y"]


def expected(text):
    ids = Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids
    return [*ids, 0]


@pytest.mark.parametrize("text", TEXTS)
def test_words_give_the_ids_of_the_whole_text(text):
    encoder = Encoder(open(PATH, encoding="utf-8").read())
    assert np.frombuffer(encoder(text), encoder.width).tolist() == expected(text)


def test_shards(spark):
    rows = [(3 * i % 19, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = expected(text)
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenize(docs, PATH).collect())) == want
    assert tokenize(docs.limit(0), PATH).count() == 0


def test_a_trained_dictionary_is_used(spark, scratch_dir):
    words = [f"w{i * i % 997} and {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words[i % 50:])) for i in range(400)], "doc_id long, text string")
    write_shards(docs, open(PATH, encoding="utf-8").read(), scratch_dir + "/t")
    assert len(spark.read.parquet(scratch_dir + "/t/dictionary").first()["dictionary"]) > 0
    assert read_shards(spark, scratch_dir + "/t").count() == 400
