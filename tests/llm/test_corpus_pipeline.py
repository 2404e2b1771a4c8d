"""The whole corpus pipeline over made-up documents, odd ones among them."""

import random

import corpus_pipeline

# Made-up texts: sentences of random plain words.
WORDS = ("the of and to in that is was for with as on be at by this had not are but from or have an they which one you "
         "were her all she there would their we him been has when who will more no if out so said what up its about into "
         "than them can only other new some could time these two may then do first any my now such like our over man me").split()


def sentence(rng, n=14):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def write_tables(spark, folder, texts, passage):
    rows = [(i, t, "en" if i % 5 else None, "web" if i % 3 else None, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _tokens string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_copies_leaks_and_empty_texts_are_left_out(spark, scratch_dir):
    rng = random.Random(3)
    clean = ["\n".join(sentence(rng) for _ in range(12)) for _ in range(60)]
    passage = sentence(rng, 30)
    near = [t + "\n" + sentence(rng, 6) for t in clean[:10]]
    leaked = [t + "\n" + passage for t in ("\n".join(sentence(rng) for _ in range(12)) for _ in range(5))]
    texts = clean + [None, "", "  \n"] + clean[:20] * 3 + near + leaked
    write_tables(spark, f"{scratch_dir}/tables", texts, passage)
    listed = {r.doc_id: r for r in corpus_pipeline.run(spark, f"{scratch_dir}/tables").collect()}
    assert set(listed) <= set(range(len(clean))) and len(listed) > len(clean) / 4
    assert all(r.n_tokens > 100 for r in listed.values())


def test_an_empty_table_gives_no_documents(spark, scratch_dir):
    write_tables(spark, f"{scratch_dir}/tables", [], "one two three")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/tables").count() == 0
