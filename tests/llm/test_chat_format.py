"""Chat formatting: exact round trips over several layouts."""

import hashlib

import pytest
from pyspark.sql import functions as F

from demographix.llm.chat_format import LAYOUTS, canonical_turns, chat_digests, format_chats, read_chats, recognise

# Turns made up for the test, with texts that imitate the format's markers.
TURNS = [
    (1, 2, "assistant", r"\1 <turn>user<text> \\0 é"), (1, 1, "user", "</turn>\n<text>"), (1, 3, "user", ""),
    (1, 4, "assistant", "last"), (2, 0, None, None), (3, 0, "assistant", "x" * 100_000), (3, 0, "assistant", "a"),
    (3, 0, "assistant", "a"), (4, None, "<turn>", "odd role"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_and_loss_mask(spark):
    chats = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("n", F.lit(1))
    got = {r.conv_id: r for r in chat_digests(chats).collect()}
    for key in {t[0] for t in TURNS}:
        said = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == key)
        loss = "".join(text for _, role, text in said if role == "assistant")
        row = got[key]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in said))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    assert chat_digests(chats.limit(0)).count() == 0


def test_layouts_give_the_same_turns(spark):
    ask, answer = "What is it?", "A test."
    said = "array<struct<{}:string,{}:string>>"
    tables = [
        ([(1, [("user", ask), ("assistant", answer)])], "conv_id long, messages " + said.format("role", "content")),
        ([(1, [("human", ask), ("gpt", answer)])], "conv_id long, conversations " + said.format("from", "value")),
        ([(1, ask, "", answer)], "conv_id long, instruction string, input string, output string"),
        ([(1, ask, answer)], "conv_id long, instruction string, output string"),
        ([(1, ask, answer)], "conv_id long, prompt string, completion string"),
        ([(1, 0, "user", ask), (1, 1, "assistant", answer)], "conv_id long, turn int, role string, text string"),
    ]
    names = []
    for rows, schema in tables:
        chats = spark.createDataFrame(rows, schema).withColumn("extra", F.lit("ignored"))
        names += [layout.name for layout in recognise(chats.schema)]
        assert [tuple(r) for r in canonical_turns(chats).orderBy("turn").collect()] == [
            (1, 0, "user", ask), (1, 1, "assistant", answer)]
        back = read_chats(format_chats(chats)).first()
        assert back.loss_text == answer and [t.text for t in back.turns] == [ask, answer]
    assert names == [layout.name for layout in LAYOUTS]
    with pytest.raises(ValueError):
        recognise(spark.createDataFrame([(1,)], "x int").schema)


def test_rows_of_several_layouts_in_one_table(spark):
    said = "array<struct<role:string,content:string>>"
    # Made-up chats, each with the fields of one layout; one has no answer.
    rows = [(1, [("user", "a"), ("assistant", "b")], None, None, None, None, None),
            (2, None, "c", "d", None, None, None), (3, None, "e", None, None, None, None),
            (4, None, None, None, 7, "user", "f"), (4, None, None, None, 8, "assistant", None), (5, [], None, None, None, None, None)]
    chats = spark.createDataFrame(
        rows, f"conv_id long, messages {said}, instruction string, output string, turn int, role string, text string")
    assert sorted(map(tuple, canonical_turns(chats).collect())) == [
        (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "c"), (2, 1, "assistant", "d"),
        (3, 0, "user", "e"), (3, 1, "assistant", ""), (4, 7, "user", "f"), (4, 8, "assistant", "")]
    with pytest.raises(Exception, match="no field of any chat layout"):
        canonical_turns(chats.select("conv_id", *[F.when(F.col("conv_id") > 1, F.col(c)).alias(c) for c in chats.columns[1:]])).collect()
