"""Turn chat data of several layouts into one training format and back.

Layouts are recognised by fingerprints: the hash of nested field paths selects a
declarative mapping to canonical turns (conversation, turn number, role, text).
Where a table has the fields of one layout, its schema decides; where it has
those of several, the fields that are filled decide for every row. Formatted
conversations look like

    <turn>user<text>Hello</turn><turn>assistant<text>Hi</turn>

Inside roles and texts ``<`` is written ``\\1`` and a backslash ``\\0``, so no
text can imitate a marker and reading restores every character. The loss mask
lists where assistant texts start and how long they are.

All work is done by built-in functions that run inside the JVM.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.llm.staging import staged


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout, and SQL for its turns.

    ``turns`` gives an array of (role, text) per row, numbered from 0 unless
    ``number`` gives the number of a row's only turn.
    """

    name: str
    paths: tuple[str, ...]
    turns: str
    number: str = "i"

    @property
    def canonical(self) -> str:
        return (f"transform({self.turns}, (t, i) -> struct(cast({self.number} AS BIGINT) AS turn,"
                " cast(t.role AS STRING) AS role, cast(t.text AS STRING) AS text))")


def _digest(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_OPTIONAL_INPUT = "concat_ws('\\n\\n', instruction, nullif(input, ''))"
LAYOUTS = (
    Layout("messages", ("messages[].role", "messages[].content"),
           "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout("speakers", ("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant'"
           " ELSE m.from END AS role, m.value AS text))"),
    Layout("instruction with input", ("instruction", "input", "output"),
           f"array(struct('user' AS role, {_OPTIONAL_INPUT} AS text), struct('assistant' AS role, output AS text))"),
    Layout("instruction", ("instruction", "output"),
           "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))"),
    Layout("prompt", ("prompt", "completion"),
           "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    Layout("turn rows", ("turn", "role", "text"), "array(struct(role, text))", "turn"),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Every leaf of a schema as a path; ``[]`` marks an array."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def recognise(schema: T.StructType) -> list[Layout]:
    """The layouts whose fields the schema has, without those that another one of
    them covers. Other fields don't matter."""
    paths = set(field_paths(schema))
    found = [layout for layout in LAYOUTS if paths.issuperset(layout.paths)]
    found = [x for x in found if not any(set(x.paths) < set(y.paths) for y in found)]
    if not found:
        raise ValueError(f"no chat layout has the fields {', '.join(sorted(paths))}")
    return found


def _top(path: str) -> str:
    return path.partition("[]")[0]


def fingerprints(layouts: list[Layout]) -> dict[str, int]:
    """The layout of every combination of filled fields, by the hash of their paths.

    It is the one with the largest part of its fields filled; of equals, the first.
    """
    known = {p for layout in layouts for p in layout.paths}
    fields = sorted({_top(p) for p in known})
    chosen = {}
    for n in range(1, len(fields) + 1):
        for filled in combinations(fields, n):
            paths = [p for p in known if _top(p) in filled]
            parts = [sum(p in paths for p in layout.paths) / len(layout.paths) for layout in layouts]
            chosen[_digest(paths)] = parts.index(max(parts))
    return chosen


def _row_layout(layouts: list[Layout]) -> Column:
    """The place in ``layouts`` of each row's layout; a row without any filled
    field raises an error."""
    inner = {p: _top(p) for layout in layouts for p in layout.paths}
    filled = F.concat_ws("\n", *[F.when(F.col(top).isNotNull(), F.lit(p)) for p, top in sorted(inner.items())])
    places = F.create_map(*[F.lit(x) for item in fingerprints(layouts).items() for x in item])
    return F.coalesce(places[F.sha2(filled, 256)], F.raise_error(F.lit("a row has no field of any chat layout")).cast("int"))


def canonical_turns(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """``(key, turn, role, text)`` for chats of any known layout.

    Rows of different layouts may stand in one table, which then has the fields of
    all; a row that fills none of them raises an error. Null roles and texts
    become empty. A conversation without turns gives no row.
    """
    layouts = recognise(chats.schema)
    said = F.expr(layouts[0].canonical)
    if len(layouts) > 1:
        place = _row_layout(layouts)
        said = F.when(place == 0, said)
        for k, layout in enumerate(layouts[1:], 1):
            said = said.when(place == k, F.expr(layout.canonical))
    return chats.select(key, F.explode(said).alias("said")).select(
        key, "said.turn", *[F.coalesce(f"said.{c}", F.lit("")).alias(c) for c in ("role", "text")])


def _escaped(text: str) -> Column:
    return F.replace(F.replace(F.col(text), F.lit("\\"), F.lit("\\0")), F.lit("<"), F.lit("\\1"))


def _plain(sql: str) -> str:
    return rf"replace(replace({sql}, '\\1', '<'), '\\0', '\\')"


def format_chats(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """``(key, formatted, loss)`` per conversation.

    ``loss`` holds the start (from 0) and length, in characters of
    ``formatted``, of every assistant text. Turns are ordered by number, equal
    numbers by role and text; repeated rows are repeated turns.
    """
    said = canonical_turns(chats, key).select(
        key, "turn", "role", "text", _escaped("text").alias("body"),
        F.concat(F.lit("<turn>"), _escaped("role"), F.lit("<text>")).alias("head")).withColumn(
        "size", F.length("head") + F.length("body") + F.lit(len("</turn>")))
    order = Window.partitionBy(key).orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = said.select(
        key, F.count(F.lit(1)).over(order).alias("n"), F.concat("head", "body", F.lit("</turn>")).alias("piece"),
        F.when(F.col("role") == "assistant", F.struct(
            (F.sum("size").over(order) - F.col("size") + F.length("head")).alias("start"),
            F.length("body").cast("long").alias("length"))).alias("loss"))
    parts = F.sort_array(F.collect_list(F.struct("n", "piece", "loss")))
    return placed.groupBy(key).agg(parts.alias("parts")).select(
        key, F.array_join("parts.piece", "").alias("formatted"), F.array_compact("parts.loss").alias("loss"))


def read_chats(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Restore ``(key, turns, loss_text)`` from ``format_chats`` output."""
    role, text = _plain("substring_index(t, '<text>', 1)"), _plain("substring(t, instr(t, '<text>') + 6)")
    return formatted.select(
        key, "formatted",
        F.expr(f"transform(filter(split(replace(formatted, '</turn>', ''), '<turn>'), (t, i) -> i > 0),"
               f" t -> struct({role} AS role, {text} AS text))").alias("turns"),
        F.expr("array_join(transform(loss, s -> " +
               _plain("substring(formatted, cast(s.start + 1 AS INT), cast(s.length AS INT))") + "), '')").alias("loss_text"))


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format chats into a table, read it back and digest what it holds."""
    back = read_chats(staged(format_chats(chats, key), "chats"), key)
    said = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    return back.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
