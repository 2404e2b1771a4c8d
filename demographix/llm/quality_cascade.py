"""Quality rules for documents, checked cheapest rejection first.

Every rule is a SQL condition on the text that holds for documents to reject.
The cascade times each rule on a small sample and counts what it rejects, then
orders the rules by rejections per second and evaluates them as one CASE
expression, so a document rejected early never pays for the costly rules. The
order changes the cost, never the verdict.

All expressions are built-in functions that run inside the JVM.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows timed to order the rules; they are the first the reader returns.
SAMPLE_ROWS = 1000
_BLANKS = r"' \t\n\u000B\u000C\r'"


def _let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once per row and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


WORDS = (f"if(trim(BOTH {_BLANKS} FROM text) = '' OR text IS NULL, array(), "
         rf"split(trim(BOTH {_BLANKS} FROM text), '[ \\t\\n\\x0B\\f\\r]+'))")
# Hashes of all runs of five words.
_RUN_HASHES = _let(
    "w", "transform(words, word -> xxhash64(word))",
    "transform(slice(w, 1, size(w) - 4), (h, i) ->"
    " xxhash64(h, get(w, i + 1), get(w, i + 2), get(w, i + 3), get(w, i + 4)))")
# Where runs that occur twice or more start. A few repeated hashes are looked up
# run by run; many are found as equal neighbours among the sorted runs.
_REPEATED_STARTS = _let(
    "repeated", _let("h", "sort_array(hashes)", "array_distinct(filter(h, (x, i) -> x <=> get(h, i + 1)))"),
    "if(size(repeated) <= 40,"
    " filter(transform(hashes, (h, i) -> if(array_contains(repeated, h), i, null)), i -> i IS NOT NULL), "
    + _let("runs", "sort_array(transform(hashes, (h, i) -> struct(h, i)))",
           "sort_array(transform(filter(runs, (x, j) -> coalesce(x.h = get(runs, j - 1).h, false)"
           " OR coalesce(x.h = get(runs, j + 1).h, false)), x -> x.i))") + ")")
# How many words those runs cover: five each, or fewer if the next one starts sooner.
_COVERED = _let(
    "starts", _REPEATED_STARTS,
    "aggregate(zip_with(starts, slice(starts, 2, size(starts)), (a, b) -> least(5, coalesce(b - a, 5))),"
    " 0L, (total, n) -> total + n)")

#: What the rules may refer to, as SQL over ``text`` and its array ``words``.
MEASURES = {
    "n_words": "cast(size(words) AS BIGINT)",
    "word_chars": "aggregate(words, 0L, (total, word) -> total + length(word))",
    "n_symbols": "cast(coalesce(regexp_count(text, '[#*$%&|<>]'), 0) AS BIGINT)",
    "n_dup_lines": _let(
        "lines", f"filter(split(coalesce(text, ''), '\\n'), line -> trim(BOTH {_BLANKS} FROM line) <> '')",
        "cast(size(lines) - size(array_distinct(lines)) AS BIGINT)"),
    "n_repeat_words": "if(size(words) < 6, 0L, " + _let(
        "hashes", _RUN_HASHES, f"if(size(array_distinct(hashes)) = size(hashes), 0L, {_COVERED})") + ")",
    "n_echoes": "cast(size(filter(zip_with(words, slice(words, 2, size(words)), (a, b) -> a = b), same -> same)) AS BIGINT)",
}


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over ``MEASURES`` and ``text``, true for texts to reject."""

    name: str
    rejects: str

    def over_text(self) -> str:
        """The condition with its measures written out."""
        return re.sub(r"\b(\w+)\b", lambda m: MEASURES.get(m[0], m[0]), self.rejects)


#: Too little text, or text that mostly repeats itself.
BASE_RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_runs", "100 * n_repeat_words > 20 * n_words"),
)
RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 AND 20 * n_dup_lines > n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"),
    Rule("shouting", "10 * (length(text) - length(replace(text, '!!', ''))) > length(text)"),
    Rule("echoed_words", "10 * n_echoes > 3 * n_words"),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected rows per second on the first ``sample_rows`` rows.

    Equal rates keep their given order; without rows so do all rules.
    """
    sample = docs.select("text").limit(sample_rows).persist()
    rates = []
    try:
        if sample.count():
            for rule in rules:
                count = sample.agg(F.count_if(passes([rule]) == F.lit(False)))
                count.first()  # compiles the expression
                began = time.perf_counter()
                rejected = count.first()[0]
                rates.append(rejected / (time.perf_counter() - began))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(zip(rates, rules), key=lambda x: -x[0])] if rates else list(rules)


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects the text; stops at the first that does."""
    return F.expr(_let("words", WORDS, _verdict([rule.over_text() for rule in rules])))


def _verdict(conditions: list[str]) -> str:
    return "CASE " + " ".join(f"WHEN coalesce({c}, false) THEN false" for c in conditions) + " ELSE true END"


def keep_good_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` without the documents that a rule rejects.

    A null, empty or blank text has no words and is rejected. Columns and the
    remaining rows are unchanged, repeated rows included.
    """
    return docs.where(passes(order_rules(docs, BASE_RULES + RULES, sample_rows)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The measures behind the quality rules, and the verdict, per document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    rules = order_rules(docs, RULES)
    measured = docs.withColumn("words", F.expr(WORDS)).select(
        "doc_id", "text", *[F.expr(sql).alias(name) for name, sql in MEASURES.items()])
    failed = F.expr(" OR ".join(f"({rule.rejects})" for rule in BASE_RULES))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(F.expr(_verdict([rule.rejects for rule in rules]))).alias("kept"))
