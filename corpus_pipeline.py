"""Prepare a corpus: from raw documents to tokenized training shards.

Each stage takes the documents its predecessor kept, with their columns, and
writes what it keeps; the last one writes token shards and lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demographix.llm.decontamination import remove_leaks
from demographix.llm.quality_cascade import keep_good_documents
from demographix.llm.similarity_join import keep_one_of_each
from demographix.llm.source_mixing import sample_to_targets
from demographix.llm.staging import staged
from demographix.llm.token_shards import default_tokenizer, tokenize


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A sample with balanced sources, languages and topics."""
    return sample_to_targets(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token shards of the remaining documents, listed document by document."""
    return tokenize(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents under ``tables``.

    Null, empty and blank texts are dropped by the quality rules, of equal and
    nearly equal texts the smallest ``doc_id`` stays, and an empty table gives
    an empty list. Ids must be unique and not null; null sources and languages
    count as a value of their own, and further columns pass through up to the
    last stage.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
