"""Raw CSV exports: exact text, missing values, broken records."""

from __future__ import annotations

import csv

import duckdb

from demographix import jobs
from demographix.schemas import APP_INFO, TABLES, USER_APP_USAGE
from demographix.sources.raw_exports import LoadedTables, column_summary, load_export, load_exports


def load(spark, folder, text, schema):
    with open(f"{folder}/export.csv", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    rejected = load_export(spark, f"{folder}/export.csv", schema, f"{folder}/table", f"{folder}/set_aside")
    rows = [tuple(r) for r in spark.read.schema(schema).parquet(f"{folder}/table").collect()]
    aside = [tuple(r) for r in spark.read.parquet(f"{folder}/set_aside").collect()]
    assert len(aside) == rejected
    return rows, sorted(aside)


def test_text_is_exact_and_broken_records_are_set_aside(spark, scratch_dir):
    text = ('a1, \na2,"x, ""y""\nz"\na3,\na4,N/A\na5,""\na6,游戏 \\n\n'
            'a7\na8,b,c\n"a9",nan\na10,na\n')
    rows, aside = load(spark, scratch_dir, text, APP_INFO)
    assert sorted(rows, key=lambda r: int(r[0][1:])) == [
        ("a1", " "), ("a2", 'x, "y"\nz'), ("a3", None), ("a4", None), ("a5", None), ("a6", "游戏 \\n"), ("a9", None), ("a10", "na")]
    assert aside == [("a7", "not 2 fields"), ("a8,b,c", "not 2 fields")]


def test_values_must_fit_their_types(spark, scratch_dir):
    text = ("1,a,2.5,3,2024-03-04\n2,a,1e3,NULL,d\n3,a,NaN,+4,d\n4,a,5d,1,d\n5,a,1,1.0,d\nx6,a,1,1,d\n"
            "7,a,1, 1,d\n99999999999999999999,a,1,1,d\n")
    rows, aside = load(spark, scratch_dir, text, USER_APP_USAGE)
    assert sorted(rows) == [(1, "a", 2.5, 3, "2024-03-04"), (2, "a", 1000.0, None, "d"), (3, "a", None, 4, "d")]
    assert sorted(reason for _, reason in aside) == [
        "duration is no double", "times is no bigint", "times is no bigint", "uid is no bigint", "uid is no bigint"]


def test_jobs_read_loaded_tables(spark, sf_small, scratch_dir):
    for name in TABLES:
        duckdb.sql(f"COPY (FROM '{sf_small}/{name}.parquet') TO '{scratch_dir}/{name}.csv' (HEADER false)")
    loaded = load_exports(spark, scratch_dir, f"{scratch_dir}/loaded")
    assert loaded.rejected == dict.fromkeys(TABLES, 0)
    for job in (jobs.app_reach, jobs.installed_app_counts):
        assert job(spark, loaded.folder).count() == job(spark, sf_small).count()


def test_sums_of_ids_may_exceed_64_bits(spark, scratch_dir):
    ids = [(2**63 - 1,), (2**63 - 2,), (5,)]
    spark.createDataFrame(ids, "uid long").write.parquet(f"{scratch_dir}/age_test.parquet")
    summary = column_summary(spark, LoadedTables(scratch_dir, {"age_test": 0})).first()
    assert (summary.loaded, summary.distinct_values, summary.total) == (3, 3, float(2**64 + 2))
