"""File sizing and incremental maintenance."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators import cleanse, fetch, incremental
from strata.plans.inputs import brewery_records
from strata.schema import API_PAGES_SCHEMA, FETCH_RUNS_SCHEMA, SILVER_SCHEMA
from strata.sources import storage


@pytest.mark.parametrize("target", [6 * 1024, 10 * 1024])
def test_sized_write_laws(spark, data_dir, scratch, target):
    clean = cleanse.silver_clean(brewery_records(spark, f"{data_dir}/sf0.01"))
    storage.sized_partitioned_write(clean, scratch, target_bytes=target)
    stats = storage.partition_file_stats(spark, scratch, SILVER_SCHEMA).collect()
    assert sum(r["row_count"] for r in stats) == clean.count()
    assert any(r["bytes"] > target for r in stats)
    for r in stats:
        assert 1 <= r["files"] <= math.ceil(r["bytes"] / target) + 1
        assert r["files"] > 1 or r["bytes"] <= target


def test_sized_write_spreads_copies_of_one_row(spark, scratch):
    # Made-up rows: one partition is mostly copies of a single row, the others have few rows or no key.
    rows = ([("aa", "same street", 1)] * 6000 + [("aa", f"street {i * i}", i) for i in range(3000)]
            + [("bb", f"street {i}", i) for i in range(50)] + [(None, "nowhere", 0)])
    df = spark.createDataFrame(rows, "country string, street string, n long").repartition(8)
    storage.sized_partitioned_write(df, scratch, ["country"], target_bytes=4 * 1024)
    back = storage.read_table(spark, scratch, df.schema)
    assert back.select("country", "street", "n").exceptAll(df).isEmpty() and back.count() == len(rows)
    files = back.groupBy("country", F.col("_metadata.file_path").alias("file")).agg(F.count_if(F.col("street") == "same street").alias("copies")).collect()
    copies = [r["copies"] for r in files if r["country"] == "aa"]
    assert len(copies) > 1 and max(copies) < 6000
    assert sum(r["country"] == "bb" for r in files) == 1


def test_many_files_are_merged_without_a_shuffle(spark, scratch, monkeypatch):
    # Made-up rows in more files than their partitions need; the values need escaping in a path.
    rows = [(country, state, n) for country in ("a b", "c/d=%", None) for state in ("x", None) for n in range(40)]
    df = spark.createDataFrame(rows, "country string, state string, n long").repartition(6)
    df.write.mode("overwrite").partitionBy("country", "state").parquet(scratch)
    monkeypatch.setattr(storage, "MERGED_BYTES", 0)
    monkeypatch.setattr(storage, "MERGED_PARTITIONS", 4)
    plans, refitted = [], storage.refitted

    def watched(*args):
        for some in refitted(*args):
            plans.append(some._jdf.queryExecution().toString())
            yield some

    monkeypatch.setattr(storage, "refitted", watched)
    storage.resize_files(spark, scratch, df.schema, ["country", "state"], storage.DEFAULT_TARGET_BYTES)
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
    assert [r["files"] for r in storage.partition_file_stats(spark, scratch, df.schema).collect()] == [1] * 6
    assert sorted(map(str, storage.read_table(spark, scratch, df.schema).select("country", "state", "n").collect())) == sorted(map(str, df.collect()))


def test_partitions_dealt_through_a_shuffle_get_more_tasks_as_they_grow(spark, scratch, monkeypatch):
    # Made-up rows: 40 partitions of equal size, each in more files than it needs.
    df = spark.range(4000).select(F.format_string("place %d", F.col("id") % 40).alias("country"), F.col("id").alias("n")).repartition(6)
    df.write.mode("overwrite").partitionBy("country").parquet(scratch)
    monkeypatch.setattr(storage, "DEALT_BYTES", 100)
    tasks, refitted = [], storage.refitted

    def watched(*args):
        for some in refitted(*args):
            tasks.extend(r["count"] for r in some.groupBy(F.spark_partition_id()).count().collect())
            yield some

    monkeypatch.setattr(storage, "refitted", watched)
    storage.resize_files(spark, scratch, df.schema, ["country"], storage.DEFAULT_TARGET_BYTES)
    assert sum(tasks) == 4000 and max(tasks) <= 300
    assert [r["files"] for r in storage.partition_file_stats(spark, scratch, df.schema, ["country"]).collect()] == [1] * 40
    assert sorted(storage.read_table(spark, scratch, df.schema).select("country", "n").collect()) == sorted(df.collect())


def test_merged_partitions_are_written_by_a_task_each(spark, scratch, monkeypatch):
    # Made-up rows: few bytes but many rows, so a partition weighs what its rows do.
    df = spark.range(600).select(F.format_string("place %d", F.col("id") % 6).alias("country"), F.lit(1).alias("n")).repartition(4)
    df.write.mode("overwrite").partitionBy("country").parquet(scratch)
    monkeypatch.setattr(storage, "MERGED_BYTES", 100 * storage.LEAST_ROW_BYTES)
    tasks, refitted = [], storage.refitted

    def watched(*args):
        for some in refitted(*args):
            tasks.append(some.select(F.spark_partition_id()).distinct().count())
            yield some

    monkeypatch.setattr(storage, "refitted", watched)
    before = spark.conf.get(storage.UNION_SETTING)
    storage.resize_files(spark, scratch, df.schema, ["country"], storage.DEFAULT_TARGET_BYTES)
    assert tasks == [6] and spark.conf.get(storage.UNION_SETTING) == before
    assert [(r["row_count"], r["files"]) for r in storage.partition_file_stats(spark, scratch, df.schema, ["country"]).collect()] == [(100, 1)] * 6


# Made-up fetch runs and responses for the incremental load cases.
def _run(i, source, first, last, per_page, hour):
    return (i, source, "http://api.example", first, last, per_page, "sequential", "manual", datetime(2026, 10, 1, hour))


def _pages(rows):
    t = datetime(2026, 10, 1)
    return [(fid, run, page, 2, status, body, t, 1) for fid, (run, page, status, body) in enumerate(rows)]


def test_incremental_page_load(spark):
    body = '[{"id":"a"},{"id":"b"}]'
    runs = spark.createDataFrame([
        _run(1, 9, 1, 3, 2, 1),   # pages 1-3
        _run(2, 9, 1, 1, 2, 2),   # page 1 only: pages 2-3 survive
        _run(3, 9, 1, 2, 5, 3),   # another page size: rejected
        _run(4, 9, 2, 2, 2, 4),   # fails on page 2: changes nothing
    ], FETCH_RUNS_SCHEMA)
    pages = spark.createDataFrame(_pages([
        (1, 1, 200, body), (1, 2, 200, body), (1, 3, 200, '[{"id":"c"}]'),
        (2, 1, 200, '[{"id":"a"}]'), (3, 1, 200, body), (3, 2, 200, body), (4, 2, 500, "{}"),
    ]), API_PAGES_SCHEMA)
    kept, outcomes = fetch.fetch(runs, pages)
    index, to_write, rejected = incremental.plan_page_load(outcomes, kept)
    got = sorted((r["page"], r["run_id"], r["n_records"]) for r in index.collect())
    assert got == [(1, 2, 1), (2, 1, 2), (3, 1, 1)]
    assert {(r["run_id"], r["reason"]) for r in rejected.collect()} == {(3, "page_size_changed"), (4, "failed")}
    # Applying the same runs again on the stored index changes nothing.
    again, to_write2, _ = incremental.plan_page_load(outcomes, kept, index)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, index.collect()))
    assert to_write2.count() == 0


def test_run_load_decisions(spark, scratch):
    from strata.plans import audits
    body = '[{"id":"a"},{"id":"b"}]'
    spark.createDataFrame([_run(1, 9, 1, 2, 2, 1), _run(2, 9, 1, 1, 5, 2), _run(3, 9, 1, 1, 2, 3),
                           _run(4, 9, 3, 2, 2, 4)], FETCH_RUNS_SCHEMA).write.parquet(f"{scratch}/fetch_runs.parquet")
    spark.createDataFrame(_pages([(1, 1, 200, body), (1, 2, 200, "[]"), (2, 1, 200, body), (3, 1, 503, None)]),
                          API_PAGES_SCHEMA).write.parquet(f"{scratch}/api_pages.parquet")
    got = {r["run_id"]: (r["decision"], r["pages_written"]) for r in audits.run_load_decisions(spark, scratch).collect()}
    assert got == {1: ("applied", 1), 2: ("page_size_changed", 0), 3: ("failed", 0), 4: ("no_pages", 0)}



def test_sized_write_rows_per_partition_match_statement(spark, data_dir):
    from strata.plans import publishing
    from tests.helpers import bag, duck
    folder = f"{data_dir}/sf0.01"
    got = publishing.sized_write(spark, folder).select("country", "state", "row_count")
    _, expected = duck(folder, publishing.SIZED_WRITE_ROWS_SQL)
    assert bag(got.collect()) == bag(expected)
