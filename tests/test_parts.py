"""The table of shared parts: compaction laws, stops at any point and replays."""

import math

import pytest
from pyspark.sql import functions as F

from strata.operators import cleanse
from strata.plans import directory
from strata.plans.inputs import brewery_records
from strata.schema import SILVER_SCHEMA
from strata.sources import parts
from tests.helpers import bag


def files_of(spark, root):
    return {r[0] for r in parts._all_rows(spark, root, SILVER_SCHEMA).select(F.col("_metadata.file_path")).distinct().collect()}


@pytest.mark.parametrize("target", [8 * 1024, 128 * 1024 * 1024])
def test_compaction_laws(spark, data_dir, scratch, target):
    records = brewery_records(spark, f"{data_dir}/sf0.001").filter("snapshot_date < '2026-10-20'")
    silver = cleanse.silver_clean(records).select(*SILVER_SCHEMA.fieldNames())
    stored = cleanse.cleaned_for_silver(records).select(*SILVER_SCHEMA.fieldNames())
    days = {(r[0], r[1]): (r[2], r[3]) for r in stored.groupBy("country", "state").agg(
        F.count(F.lit(1)), F.count_distinct("snapshot_date")).collect()}
    found = directory.compact_silver(silver, scratch, target).collect()
    assert {(r["country"], r["state"]): r["row_count"] for r in found} == {key: rows for key, (rows, _) in days.items()}
    for r in found:
        assert r["files_before"] >= days[r["country"], r["state"]][1] and r["files_after"] <= r["files_before"]
        assert r["files_after"] <= math.ceil(r["bytes_after"] / target) + 1
    assert any(r["files_after"] < r["files_before"] for r in found)
    assert bag(parts.read_parts(spark, scratch, SILVER_SCHEMA).collect()) == bag(stored.collect())
    files = files_of(spark, scratch)
    assert not parts.compact(spark, scratch, "again", SILVER_SCHEMA, target) and files_of(spark, scratch) == files


def test_a_stopped_compaction_leaves_the_old_table(spark, scratch):
    schema = "id long, country string, state string"
    for day in range(4):
        rows = [(day * 10 + i, "a", None) for i in range(3)] + ([(day, "b", "x")] if day < 2 else [])
        parts.append(spark.createDataFrame(rows, schema), scratch, f"day{day}")
    parts.append(spark.createDataFrame([(99, "a", None)], schema), scratch, "day3")  # a replay adds nothing
    schema = spark.createDataFrame([], schema).schema
    table = lambda: bag(parts.read_parts(spark, scratch, schema).collect())
    batches = lambda: {(r["country"], r["batch"]) for r in parts.listed_parts(spark, scratch).collect()}
    before, listed = table(), batches()
    assert sum(before.values()) == 14

    def stop():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        parts.compact(spark, scratch, "merge", schema, before_commit=stop)
    assert table() == before and batches() == listed
    assert parts.compact(spark, scratch, "merge", schema)
    # Only the partition with too many files moved to the new batch.
    assert table() == before and batches() == {("a", "merge-0"), ("b", "day0"), ("b", "day1")}
