"""End to end through real files: bronze → silver → gold, restarts, layouts and plans."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans import layers, publishing
from strata.schema import API_PAGES_SCHEMA, FETCH_RUNS_SCHEMA, SILVER_SCHEMA, silver_schema
from strata.sources import storage

# Two made-up pages; record a appears twice on purpose, since nothing de-duplicates.
PAGE_1 = [{"id": "a", "brewery_type": "Micro", "country": "United States", "state": "Texas"},
          {"id": "b", "brewery_type": "micro", "country": " UNITED STATES.", "state": "TEXAS "},
          {"id": "c", "brewery_type": "micro", "country": "United States", "state_province": "Texas"},
          {"id": "d", "brewery_type": "brewpub", "country": "Austria", "state": "Kärnten"}]
PAGE_2 = [{"id": "e", "brewery_type": "brewpub", "country": "Austria", "state": "42"},
          {"id": "f", "country": "Austria"},
          {"id": "a", "brewery_type": "Micro", "country": "United States", "state": "Texas"}]

EXPECTED = {
    "type": {("micro",): 4, ("brewpub",): 2, (None,): 1},
    "location": {("united states", "texas"): 3, ("united states", "Texas"): 1, ("austria", "kärnten"): 1,
                 ("austria", None): 2},
    "type_location": {("micro", "united states", "texas"): 3, ("micro", "united states", "Texas"): 1,
                      ("brewpub", "austria", "kärnten"): 1, ("brewpub", "austria", None): 1,
                      (None, "austria", None): 1},
}


def _inputs(spark):
    runs = spark.createDataFrame([(1, 7, "http://api.example/b", 1, 50, 4, "sequential", "scheduled",
                                   datetime(2026, 10, 1))], FETCH_RUNS_SCHEMA)
    t = datetime(2026, 10, 1, 0, 1)
    pages = spark.createDataFrame([
        (1, 1, 1, 4, 200, json.dumps(PAGE_1), t, 10), (2, 1, 2, 4, 200, json.dumps(PAGE_2, indent=1), t, 10),
        (3, 1, 3, 4, 200, "[]", t, 10)], API_PAGES_SCHEMA)
    return runs, pages


def _marts(spark, paths):
    out = {}
    for grain, df in layers.read_gold(spark, paths.gold).items():
        out[grain] = {tuple(r[:-1]): r[-1] for r in df.collect()}
    return out


def test_refresh_end_to_end_twice(spark, scratch):
    runs, pages = _inputs(spark)
    paths = layers.lake_paths(scratch)
    layers.refresh(spark, runs, pages, paths, "day-1")
    assert _marts(spark, paths) == EXPECTED
    silver = layers.read_silver(spark, paths.silver, silver_schema(extra_fields=[]))
    assert silver.count() == 7
    assert silver.filter(F.col("state").isNull()).count() == 2
    leaves = {(r["country"], r["state"]) for r in silver.select("country", "state").distinct().collect()}
    assert len(leaves) == 4
    # A second refresh of the same input leaves the same layers.
    layers.refresh(spark, runs, pages, paths, "day-2")
    assert _marts(spark, paths) == EXPECTED
    assert layers.read_silver(spark, paths.silver, silver_schema(extra_fields=[])).count() == 7


def test_restart_after_a_stop_resumes(spark, scratch):
    runs, pages = _inputs(spark)
    paths = layers.lake_paths(scratch)
    seen = []

    def stop_after_bronze(stage):
        seen.append(stage)
        if stage == "bronze":
            raise publishing.StopRequested("stop")

    with pytest.raises(publishing.StopRequested):
        layers.refresh(spark, runs, pages, paths, "k", after_stage=stop_after_bronze)
    assert storage.current_version(spark, paths.silver) is None  # nothing of silver is visible yet
    layers.refresh(spark, runs, pages, paths, "k")
    assert _marts(spark, paths) == EXPECTED
    assert len(storage.committed_versions(spark, paths.gold).collect()) == 1


def test_a_reader_sees_the_previous_version_until_commit(spark, scratch):
    df1 = spark.createDataFrame([("x",)], "v string")
    storage.publish(spark, scratch, "v1", lambda folder: df1.write.parquet(folder))
    # A second version whose files are written but not committed stays invisible.
    spark.createDataFrame([("y",)], "v string").write.parquet(storage.version_path(scratch, "v2"))
    assert [r.v for r in storage.read_current(spark, scratch, df1.schema).collect()] == ["x"]
    storage.commit(spark, scratch, "v2")
    assert [r.v for r in storage.read_current(spark, scratch, df1.schema).collect()] == ["y"]


def test_empty_and_all_null_tables_read_with_declared_schema(spark, scratch):
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    empty.write.mode("overwrite").partitionBy("country", "state").parquet(f"{scratch}/empty")
    back = storage.read_table(spark, f"{scratch}/empty", SILVER_SCHEMA)
    assert back.count() == 0 and back.schema == SILVER_SCHEMA
    row = tuple([None] * len(SILVER_SCHEMA.fields))
    spark.createDataFrame([row], SILVER_SCHEMA).write.mode("overwrite").partitionBy("country", "state") \
        .parquet(f"{scratch}/nulls")
    back = storage.read_table(spark, f"{scratch}/nulls", SILVER_SCHEMA)
    assert back.schema["state"].dataType.simpleString() == "string" and back.count() == 1


def test_partitioned_write_round_trips_dirty_keys(spark, scratch):
    # Made-up dirty keys: case, spaces, no-break space, slash, apostrophe, digits, empty.
    keys = [("Aldoria", "Velmont"), (" aldoria. ", "velmont"), ("aldoria ", "42"), ("A/B", "O'Hare"),
            ("", "x"), (None, "")]
    df = spark.createDataFrame([(str(i), c, s) for i, (c, s) in enumerate(keys)], "id string, country string, state string")
    from strata.sources.storage import partitioned_write, read_table
    partitioned_write(df, f"{scratch}/t")
    back = {r["id"]: (r["country"], r["state"]) for r in read_table(spark, f"{scratch}/t", df.schema).collect()}
    expected = {str(i): (c or None, s or None) for i, (c, s) in enumerate(keys)}
    assert back == expected


def test_partition_filter_prunes_folders(spark, data_dir):
    df = publishing.partitioned_scan(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan and "aldoria" in plan
    assert df.filter(F.col("country") != "aldoria").count() == 0


def test_gold_reads_silver_once(spark, data_dir):
    from strata.operators import cleanse, marts
    from strata.plans.inputs import brewery_records
    silver = cleanse.cleaned_for_silver(brewery_records(spark, f"{data_dir}/sf0.001"))
    combined = marts.gold_marts(silver)
    combined.collect()
    final = combined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert final.count("Exchange hashpartitioning") == 1


def test_a_stopped_landing_keeps_every_snapshot(spark, scratch):
    """A landing that fails half-way changes nothing; a landing without pages is an empty one."""
    from strata.sources import bronze
    schema = "source_id long, run_id long, page int, per_page int, body string"
    ids = lambda: sorted(r["id"] for r in bronze.read_bronze(spark, scratch).collect())
    assert bronze.land_pages(spark.createDataFrame([], schema), scratch).collect() == [] and ids() == []
    bronze.land_pages(spark.createDataFrame([(1, 1, 1, 9, '[{"id":"a"}]'), (2, 2, 1, 9, '[{"id":"b"}]')], schema), scratch)
    broken = spark.createDataFrame([(1, 3, 1, 9, '[{"id":"c"}]'), (2, 4, 1, 9, '[{"id":"d"')], schema).repartition(2, "source_id")
    with pytest.raises(bronze.NotAnArrayError):
        bronze.land_pages(broken, scratch, "retry")
    assert ids() == ["a", "b"]
    bronze.land_pages(broken.filter("source_id = 1"), scratch, "retry")
    assert ids() == ["b", "c"]


def test_landing_identical_bodies_gives_each_page_its_own_file(spark, scratch):
    from strata.sources import bronze
    # Made-up pages: 40 runs of one source whose pages 1-3 repeat the same two bodies.
    body = json.dumps([{"id": "x", "country": "Austria"}])
    rows = [(run, 5, run, page, 1, "[]" if page == 3 else body) for run in range(40) for page in (1, 2, 3)]
    pages = spark.createDataFrame(rows, "fid long, source_id long, run_id long, page int, per_page int, "
                                        "body string").repartition(8)
    landed = bronze.land_pages(pages, scratch).collect()
    assert len(landed) == len(rows)
    assert len({r["location"] for r in landed}) == len(rows)
    assert sorted((r["run_id"], r["page"]) for r in landed) == sorted((r[2], r[3]) for r in rows)
    assert {(r["page"], r["n_records"]) for r in landed} == {(1, 1), (2, 1), (3, 0)}
