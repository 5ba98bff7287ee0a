"""Streaming jobs: several batches, restarts from the checkpoint, and equality with the batch jobs."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from strata.plans import bronze_jobs
from strata.plans.inputs import api_pages, fetch_runs
from strata.schema import API_PAGES_SCHEMA, FETCH_RUNS_SCHEMA
from strata.streaming import page_landing


def test_page_landing_stream_equals_batch_landing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    runs, responses = fetch_runs(spark, folder), api_pages(spark, folder)
    log = os.path.join(scratch, "responses")
    ordered = responses.withColumn("_t", F.unix_micros("fetched_at"))
    cut = ordered.approxQuantile("_t", [0.5], 0.0)[0]
    ordered.filter(F.col("_t") <= cut).drop("_t").write.parquet(os.path.join(log, "a"))
    root, ckpt = os.path.join(scratch, "land"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(API_PAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(log + "/*")
    page_landing.start_page_landing(stream, runs, root, ckpt).awaitTermination()
    ordered.filter(F.col("_t") > cut).drop("_t").write.parquet(os.path.join(log, "b"))
    stream = spark.readStream.schema(API_PAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(log + "/*")
    page_landing.start_page_landing(stream, runs, root, ckpt).awaitTermination()
    got = {(r["source_id"], r["run_id"], r["page"], r["n_records"])
           for r in page_landing.landed_manifest(spark, root).collect()}
    batch = bronze_jobs.land_snapshots(runs, responses, os.path.join(scratch, "batch"))
    assert got == {(r["source_id"], r["run_id"], r["page"], r["n_records"]) for r in batch.collect()}


# Made-up runs of one source: each step is a batch of (run, page, status, body) with what is landed after it.
TWO = '[{"id":"a"},{"id":"b"}]'
STEPS = [
    ([(1, 1, 200, TWO)], set()),                                # page 2 isn't here yet
    ([(1, 2, 500, None)], set()),                               # the run failed
    ([(1, 2, 200, '[{"id":"c"}]'), (1, 3, 200, "[]")], {(1, 1, 2), (1, 2, 1)}),  # asked again, it is complete
    ([(2, 1, 200, TWO), (2, 2, 200, "[]")], {(2, 1, 2)}),       # a newer run replaces it
    ([(1, 1, 200, "[{}]")], {(2, 1, 2)}),                       # a late page of the older run changes nothing
    ([(2, 1, 200, '{"message":"oops"}')], {(1, 1, 1), (1, 2, 1)}),  # the newer run is spoiled: back to the older one
    ([(1, 2, 503, None), (2, 3, 200, TWO)], set()),             # no complete run is left
    ([(2, 1, 200, "[null]")], {(2, 1, 1)}),
]


def test_every_batch_leaves_what_its_responses_call_for(spark, scratch):
    """After each batch the stream has landed what a batch job lands from all responses so far."""
    runs = spark.createDataFrame([(i, 9, "http://api.example", 1, 3, 2, "sequential", "manual", datetime(2026, 10, i)) for i in (1, 2)],
                                 FETCH_RUNS_SCHEMA)
    rows, number = [], 0
    for step, (batch, wanted) in enumerate(STEPS):
        new = [(number + i, run, page, 2, status, body, datetime(2026, 10, 3) + timedelta(seconds=number + i), 1)
               for i, (run, page, status, body) in enumerate(batch)]
        rows, number = rows + new, number + len(new)
        for _ in range(1 + step % 2):  # every second batch runs again, as after a restart
            page_landing.land_batch(spark.createDataFrame(new + new[:1], API_PAGES_SCHEMA), runs, scratch, str(step))
        found = {(r["run_id"], r["page"], r["n_records"]) for r in page_landing.landed_manifest(spark, scratch).collect()}
        at_once = bronze_jobs.snapshot_pages(runs, spark.createDataFrame(rows, API_PAGES_SCHEMA)).collect()
        assert found == wanted == {(r["run_id"], r["page"], r["n_elements"]) for r in at_once}
