"""The paged fetch: the stop rule, failures and landing, with an injected fetch function (no network)."""

import json
import sys
from datetime import datetime
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from strata.operators import fetch
from strata.schema import API_PAGES_SCHEMA, FETCH_RUNS_SCHEMA
from strata.sources import bronze, paged_api


# The fake API runs inside Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def records(n, tag):
    return [{"id": f"{tag}{i}", "name": f"Brewery {tag}{i}"} for i in range(n)]


class FakeApi:
    """Serves made-up pages: ``pages[base_url]`` lists (status, body) for pages 1, 2, …; later pages are []."""

    def __init__(self, pages):
        self.pages = pages

    def __call__(self, url, timeout):
        u = urlparse(url)
        page = int(parse_qs(u.query)["page"][0])
        served = self.pages[f"{u.scheme}://{u.netloc}{u.path}"]
        return served[page - 1] if page <= len(served) else (200, "[]")


def ok(n, tag, pretty=False):
    return 200, json.dumps(records(n, tag), indent=2 if pretty else None)


SCENARIOS = {
    "a": ([ok(2, "a"), ok(2, "b"), ok(1, "c")], 1, 50, ("ok", [1, 2, 3], 5)),
    "b": ([ok(2, "a"), ok(2, "b"), ok(2, "c"), ok(2, "d")], 2, 3, ("ok", [2, 3], 4)),
    "c": ([ok(2, "a"), ok(2, "b")], 51, 50, ("empty", [], 0)),
    "d": ([ok(2, "a"), ok(1, "b"), (200, "[]"), ok(2, "d")], 1, 50, ("ok", [1, 2], 3)),
    "e": ([ok(2, "a"), (500, '{"error": "boom"}')], 1, 50, ("failed", [], 2)),
    "f": ([ok(2, "a"), (200, "[]"), (500, "{}")], 1, 50, ("ok", [1], 2)),
    "g": ([ok(2, "a"), (200, '{"message": "not a list"}')], 1, 50, ("failed", [], 2)),
    "h": ([ok(2, "a", pretty=True)], 1, 50, ("ok", [1], 2)),
}


@pytest.fixture(scope="module")
def fetched(spark):
    api = FakeApi({f"http://api.example/{k}": v[0] for k, v in SCENARIOS.items()})
    runs = spark.createDataFrame(
        [(i, i, f"http://api.example/{k}", v[1], v[2], 2, "sequential", "manual", datetime(2026, 10, 1, i))
         for i, (k, v) in enumerate(SCENARIOS.items())], FETCH_RUNS_SCHEMA)
    responses = paged_api.fetch_runs(spark, runs, fetcher=api, concurrency=3, wave=2)
    kept, outcomes = fetch.fetch(runs, responses)
    return runs, responses, kept, outcomes


def test_paging_cases(fetched):
    _, _, kept, outcomes = fetched
    out = {r["run_id"]: r for r in outcomes.collect()}
    pages = {}
    for r in kept.collect():
        pages.setdefault(r["run_id"], []).append(r["page"])
    for i, (key, (_, _, _, (outcome, kept_pages, n))) in enumerate(SCENARIOS.items()):
        assert out[i]["outcome"] == outcome, key
        assert sorted(pages.get(i, [])) == kept_pages, key
        assert out[i]["records"] == n, key


def test_failure_reports_page_and_reason(fetched):
    _, _, _, outcomes = fetched
    failed = {r["run_id"]: r for r in fetch.failed_runs(outcomes).collect()}
    assert (failed[4]["page"], failed[4]["failure_reason"], failed[4]["failed_status"]) == (2, "http_status", 500)
    assert (failed[6]["page"], failed[6]["failure_reason"]) == (2, "not_array")


def test_no_request_past_a_wave_after_the_end(fetched):
    _, responses, _, _ = fetched
    asked = {(r["run_id"], r["page"]) for r in responses.collect()}
    assert not any(run == 2 for run, _ in asked)  # last_page < first_page asks nothing
    assert max(p for run, p in asked if run == 0) <= 4 + 2  # ends at 4, waves of 2


def test_landing_replaces_a_source_and_reads_back(spark, fetched, scratch):
    _, _, kept, outcomes = fetched
    ok_runs = outcomes.filter(F.col("outcome") == "ok").select("run_id")
    landed = bronze.land_pages(kept.join(ok_runs, "run_id"), scratch)
    assert {(r["source_id"], r["page"]) for r in landed.collect()} == {
        (0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (3, 1), (3, 2), (5, 1), (7, 1)}
    raw = bronze.read_bronze(spark, scratch)
    assert raw.count() == 5 + 4 + 3 + 2 + 2
    # A shorter snapshot of source 0 replaces all of its pages.
    short = kept.filter((F.col("run_id") == 0) & (F.col("page") == 1))
    bronze.land_pages(short, scratch)
    files = bronze.read_page_files(spark, scratch).filter("source_id = 0").collect()
    assert len(files) == 1 and "\n" not in files[0]["value"]
    assert bronze.read_bronze(spark, scratch).count() == 2 + 4 + 3 + 2 + 2


def test_landing_rejects_a_non_array(spark, scratch):
    pages = spark.createDataFrame([(1, 1, 1, 2, '{"message": "x"}')],
                                  "source_id long, run_id long, page int, per_page int, body string")
    with pytest.raises(bronze.NotAnArrayError):
        bronze.land_pages(pages, scratch)


def test_latest_response_counts_and_copies_once(spark):
    runs = spark.createDataFrame([(1, 1, "u", 1, 3, 2, "parallel", None, datetime(2026, 10, 1))], FETCH_RUNS_SCHEMA)
    t = datetime(2026, 10, 1, 1)
    rows = [(10, 1, 1, 2, 200, '[{"id":"a"}]', t, 5), (10, 1, 1, 2, 200, '[{"id":"a"}]', t, 5),
            (11, 1, 2, 2, 503, None, t, 5), (12, 1, 2, 2, 200, '[{"id":"b"},null]', datetime(2026, 10, 1, 2), 5),
            (13, 1, 3, 2, 200, "[]", t, 5)]
    kept, outcomes = fetch.fetch(runs, spark.createDataFrame(rows, API_PAGES_SCHEMA))
    assert sorted((r["page"], r["n_elements"]) for r in kept.collect()) == [(1, 1), (2, 2)]
    assert outcomes.first()["outcome"] == "ok"


def test_refresh_from_the_live_api_path(spark, scratch):
    from strata.plans import layers
    api = FakeApi({"http://api.example/a": [ok(2, "a"), ok(2, "b"), ok(1, "c")],
                   "http://api.example/h": [ok(2, "h", pretty=True)]})
    paths = layers.lake_paths(scratch)
    mart = layers.refresh_from_api(spark, {1: "http://api.example/a", 2: "http://api.example/h"}, paths,
                                   first_page=1, last_page=50, per_page=2, fetcher=api, concurrency=2)
    assert sum(r["count"] for r in mart.collect()) == 7
    # Started again with the same arguments: the stored responses are reused, the layers unchanged.
    again = layers.refresh_from_api(spark, {1: "http://api.example/a", 2: "http://api.example/h"}, paths,
                                    first_page=1, last_page=50, per_page=2, fetcher=api, concurrency=2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mart.collect()))


def test_resume_a_failed_run_from_its_failing_page(spark):
    # Made-up API whose page 2 times out on the first attempt and answers on the second.
    first = FakeApi({"http://api.example/r": [ok(2, "a"), (None, None), ok(2, "c")]})
    later = FakeApi({"http://api.example/r": [(500, "{}"), ok(2, "b"), ok(2, "c")]})
    runs = spark.createDataFrame([(1, 1, "http://api.example/r", 1, 50, 2, "sequential", None, datetime(2026, 10, 1))],
                                 FETCH_RUNS_SCHEMA)
    responses = paged_api.fetch_runs(spark, runs, fetcher=first, concurrency=2, wave=4)
    _, outcomes = fetch.fetch(runs, responses)
    plan = fetch.resume_plan(outcomes)
    assert [(r["resume_page"], r["last_page"]) for r in plan.collect()] == [(2, 50)]
    resumed = paged_api.resume_runs(spark, runs, plan, responses, fetcher=later, concurrency=2, wave=4)
    kept, outcomes2 = fetch.fetch(runs, resumed)
    assert outcomes2.first()["outcome"] == "ok"
    # Page 1 comes from the first attempt (the later API would have failed it), pages 2-3 from the restart.
    pages = sorted((r["page"], r["n_elements"]) for r in kept.collect())
    assert pages == [(1, 2), (2, 2), (3, 2)]
    assert resumed.filter("page = 1").count() == 1


def test_bad_responses_are_quarantined_with_their_reason(spark, data_dir, scratch):
    from strata.plans import fetching
    from strata.plans.inputs import api_pages, fetch_runs
    folder = f"{data_dir}/sf0.01"
    responses = api_pages(spark, folder)
    verdicts = fetch.validate_responses(fetch_runs(spark, folder), responses)
    fetching.quarantine_responses(verdicts, responses, scratch, "v1")
    from strata.sources import storage
    stored = storage.read_current(spark, scratch, spark.read.parquet(storage.version_path(scratch, "v1")).schema)
    expected = {(r["fetch_id"], r["verdict"]) for r in verdicts.collect() if r["verdict"] not in ("ok", "end")}
    assert {(r["fetch_id"], r["reason"]) for r in stored.collect()} == expected
    assert stored.count() == len(expected)  # rows logged twice appear once
