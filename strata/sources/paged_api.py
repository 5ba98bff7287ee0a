"""Distributed fetch from a paged JSON API (``base_url?page=P&per_page=N``).

Page requests are rows of a DataFrame, so executors issue them in parallel; the number of
partitions bounds how many requests are in flight at once. Each response is returned as data
(status, body, timing) rather than raised, and the sequential stop rule (the first empty page ends
a run) is applied afterwards by :mod:`strata.operators.fetch`, which also fails a run on an error
before its end page.

Because the number of pages is unknown, runs are fetched in waves of ``wave`` pages: after each
wave, runs that reached an end page or failed ask nothing more, so at most one wave of pages past
the end is ever requested. Each wave is written out and read back (a checkpoint in the shared
checkpoint folder), so later actions never repeat its requests.
"""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import fetch as walk
from strata.schema import API_PAGES_SCHEMA
from strata.session import work_dir

REQUEST_TIMEOUT_S = 30

# A fetch function takes (url, timeout seconds) and returns (status or None on timeout, body).
Fetcher = Callable[[str, float], tuple[int | None, str | None]]


def http_get(url: str, timeout: float = REQUEST_TIMEOUT_S) -> tuple[int | None, str | None]:
    """GET ``url``; (status, body) for any HTTP answer, (None, None) on a timeout or network error.

    A body that is not in UTF-8 is given as null, which fails its run like any bad body.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except UnicodeDecodeError:
        return resp.status, None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except (http.client.HTTPException, OSError):
        return None, None


def page_url(base_url: str, page: int, per_page: int) -> str:
    return f"{base_url}?page={page}&per_page={per_page}"


_OUT_SCHEMA = "run_id long, page int, per_page int, status int, body string, fetched_at timestamp, elapsed_ms int"


def _fetch_batches(fetcher: Fetcher, timeout: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {k: [] for k in ("run_id", "page", "per_page", "status", "body", "fetched_at", "elapsed_ms")}
            for row in batch.to_pylist():
                t0 = time.monotonic()
                status, body = fetcher(page_url(row["base_url"], row["page"], row["per_page"]), timeout)
                cols["run_id"].append(row["run_id"])
                cols["page"].append(row["page"])
                cols["per_page"].append(row["per_page"])
                cols["status"].append(status)
                cols["body"].append(body)
                cols["fetched_at"].append(datetime.now(timezone.utc))
                cols["elapsed_ms"].append(None if status is None else int((time.monotonic() - t0) * 1000))
            yield pa.RecordBatch.from_pydict(cols, schema=pa.schema([
                ("run_id", pa.int64()), ("page", pa.int32()), ("per_page", pa.int32()), ("status", pa.int32()),
                ("body", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("elapsed_ms", pa.int32())]))
    return run


def request_pages(requests: DataFrame, fetcher: Fetcher = http_get, concurrency: int = 8,
                  timeout: float = REQUEST_TIMEOUT_S) -> DataFrame:
    """Issue one request per row (run_id, base_url, page, per_page) on the executors.

    ``concurrency`` partitions bound the requests in flight; rows are spread by a hash of the
    page so one large run is fetched by all of them.
    """
    spread = requests.repartition(concurrency, F.col("run_id"), F.col("page"))
    return spread.mapInArrow(_fetch_batches(fetcher, timeout), _OUT_SCHEMA)


def fetch_runs(spark: SparkSession, runs: DataFrame, fetcher: Fetcher = http_get, concurrency: int = 8,
               wave: int = 16, timeout: float = REQUEST_TIMEOUT_S) -> DataFrame:
    """Fetch every run's page range in waves; returns responses shaped like the API page log.

    ``runs`` has run_id, base_url, first_page, last_page and per_page. Response ids are
    made of run_id and page, since each page is asked once, and negative, unlike those of a log.
    """
    folder = work_dir(spark, "fetch")
    responses = None
    active = runs.filter(F.col("last_page") >= F.col("first_page"))
    offset = 0
    n_wave = 0
    while True:
        asks = active.select(
            "run_id", "base_url", "per_page",
            F.explode(F.sequence(F.col("first_page") + offset,
                                 F.least(F.col("last_page"), F.col("first_page") + offset + wave - 1))).alias("page"))
        got = request_pages(asks, fetcher, concurrency, timeout).withColumn(
            "fetch_id", -1 - (F.col("run_id") * F.lit(1 << 31) + F.col("page")))
        path = f"{folder}/wave={n_wave}"
        got.select(*API_PAGES_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
        got = spark.read.schema(API_PAGES_SCHEMA).parquet(path)
        responses = got if responses is None else responses.unionByName(got)
        # Every asked page has a response row, so a run is done once one of them ends or breaks it.
        kind = walk.response_kind(F.col("status"), F.col("body"))
        done = responses.filter(kind != "ok").select("run_id").distinct()
        offset += wave
        n_wave += 1
        active = (runs.filter(F.col("first_page") + offset <= F.col("last_page"))
                  .join(done, "run_id", "left_anti"))
        if active.limit(1).count() == 0:
            return responses


def resume_runs(spark: SparkSession, runs: DataFrame, plan: DataFrame, earlier: DataFrame,
                fetcher: Fetcher = http_get, concurrency: int = 8, wave: int = 16,
                timeout: float = REQUEST_TIMEOUT_S) -> DataFrame:
    """Restart failed runs from their resume page; returns their complete response set.

    ``plan`` has run_id and resume_page (see ``operators.fetch.resume_plan``). Only pages from the
    resume page on are asked again; the earlier responses for the pages before it are kept, so
    no page that was already good is fetched or landed twice.
    """
    restarted = (runs.join(plan.select("run_id", "resume_page"), "run_id")
                 .withColumn("first_page", F.col("resume_page")).drop("resume_page"))
    fresh = fetch_runs(spark, restarted, fetcher, concurrency, wave, timeout)
    kept_before = (earlier.join(plan.select("run_id", "resume_page"), "run_id")
                   .filter(F.col("page") < F.col("resume_page")).drop("resume_page"))
    return kept_before.select(*API_PAGES_SCHEMA.fieldNames()).unionByName(fresh.select(*API_PAGES_SCHEMA.fieldNames()))
