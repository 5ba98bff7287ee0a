"""The paged fetch walk as DataFrame operations: which pages a run keeps, where it stops, why it fails.

A run asks pages ``first_page..last_page`` (nothing when ``last_page < first_page``). A page whose
response has status 200 and an empty JSON array ends the run: it and every later page are dropped.
The run fails if a page before that end has no response, a null (timed out) or non-2xx status, or
a body that is not one JSON array. A short page does not end the run.

The walk is sequential in the API, but its outcome is a pair of per-run minima (the first end
page and the first bad page), so it is computed with one partially aggregated ``groupBy`` and a
join back, with no per-run ordering and no run gathered whole into one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import json as fj

# Per-page kinds, and the failure reason each bad kind reports.
FAILURE_REASONS = {"timeout": "timeout", "http_status": "http_status", "not_array": "not_array",
                   "missing": "missing"}


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per logged response; rows logged twice share a fetch_id and are copies."""
    return responses.dropDuplicates(["fetch_id"])


def judged_responses(responses: DataFrame) -> DataFrame:
    """One narrow row per logged response: its body is parsed once and only its array length kept."""
    sized = responses.select("fetch_id", "run_id", "page", "status", "fetched_at", "elapsed_ms",
                             fj.array_size(F.col("body")).alias("n_elements"))
    return distinct_responses(sized)


def latest_responses(judged: DataFrame) -> DataFrame:
    """Per (run_id, page): the judged response that arrived last (ties: larger fetch_id)."""
    order = ["fetched_at", "fetch_id"]
    payload = ["status", "n_elements", "elapsed_ms"]
    pick = F.max(F.struct(*order, *payload)).alias("_r")
    return (judged.groupBy("run_id", "page").agg(pick)
            .select("run_id", "page", *[F.col(f"_r.{c}").alias(c) for c in [*order, *payload]]))


def response_kind(status: F.Column, body: F.Column | None = None, n: F.Column | None = None) -> F.Column:
    """'timeout', 'http_status', 'not_array', 'end' (200 with an empty array) or 'ok'.

    ``n`` is the body's array length when already known.
    """
    n = fj.array_size(body) if n is None else n
    return (F.when(status.isNull(), "timeout")
            .when((status < 200) | (status > 299), "http_status")
            .when(n.isNull(), "not_array")
            .when((status == 200) & (n == 0), "end")
            .otherwise("ok"))


def requested_pages(runs: DataFrame) -> DataFrame:
    """One row per page a run asks for."""
    asks = runs.filter(F.col("last_page") >= F.col("first_page"))
    return asks.select("run_id", F.explode(F.sequence("first_page", "last_page")).alias("page"))


def walk_pages(runs: DataFrame, judged: DataFrame) -> DataFrame:
    """Every asked page with its latest judged response and kind ('missing' when there is none)."""
    latest = latest_responses(judged)
    pages = requested_pages(runs).join(latest, ["run_id", "page"], "left")
    kind = F.when(F.col("fetch_id").isNull(), "missing").otherwise(
        response_kind(F.col("status"), n=F.col("n_elements")))
    return pages.withColumn("kind", kind)


def run_outcomes(runs: DataFrame, walked: DataFrame) -> DataFrame:
    """Per run: end page, failing page with its kind and status, and the good pages before the stop."""
    bad = F.col("kind").isin(*FAILURE_REASONS)
    per_run = walked.groupBy("run_id").agg(
        F.min(F.when(F.col("kind") == "end", F.col("page"))).alias("end_page"),
        F.min(F.when(bad, F.struct("page", "kind", "status"))).alias("_bad"),
    )
    first_bad = F.col("_bad.page")
    failed = first_bad.isNotNull() & (F.col("end_page").isNull() | (first_bad < F.col("end_page")))
    per_run = per_run.select(
        "run_id", "end_page",
        F.when(failed, first_bad).alias("fail_page"),
        F.when(failed, F.col("_bad.kind")).alias("failure_reason"),
        F.when(failed, F.col("_bad.status")).alias("failed_status"),
    )
    stop = F.coalesce(F.col("fail_page"), F.col("end_page"))
    good = (walked.join(per_run, "run_id")
            .filter((F.col("kind") == "ok") & (stop.isNull() | (F.col("page") < stop)))
            .groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("pages_kept"),
                                   F.sum("n_elements").cast("long").alias("records")))
    out = runs.select("run_id", "source_id", "first_page", "last_page", "per_page", "started_at") \
        .join(per_run, "run_id", "left").join(good, "run_id", "left")
    asked = F.col("last_page") >= F.col("first_page")
    outcome = (F.when(F.col("fail_page").isNotNull(), "failed")
               .when(~asked | (F.col("end_page") == F.col("first_page")), "empty")
               .otherwise("ok"))
    return out.select(
        "run_id", "source_id", "first_page", "last_page", "per_page", "started_at",
        outcome.alias("outcome"),
        F.coalesce("pages_kept", F.lit(0)).alias("pages_kept"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.when(asked, F.coalesce("fail_page", "end_page")).cast("int").alias("stop_page"),
        "end_page", "fail_page", "failure_reason", F.col("failed_status").cast("int").alias("failed_status"),
    )


def kept_pages(walked: DataFrame, outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Pages kept by runs that did not fail: every page before the end page, bodies as received.

    Only the kept responses' bodies are looked up, and copies logged twice are dropped after that.
    """
    ok_runs = outcomes.filter(F.col("outcome") != "failed").select("run_id", "source_id", "per_page", "end_page",
                                                                   "started_at")
    kept = walked.join(ok_runs, "run_id").filter(F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
    return (distinct_responses(kept.join(responses.select("fetch_id", "body"), "fetch_id"))
            .select("run_id", "source_id", "per_page", "started_at", "page",
                    F.col("n_elements").cast("int").alias("n_elements"), "body"))


def fetch(runs: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept pages of successful runs, per-run outcomes) for the runs and their responses."""
    walked = walk_pages(runs, judged_responses(responses))
    outcomes = run_outcomes(runs, walked)
    return kept_pages(walked, outcomes, responses), outcomes


def failed_runs(outcomes: DataFrame) -> DataFrame:
    """Failed runs with the page and reason they failed on."""
    return outcomes.filter(F.col("outcome") == "failed").select(
        "run_id", "source_id", F.col("fail_page").alias("page"), "failure_reason", "failed_status")


def resume_plan(outcomes: DataFrame) -> DataFrame:
    """For each failed run, the page range a restart must ask: from the failing page to last_page."""
    return outcomes.filter(F.col("outcome") == "failed").select(
        "run_id", "source_id", "per_page", F.col("fail_page").cast("int").alias("resume_page"),
        F.col("last_page").cast("int").alias("last_page"))


def snapshot_runs(outcomes: DataFrame) -> DataFrame:
    """Per source, the newest run (by started_at, then run_id) that did not fail and kept a page."""
    ok = outcomes.filter((F.col("outcome") != "failed") & (F.col("pages_kept") > 0))
    pick = F.max(F.struct("started_at", "run_id")).alias("_s")
    return ok.groupBy("source_id").agg(pick).select("source_id", F.col("_s.run_id").alias("run_id"))


def successful_run_order(outcomes: DataFrame) -> DataFrame:
    """Successful runs with their predecessor among the same source's successful runs.

    The window is per source over its runs only, one row per run.
    """
    ok = outcomes.filter((F.col("outcome") != "failed") & (F.col("pages_kept") > 0))
    w = Window.partitionBy("source_id").orderBy("started_at", "run_id")
    return ok.select("source_id", "run_id", "started_at", F.lag("run_id").over(w).alias("prev_run_id"))


def validate_responses(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """A verdict for every distinct logged response (the quarantine decision for bad ones).

    As in the walk, only a page's latest response decides whether the data ends there.
    """
    judged = judged_responses(responses)
    ranges = runs.select("run_id", "first_page", "last_page")
    in_range = F.coalesce(F.col("page").between(F.col("first_page"), F.col("last_page")), F.lit(False))
    ends = (latest_responses(judged).join(ranges, "run_id")
            .filter(in_range & (F.col("status") == 200) & (F.col("n_elements") == 0))
            .groupBy("run_id").agg(F.min("page").alias("end_page")))
    v = judged.join(ranges, "run_id", "left").join(ends, "run_id", "left")
    verdict = (F.when(~in_range, "outside_range")
               .when(F.col("page") > F.col("end_page"), "after_end")
               .when(F.col("status").isNull(), "timeout")
               .when((F.col("status") < 200) | (F.col("status") > 299), "http_error")
               .when(F.col("n_elements").isNull(), "not_array")
               .when(F.col("page") == F.col("end_page"), "end")
               .otherwise("ok"))
    return v.select("fetch_id", "run_id", "page", verdict.alias("verdict"), F.col("n_elements").cast("int").alias("n_elements"))


def latency_by_source(runs: DataFrame, responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: responses, errors and approximate median and 95th percentile latency.

    ``percentile_approx`` keeps a bounded sketch per group, so the rank error is at most
    1/accuracy of the group size whatever the group's size.
    """
    resp = distinct_responses(responses).join(runs.select("run_id", "source_id"), "run_id")
    err = F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") > 299)
    return resp.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(err, 1)).alias("errors"),
        F.percentile_approx("elapsed_ms", 0.5, accuracy).cast("int").alias("p50_ms"),
        F.percentile_approx("elapsed_ms", 0.95, accuracy).cast("int").alias("p95_ms"),
    )
