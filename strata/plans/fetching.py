"""Fetch-run jobs: the paged source replayed from the response log, and reports on runs and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import fetch, page_records
from strata.plans.inputs import api_pages, fetch_runs
from strata.session import work_dir
from strata.sources import storage


def paged_source(spark: SparkSession, folder: str) -> DataFrame:
    """Pages each run keeps: up to its first empty page, none for a run that failed."""
    kept, _ = fetch.fetch(fetch_runs(spark, folder), api_pages(spark, folder))
    return kept.select("run_id", "page", "n_elements", "body")


def fetch_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every run: kept pages and records, stop page and failure reason."""
    _, outcomes = fetch.fetch(fetch_runs(spark, folder), api_pages(spark, folder))
    return outcomes.select("run_id", "source_id", "outcome", "pages_kept", "records", "stop_page",
                           "failure_reason", "failed_status")


def quarantine_responses(verdicts: DataFrame, responses: DataFrame, root: str, version: str) -> DataFrame:
    """Publish every response whose verdict is not ok or end, with the verdict as its reason."""
    bad = (verdicts.filter(~F.col("verdict").isin("ok", "end"))
           .join(fetch.distinct_responses(responses).drop("run_id", "page"), "fetch_id")
           .withColumnRenamed("verdict", "reason"))
    storage.publish(responses.sparkSession, root, version, lambda out: bad.write.mode("overwrite").parquet(out))
    return bad


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every logged response; the bad ones are also published to a quarantine table."""
    responses = api_pages(spark, folder)
    verdicts = fetch.validate_responses(fetch_runs(spark, folder), responses)
    quarantine_responses(verdicts, responses, work_dir(spark, "response-quarantine"), "snapshot")
    return verdicts


def fetch_resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each failed run, the page range a restart must ask."""
    _, outcomes = fetch.fetch(fetch_runs(spark, folder), api_pages(spark, folder))
    return fetch.resume_plan(outcomes)


def fetch_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: requests, errors and approximate p50 / p95 latency."""
    return fetch.latency_by_source(fetch_runs(spark, folder), api_pages(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How served records drift from the raw schema: unknown keys, missing keys, wrong types."""
    return page_records.schema_drift(fetch_runs(spark, folder), api_pages(spark, folder))


def run_to_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, records added, removed and changed between consecutive successful runs."""
    return page_records.run_to_run_changes(fetch_runs(spark, folder), api_pages(spark, folder))


def api_records_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every successful run's kept pages, typed, with run lineage."""
    return page_records.records_of_runs(fetch_runs(spark, folder), api_pages(spark, folder))


# DuckDB statements over views named fetch_runs and api_pages. A body is a JSON array when DuckDB
# parses it as one; json_array_length counts null elements too.
WALK_SQL = """
WITH resp AS (SELECT DISTINCT ON (fetch_id) * FROM api_pages),
latest AS (SELECT * FROM resp QUALIFY row_number() OVER (PARTITION BY run_id, page
           ORDER BY fetched_at DESC, fetch_id DESC) = 1),
asked AS (SELECT r.run_id, r.source_id, r.first_page, r.last_page, r.per_page, r.started_at, p.page
          FROM fetch_runs r, LATERAL (SELECT unnest(range(r.first_page, r.last_page + 1)) AS page) p
          WHERE r.last_page >= r.first_page),
walked0 AS (
  SELECT a.*, l.fetch_id, l.status, l.body,
    CASE WHEN json_valid(l.body) THEN CASE WHEN json_type(l.body) = 'ARRAY' THEN json_array_length(l.body) END END
      AS n
  FROM asked a LEFT JOIN latest l USING (run_id, page)),
walked AS (
  SELECT *,
    CASE WHEN fetch_id IS NULL THEN 'missing' WHEN status IS NULL THEN 'timeout'
         WHEN status < 200 OR status > 299 THEN 'http_status'
         WHEN n IS NULL THEN 'not_array'
         WHEN status = 200 AND n = 0 THEN 'end' ELSE 'ok' END AS kind
  FROM walked0),
per_run AS (
  SELECT run_id, min(page) FILTER (WHERE kind = 'end') AS end_page,
    min(page) FILTER (WHERE kind IN ('missing', 'timeout', 'http_status', 'not_array')) AS bad_page
  FROM walked GROUP BY run_id),
outcome AS (
  SELECT r.*, p.end_page,
    CASE WHEN p.bad_page < coalesce(p.end_page, 2147483647) THEN p.bad_page END AS fail_page
  FROM fetch_runs r LEFT JOIN per_run p USING (run_id))
"""

PAGED_SOURCE_SQL = WALK_SQL + """
SELECT w.run_id, w.page, CAST(w.n AS INTEGER) AS n_elements, w.body
FROM walked w JOIN outcome o USING (run_id)
WHERE o.fail_page IS NULL AND (o.end_page IS NULL OR w.page < o.end_page)
"""

FETCH_RUN_SUMMARY_SQL = WALK_SQL + """
SELECT o.run_id, o.source_id,
  CASE WHEN o.fail_page IS NOT NULL THEN 'failed'
       WHEN o.last_page < o.first_page OR o.end_page = o.first_page THEN 'empty' ELSE 'ok' END AS outcome,
  CAST(count(w.page) FILTER (WHERE w.kind = 'ok' AND w.page < coalesce(o.fail_page, o.end_page, 2147483647))
       AS INTEGER) AS pages_kept,
  coalesce(sum(w.n) FILTER (WHERE w.kind = 'ok' AND w.page < coalesce(o.fail_page, o.end_page, 2147483647)), 0)
    AS records,
  CAST(CASE WHEN o.last_page >= o.first_page THEN coalesce(o.fail_page, o.end_page) END AS INTEGER) AS stop_page,
  any_value(w.kind) FILTER (WHERE w.page = o.fail_page) AS failure_reason,
  CAST(any_value(w.status) FILTER (WHERE w.page = o.fail_page) AS INTEGER) AS failed_status
FROM outcome o LEFT JOIN walked w USING (run_id)
GROUP BY o.run_id, o.source_id, o.fail_page, o.end_page, o.first_page, o.last_page
"""

FETCH_RESUME_PLAN_SQL = WALK_SQL + """
SELECT run_id, source_id, per_page, CAST(fail_page AS INTEGER) AS resume_page, last_page
FROM outcome WHERE fail_page IS NOT NULL
"""

PAGE_VALIDATION_SQL = """
WITH resp AS (SELECT DISTINCT ON (fetch_id) p.*, r.first_page, r.last_page,
    CASE WHEN json_valid(p.body) THEN CASE WHEN json_type(p.body) = 'ARRAY' THEN json_array_length(p.body) END END
      AS n
  FROM api_pages p LEFT JOIN fetch_runs r USING (run_id)),
latest AS (SELECT * FROM resp QUALIFY row_number() OVER (PARTITION BY run_id, page
           ORDER BY fetched_at DESC, fetch_id DESC) = 1),
ends AS (SELECT run_id, min(page) AS end_page FROM latest
  WHERE page BETWEEN first_page AND last_page AND status = 200 AND n = 0 GROUP BY run_id)
SELECT fetch_id, run_id, page,
  CASE WHEN NOT coalesce(page BETWEEN first_page AND last_page, false) THEN 'outside_range'
       WHEN page > end_page THEN 'after_end'
       WHEN status IS NULL THEN 'timeout'
       WHEN status < 200 OR status > 299 THEN 'http_error'
       WHEN n IS NULL THEN 'not_array'
       WHEN page = end_page THEN 'end' ELSE 'ok' END AS verdict,
  CAST(n AS INTEGER) AS n_elements
FROM resp LEFT JOIN ends USING (run_id)
"""

FETCH_LATENCY_COUNTS_SQL = """
SELECT r.source_id, count(*) AS requests, count(*) FILTER (WHERE status IS NULL OR status < 200 OR status > 299)
  AS errors
FROM (SELECT DISTINCT ON (fetch_id) * FROM api_pages) p JOIN fetch_runs r USING (run_id) GROUP BY ALL
"""

# Records are the object elements of 2xx array bodies; DuckDB names JSON types VARCHAR, BIGINT, …
SCHEMA_DRIFT_REPORT_SQL = """
WITH resp AS (SELECT DISTINCT ON (fetch_id) * FROM api_pages),
ok AS (SELECT p.fetch_id, r.source_id, p.body FROM resp p JOIN fetch_runs r USING (run_id)
       WHERE p.status BETWEEN 200 AND 299
         AND CASE WHEN json_valid(p.body) THEN json_type(p.body) = 'ARRAY' ELSE false END),
el AS (SELECT fetch_id, source_id, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos, body FROM ok),
rec AS (SELECT fetch_id, source_id, pos, json_extract(body, '$[' || pos || ']') AS e FROM el),
obj AS (SELECT * FROM rec WHERE json_type(e) = 'OBJECT'),
keys AS (SELECT fetch_id, source_id, pos, e, unnest(json_keys(e)) AS k FROM obj),
rawf AS (SELECT unnest(['id','name','brewery_type','address_1','address_2','address_3','city','state_province','postal_code','country','longitude','latitude','phone','website_url','state','street']) AS f),
unknown AS (SELECT DISTINCT fetch_id, pos, source_id, k AS record_key, 'unknown_key' AS issue FROM keys WHERE k NOT IN (SELECT f FROM rawf)),
missing AS (SELECT fetch_id, pos, source_id, f AS record_key, 'missing_key' AS issue FROM obj, rawf
            WHERE NOT list_contains(json_keys(e), f)),
wrong AS (SELECT fetch_id, pos, source_id, f AS record_key, 'wrong_type' AS issue FROM obj, rawf
          WHERE list_contains(json_keys(e), f) AND json_type(e, '$."' || f || '"') <> 'NULL'
            AND CASE WHEN f IN ('longitude', 'latitude') THEN json_type(e, '$."' || f || '"') NOT IN ('UBIGINT','BIGINT','DOUBLE')
                     ELSE json_type(e, '$."' || f || '"') <> 'VARCHAR' END)
SELECT record_key, issue, count(*) AS records, count(DISTINCT source_id) AS sources
FROM (SELECT * FROM unknown UNION ALL SELECT * FROM missing UNION ALL SELECT * FROM wrong) GROUP BY ALL
"""
