"""Bronze jobs: landing snapshots, reading landed files and checking older bronze folders."""

from pyspark.sql import DataFrame, SparkSession

from strata.operators import bronze_files, fetch
from strata.plans.inputs import api_pages, fetch_runs, landed_files
from strata.session import work_dir
from strata.sources import bronze


def snapshot_pages(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Kept pages of each source's snapshot run (its newest successful run)."""
    walked = fetch.walk_pages(runs, fetch.judged_responses(responses))
    outcomes = fetch.run_outcomes(runs, walked)
    newest = outcomes.join(fetch.snapshot_runs(outcomes).select("run_id"), "run_id", "left_semi")
    return fetch.kept_pages(walked, newest, responses)


def land_snapshots(runs: DataFrame, responses: DataFrame, bronze_root: str, landing: str | None = None) -> DataFrame:
    """Land every source's newest successful fetch under ``bronze_root``; one row per landed file."""
    return bronze.land_pages(snapshot_pages(runs, responses), bronze_root, landing)


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land each source's snapshot pages as single-line JSON files in a fresh bronze folder."""
    root = work_dir(spark, "bronze")
    landed = land_snapshots(fetch_runs(spark, folder), api_pages(spark, folder), root)
    return landed.select("source_id", "run_id", "page", "per_page", "n_records", "location")


def json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of landed bronze files read with the fixed raw schema, permissively."""
    return bronze.scan_contents(landed_files(spark, folder))


def stale_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files left by an earlier run with another page size."""
    return bronze_files.stale_files(landed_files(spark, folder))


def corrupt_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files the line-based reader cannot turn into records, with the damage."""
    return bronze_files.corrupt_files(landed_files(spark, folder))


def current_bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of older bronze folders without the stale files."""
    return bronze_files.current_records(landed_files(spark, folder))


# DuckDB statement over a view named landed_files.
STALE_BRONZE_FILES_SQL = r"""
WITH f AS (
  SELECT path, modified_at, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
    regexp_extract(path, '([^/]*)$', 1) AS name FROM landed_files),
pf AS (
  SELECT path, modified_at, folder,
    CAST(regexp_extract(name, '^raw_page=(\d+)_items=(\d+)\.json$', 1) AS INTEGER) AS page,
    CAST(regexp_extract(name, '^raw_page=(\d+)_items=(\d+)\.json$', 2) AS INTEGER) AS per_page
  FROM f WHERE regexp_matches(name, '^raw_page=(\d+)_items=(\d+)\.json$')),
cur AS (SELECT folder, arg_max(per_page, (modified_at, per_page)) AS current_per_page FROM pf GROUP BY folder)
SELECT path, folder, page, per_page, current_per_page FROM pf JOIN cur USING (folder)
WHERE per_page <> current_per_page
"""
