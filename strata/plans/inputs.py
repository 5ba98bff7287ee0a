"""Readers of the input tables, each with its declared schema (no inference)."""

from pyspark.sql import DataFrame, SparkSession

from strata.schema import API_PAGES_SCHEMA, FETCH_RUNS_SCHEMA, LANDED_FILES_SCHEMA, RECORDS_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def brewery_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw directory records, one per record per daily snapshot, with landing columns."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(table_path(folder, "brewery_records"))


def fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FETCH_RUNS_SCHEMA).parquet(table_path(folder, "fetch_runs"))


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(API_PAGES_SCHEMA).parquet(table_path(folder, "api_pages"))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LANDED_FILES_SCHEMA).parquet(table_path(folder, "landed_files"))
