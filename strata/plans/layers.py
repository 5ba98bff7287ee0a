"""The layered refresh: fetched pages → bronze files → cleaned, partitioned silver → gold marts.

Each stage reads what the previous one stored. Silver and gold are published as versions (see
:mod:`strata.sources.storage`): a version becomes visible only when its commit record is
written, so readers always see a complete table, and the three marts, written under one gold
version, switch together. Bronze lists its current files in a version of its own, so all its
sources switch together too. A refresh is identified by a ``run_key``; every stage records its completion under
that key, so a stopped refresh started again with the same arguments skips finished stages and
redoes the unfinished one into the same version folder, which replaces any partial output.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import cleanse, marts
from strata.plans import bronze_jobs
from strata.schema import MART_GRAINS, MART_TABLES, PARTITION_COLUMNS, SILVER_SCHEMA, silver_schema
from strata.sources import bronze, paged_api, storage

MART_SCHEMAS = {
    g: T.StructType([T.StructField(k, T.StringType()) for k in keys] + [T.StructField("count", T.LongType())])
    for g, keys in MART_GRAINS.items()
}


class MartCheckError(RuntimeError):
    """The gold marts disagree with silver or with each other; nothing was published."""


@dataclass(frozen=True)
class LakePaths:
    """Roots of the three layers, plus a folder recording which stages of a refresh are done."""

    bronze: str
    silver: str
    gold: str
    state: str


def lake_paths(root: str) -> LakePaths:
    root = root.rstrip("/")
    return LakePaths(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/_refresh")


def run_key_for(*args) -> str:
    """A stable name for a refresh from its arguments, so a restart finds its own stages."""
    return hashlib.sha1(repr(args).encode()).hexdigest()[:16]


def publish_silver(raw: DataFrame, silver_root: str, version: str,
                   target_bytes: int = storage.DEFAULT_TARGET_BYTES) -> str:
    """Clean ``raw`` and publish it as silver ``version``, partitioned by country then state."""
    clean = cleanse.silver_clean(raw)
    return storage.publish(raw.sparkSession, silver_root, version,
                           lambda folder: storage.sized_partitioned_write(clean, folder, PARTITION_COLUMNS,
                                                                          target_bytes))


def read_silver(spark: SparkSession, silver_root: str, schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """The current silver version, read with its declared schema."""
    return storage.read_current(spark, silver_root, schema)


def publish_gold(silver: DataFrame, gold_root: str, version: str) -> str:
    """Build and check the three marts from one scan of silver, then publish them together.

    The finest grain is aggregated from silver and written first; the coarser marts are rolled
    up from the written finest mart, which is small. The marts are published only when every
    reconciliation check passes.
    """
    spark = silver.sparkSession
    folder = storage.version_path(gold_root, version)
    finest_path = f"{folder}/{MART_TABLES['type_location']}"
    marts.count_by_type_location(silver).write.mode("overwrite").parquet(finest_path)
    finest = storage.read_table(spark, finest_path, MART_SCHEMAS["type_location"])
    for grain in ("type", "location"):
        marts.roll_up(finest, MART_GRAINS[grain]).write.mode("overwrite").parquet(f"{folder}/{MART_TABLES[grain]}")
    stored = {g: storage.read_table(spark, f"{folder}/{MART_TABLES[g]}", MART_SCHEMAS[g]) for g in MART_GRAINS}
    failed = marts.reconcile(silver, stored).filter(~F.col("ok")).collect()
    if failed:
        raise MartCheckError(f"gold marts failed checks: {[r['check_name'] for r in failed]}")
    storage.commit(spark, gold_root, version)
    return folder


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The current three marts (all from the same published version)."""
    folder = storage.current_path(spark, gold_root)
    if folder is None:
        return {g: spark.createDataFrame([], MART_SCHEMAS[g]) for g in MART_GRAINS}
    return {g: storage.read_table(spark, f"{folder}/{MART_TABLES[g]}", MART_SCHEMAS[g]) for g in MART_GRAINS}


def combined_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """The current marts in one (grain, brewery_type, country, state, count) result."""
    stored = read_gold(spark, gold_root)
    out = None
    for grain in MART_GRAINS:
        part = marts.tag_grain(stored[grain], grain)
        out = part if out is None else out.unionByName(part)
    return out


def _stage_done(spark: SparkSession, paths: LakePaths, run_key: str, stage: str) -> bool:
    return storage.is_committed(spark, paths.state, f"{run_key}-{stage}")


def _mark_done(spark: SparkSession, paths: LakePaths, run_key: str, stage: str) -> None:
    storage.commit(spark, paths.state, f"{run_key}-{stage}")


def refresh(spark: SparkSession, runs: DataFrame, responses: DataFrame, paths: LakePaths, run_key: str,
            target_bytes: int = storage.DEFAULT_TARGET_BYTES,
            after_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Full refresh from fetch runs and their responses; returns the by_type_location mart.

    Stages run in order and a failing stage raises, which stops the later ones. ``after_stage``
    is called with each finished stage's name (a hook for progress reporting).
    """
    if not _stage_done(spark, paths, run_key, "bronze"):
        bronze_jobs.land_snapshots(runs, responses, paths.bronze, run_key)
        _mark_done(spark, paths, run_key, "bronze")
    if after_stage:
        after_stage("bronze")
    # A published layer's own commit record marks its stage done, so a restart never rewrites a
    # version that readers already see.
    if not storage.is_committed(spark, paths.silver, run_key):
        raw = bronze.read_bronze(spark, paths.bronze)
        publish_silver(raw, paths.silver, run_key, target_bytes)
    if after_stage:
        after_stage("silver")
    if not storage.is_committed(spark, paths.gold, run_key):
        silver = read_silver(spark, paths.silver, silver_schema(extra_fields=[]))
        publish_gold(silver, paths.gold, run_key)
    if after_stage:
        after_stage("gold")
    return read_gold(spark, paths.gold)["type_location"]


def refresh_from_api(spark: SparkSession, sources: dict[int, str], paths: LakePaths, first_page: int = 1,
                     last_page: int = 50, per_page: int = 200, fetcher: paged_api.Fetcher = paged_api.http_get,
                     concurrency: int = 8, run_key: str | None = None) -> DataFrame:
    """Fetch ``first_page..last_page`` of every source from the live API, then refresh all layers.

    ``sources`` maps a source id to its base URL. The fetched responses are kept in the state
    folder, so a restart with the same arguments on the same day (UTC) does not ask the API again. Give a
    ``run_key`` to refresh more often or to resume later.
    """
    today = datetime.now(timezone.utc).date().isoformat()
    key = run_key or run_key_for(today, sorted(sources.items()), first_page, last_page, per_page, paths)
    runs = spark.createDataFrame(
        [(i, sid, url, first_page, last_page, per_page) for i, (sid, url) in enumerate(sorted(sources.items()))],
        "run_id long, source_id long, base_url string, first_page int, last_page int, per_page int",
    ).withColumn("started_at", F.current_timestamp())
    log = f"{paths.state}/responses/{key}"
    if not _stage_done(spark, paths, key, "fetch"):
        got = paged_api.fetch_runs(spark, runs, fetcher, concurrency)
        got.write.mode("overwrite").parquet(log)
        _mark_done(spark, paths, key, "fetch")
    return refresh(spark, runs, spark.read.parquet(log), paths, key)
