"""Land API pages as responses arrive, always showing the snapshot that the responses so far call for.

Each micro-batch is staged: the responses as they are, by run, and a narrow index of what each one
means for its run. Then the runs of the sources it touches are judged again from the index, by the
rules of the batch job, so a later response can complete a run, spoil it or replace one of its
pages. A run that still misses a page before its end isn't complete. Where the newest complete run
of a source is another one than before, or has new responses, its pages are landed again; a source
without any loses its snapshot. All sources of a batch switch by one commit.

A batch that runs again after a restart stages the same files and finds its landing done or redoes
it, so batch boundaries and restarts don't show in the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators import fetch
from strata.plans.inputs import fetch_runs
from strata.schema import API_PAGES_SCHEMA
from strata.session import work_dir
from strata.sources import bronze

INDEX_SCHEMA = T.StructType([API_PAGES_SCHEMA[name] for name in ("fetch_id", "run_id", "page", "status", "fetched_at", "elapsed_ms")]
                            + [T.StructField("n_elements", T.IntegerType())])


def _stage(batch: DataFrame, root: str, version: str) -> DataFrame:
    """Store the batch's responses and their index; returns the runs they belong to."""
    spark = batch.sparkSession
    log = f"{root}/responses/batch={version}"
    batch.write.mode("overwrite").partitionBy("run_id").parquet(log)
    staged = spark.read.schema(API_PAGES_SCHEMA).parquet(log)
    index = f"{root}/index/batch={version}"
    fetch.judged_responses(staged).select(*INDEX_SCHEMA.names).write.mode("overwrite").parquet(index)
    return spark.read.schema(INDEX_SCHEMA).parquet(index).select("run_id").distinct()


def land_batch(batch: DataFrame, runs: DataFrame, root: str, version: str) -> None:
    """Stage a batch of responses and bring the snapshots of the sources it touches up to date."""
    spark = batch.sparkSession
    touched = _stage(batch, root, version)
    sources = runs.join(touched, "run_id", "left_semi").select("source_id").distinct()
    concerned = runs.join(sources, "source_id", "left_semi")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index").join(concerned.select("run_id"), "run_id", "left_semi")
    walked = fetch.walk_pages(concerned, fetch.distinct_responses(index))
    outcomes = fetch.run_outcomes(concerned, walked)
    newest = fetch.snapshot_runs(outcomes).withColumnRenamed("run_id", "newest")
    landed = bronze.current_files(spark, f"{root}/bronze").select("source_id", F.col("run_id").alias("landed")).distinct()
    fresh = touched.select(F.col("run_id").alias("newest"), F.lit(True).alias("fresh"))
    # One row for each source that the batch touches.
    changes = (sources.join(newest, "source_id", "left").join(landed, "source_id", "left").join(fresh, "newest", "left")
               .filter(~F.col("newest").eqNullSafe(F.col("landed")) | F.col("fresh")).select("source_id", "newest").collect())
    if not changes:
        return
    due = [r["newest"] for r in changes if r["newest"] is not None]
    emptied = spark.createDataFrame([(r["source_id"],) for r in changes if r["newest"] is None], "source_id long")
    responses = spark.read.schema(API_PAGES_SCHEMA).parquet(f"{root}/responses").filter(F.col("run_id").isin(due))
    pages = fetch.kept_pages(walked, outcomes.filter(F.col("run_id").isin(due)), responses)
    bronze.land_pages(pages, f"{root}/bronze", version, emptied)


def start_page_landing(responses: DataFrame, runs: DataFrame, root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start landing a stream of API responses (``runs`` is the static table of fetch runs)."""
    def land(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, runs, root, f"{batch_id:012d}")

    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The files of every source's current snapshot."""
    return bronze.current_files(spark, f"{root}/bronze").drop("landing")


def streaming_page_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logged responses through landing until consumed; return the landed files."""
    root = work_dir(spark, "stream-bronze")
    runs = fetch_runs(spark, folder)
    stream = (spark.readStream.schema(API_PAGES_SCHEMA)
              .option("pathGlobFilter", "api_pages.parquet").option("maxFilesPerTrigger", 1)
              .parquet(folder))
    start_page_landing(stream, runs, root, f"{root}/checkpoint").awaitTermination()
    return landed_manifest(spark, root).select("source_id", "run_id", "page", "per_page", "n_records", "location")
